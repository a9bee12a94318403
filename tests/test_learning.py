"""Tests for the ML models: scoring coverage, prediction quality, and data leakage.

All texts built by these tests are synthetic.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from notespan.learning.assertions import ASSERTIONS, predict_assertions
from notespan.learning.profiles import cluster_profiles
from notespan.learning.reports import (
    CODED_CLASSES,
    predict_rads_category,
    predict_review_labels,
)
from notespan.learning.suggestions import suggest_vocabulary
from notespan.plans import learning
from tests.brute import text as rules
from tests.brute.tables import group_by
from tests.support import (
    assert_same_rows,
    datetime_at_day,
    create_df,
    report,
    collect_tuples,
)


def compute_auc(pairs) -> float:
    positive, negative = (
        np.array([p for t, p in pairs if t is truth]) for truth in (True, False)
    )
    return float(np.mean(np.sign(positive[:, None] - negative) + 1) / 2)


def get_quality_threshold(
    training_rows: int, thresholds: dict[int, float]
) -> float | None:
    """Return the minimum required score for this training set size, or None if it is too small."""
    return max(
        (score for min_rows, score in thresholds.items() if training_rows >= min_rows),
        default=None,
    )


def test_review_label_model_scores_every_report_and_meets_auc_threshold(
    spark, model_tables
):
    t = model_tables
    rows = collect_tuples(learning.learned_review_labels(spark, t.folder))
    for label in ("nodule_present", "action_advised"):
        true_labels, label_rows = t.truths(label), [
            row for row in rows if row[1] == label
        ]
        sids = [r.report_sid for r in t.current]
        assert_same_rows(
            [r[:4] for r in label_rows],
            [(s, label, true_labels.get(s), s % 5 == 0) for s in sids],
        )
        assert all(0 <= row[4] <= 1 for row in label_rows)
        train_count = sum(
            truth is not None and not held_out
            for _, _, truth, held_out, _ in label_rows
        )
        if min_auc := get_quality_threshold(train_count, {200: 0.75, 2000: 0.88}):
            assert compute_auc([(r[2], r[4]) for r in label_rows if r[3]]) >= min_auc


def test_assertions_cover_every_term_sentence_and_meet_accuracy_threshold(
    spark, model_tables
):
    t = model_tables
    labels = [p for p in t.phrase_labels if p.phrase_text is not None]
    labels = [p for p in labels if p.assertion_label in ASSERTIONS]
    held_out = {
        ("held_out", p.label_id, 0, p.assertion_label): p.phrase_text
        for p in labels
        if p.label_id % 5 == 0
    }
    texts = held_out | {
        (note, r.report_sid, s.phrase.no, None): s.phrase.text
        for r in t.current
        for note, text in r.texts.items()
        for s in rules.find_in_phrases(rules.PATTERNS["term"], text)
    }
    rows = collect_tuples(learning.learned_term_assertion(spark, t.folder))
    assert_same_rows([row[:4] for row in rows], texts)
    assert {row[4] for row in rows} <= set(ASSERTIONS)
    assert len({(texts[row[:4]], row[4]) for row in rows}) == len(set(texts.values()))
    if min_accuracy := get_quality_threshold(
        len(labels) - len(held_out), {300: 0.85, 3000: 0.9}
    ):
        assert np.mean([row[3] == row[4] for row in rows if row[3]]) >= min_accuracy


def test_category_model_beats_majority_class_baseline(spark, model_tables):
    rows = collect_tuples(learning.learned_rads_category(spark, model_tables.folder))
    true_labels = {r.report_sid: r.coded_class for r in model_tables.current}
    expected = [
        (s, c if c in CODED_CLASSES else None, s % 5 == 0)
        for s, c in true_labels.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= set(CODED_CLASSES)
    class_counts = Counter(
        truth for _, truth, held_out, _ in rows if truth and not held_out
    )
    if min_gain := get_quality_threshold(class_counts.total(), {300: 0.05, 3000: 0.15}):
        majority_class = class_counts.most_common(1)[0][0]
        scored = [
            (truth, predicted)
            for _, truth, held_out, predicted in rows
            if truth and held_out
        ]
        assert (
            np.mean([(t == p) - (t == majority_class) for t, p in scored]) >= min_gain
        )


def test_cancer_risk_uses_first_nodule_report_and_meets_auc_threshold(
    spark, model_tables
):
    t = model_tables
    nodule_reports = [
        r for r in t.current if r.nodules and r.date and r.patient_sid is not None
    ]
    expected = []
    for sid, patient_reports in group_by(
        nodule_reports, lambda r: r.patient_sid
    ).items():
        first_report = min(patient_reports, key=lambda r: (r.date, r.report_sid))
        days_to_diagnosis = (
            t.cancer_date.get(sid, dt.date.max) - first_report.date
        ).days
        if days_to_diagnosis >= 0:
            truth = days_to_diagnosis <= 730 if first_report.date.year < 2023 else None
            expected.append((sid, first_report.report_sid, truth, sid % 5 == 0))
    rows = collect_tuples(learning.learned_cancer_risk(spark, t.folder))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 1 for row in rows)
    if min_auc := get_quality_threshold(
        sum(r[2] is not None and not r[3] for r in rows), {1000: 0.75}
    ):
        assert compute_auc([(r[2], r[4]) for r in rows if r[3]]) >= min_auc


def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, model_tables, awkward
):
    rows = collect_tuples(learning.finding_profile_clusters(spark, model_tables.folder))
    counts = {r.report_sid: tuple(r.counts) for r in model_tables.current}
    assert sorted(row[0] for row in rows) == sorted(counts)
    num_clusters = min(8, len(set(counts.values())))
    assert {row[1] for row in rows} == set(range(num_clusters))
    assert len({(counts[sid], cluster) for sid, cluster, _ in rows}) == len(
        set(counts.values())
    )
    if not rows:
        return
    points = np.log1p([counts[row[0]] for row in rows])
    cluster_ids = np.array([row[1] for row in rows])
    centroids = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert [row[2] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97
    # The edge-case reports are random mixtures, so they have no cluster structure.
    if model_tables is not awkward:
        assert np.sum(assigned_distances**2) <= 0.4 * np.sum(
            (points - points.mean(axis=0)) ** 2
        )


@pytest.mark.parametrize("profiles", [1, 3, 8, 9])
def test_few_distinct_profiles_leave_no_cluster_empty(spark, profiles):
    reports = [report(n, "Lungs. " + "New. " * (n % profiles)) for n in range(30)]
    rows = collect_tuples(cluster_profiles(create_df(spark, reports)))
    assert {row[1] for row in rows} == set(range(min(profiles, 8)))


def test_held_out_reviews_do_not_influence_the_model(spark):
    reports_df = create_df(
        spark,
        [report(n, f"Lung: {n} mm nodule" if n % 2 else "Lung") for n in range(30)],
    )

    def predict_probabilities(held_out_label):
        reviews = [
            {
                "review_id": n,
                "report_sid": n,
                "reviewed_at": datetime_at_day(0),
                "nodule_present": bool(n % 2) if n % 5 else held_out_label,
            }
            for n in range(30)
        ]
        return predict_review_labels(
            reports_df, create_df(spark, reviews, "chart_reviews")
        ).drop("truth")

    assert_same_rows(predict_probabilities(True), predict_probabilities(False))


def test_held_out_labels_do_not_influence_the_assertions(spark):
    labels = [
        {"label_id": 5 * n, "phrase_text": "A mass", "assertion_label": "absent"}
        for n in range(20)
    ]
    labels.append(
        {"label_id": 1, "phrase_text": "A mass", "assertion_label": "present"}
    )
    result_df = predict_assertions(
        create_df(spark, labels, "phrase_labels"), create_df(spark, [])
    )
    assert {row[4] for row in collect_tuples(result_df)} == {"present"}


def test_dictated_score_does_not_leak_into_category_model(spark):
    categories = ["1", "4B", "4B"]
    impressions = {
        "1": "Lung-RADS 1, follow-up in 1 year",
        "4B": "LR 4B: very suspicious mass",
    }
    reports = [
        report(
            n,
            f"Lungs. {impressions[categories[n % 3]]}",
            diag_codes=[f"LUNGRADS {categories[n % 3]}"],
        )
        for n in range(40)
    ]
    assert {
        row[3]
        for row in collect_tuples(predict_rads_category(create_df(spark, reports)))
    } == {"4B"}


def test_word_in_descriptor_contexts_is_suggested_as_descriptor(spark):
    templates = ["There is a {} nodule", "One {} mass is seen", "It looks {} today"]
    sentences = [
        t.format(word)
        for t in templates
        for word in ("calcified", "spiculated", "cavitary")
    ]
    sentences += [
        "The heart is normal",
        "The liver is normal",
        "It looks stable",
        None,
        " ",
    ]
    reports_df = create_df(
        spark, [report(n, text) for n, text in enumerate(sentences * 2)]
    )
    assert [row[:3] for row in collect_tuples(suggest_vocabulary(reports_df))] == [
        ("desc", 1, "cavitary")
    ]


def test_suggestions_are_ranked_and_exclude_existing_vocabulary(spark, tables):
    rows = collect_tuples(learning.learned_vocabulary_suggestions(spark, tables.folder))
    for category, category_rows in group_by(sorted(rows), lambda row: row[0]).items():
        assert [row[1] for row in category_rows] == list(
            range(1, len(category_rows) + 1)
        )
        assert all(0 < row[3] < 1 for row in category_rows)
        assert not any(
            rules.search(rules.PATTERNS[category], row[2]) for row in category_rows
        )


def test_suggestions_cover_known_vocabulary_gaps_without_false_positives(spark, large):
    rows = collect_tuples(learning.learned_vocabulary_suggestions(spark, large.folder))
    suggested = {(category, term) for category, _, term, *_ in rows}
    assert suggested >= {("desc", "part-solid"), ("rec_task", "ldct"), ("loc", "rul")}
    assert suggested.isdisjoint(
        [("prog", "benign"), ("prog", "unchanged"), ("loc", "knee")]
    )
    assert [term for _, term in suggested if "density" in term] == ["nodular density"]
