"""Tests for nodule ID assignment, using synthetic patient histories with known ground truth."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from notespan.analytics import tracking
from notespan.analytics.facts import LUNG_MENTIONS
from notespan.analytics.tracking import assign_nodule_ids
from notespan.operators.current import current_facts
from notespan.plans.nodules import nodule_identity_tracking
from tests.brute.tables import group_by
from tests.support import datetime_at_day, create_df, report, collect_dicts


def map_to_first_mentions(spark, reports, exams=(), **options) -> dict[str, str]:
    """Map each mention to the first mention of the same nodule.

    Mentions are labelled by sentence; a ``+`` suffix marks the second mention in a sentence.
    """
    input_dfs = create_df(spark, reports), create_df(spark, list(exams), "rad_exams")
    rows = collect_dicts(assign_nodule_ids(*input_dfs, **options).orderBy("end_pos"))
    labels = {}
    for row in rows:
        label = "{report_sid}:{note_type}:{phrase_no}".format(**row)
        labels[format_mention_id(row)] = label + "+" * (label in labels.values())
    return {labels[format_mention_id(row)]: labels[row["nodule_id"]] for row in rows}


def format_mention_id(row: dict, prefix: str = "") -> str:
    return ":".join(
        str(row[prefix + column]) for column in ("report_sid", "note_type", "end_pos")
    )


def test_tracks_restated_growing_omitted_and_new_nodules(spark):
    baseline = "Lungs: 5 mm solid nodule in the right upper lobe. RUL: 6 mm ground glass nodule"
    reports = [
        report(
            1, "Largest lung nodule is 6 mm", f"{baseline}. A 12 mm left adrenal nodule"
        ),
        report(2, None, "Lungs: no nodule exceeds 7 mm. 4 mm nodule in the lingula"),
        report(
            3,
            None,
            "Lungs: a new 5 mm nodule at the right apex. 6 mm soft tissue nodule, RUL. "
            "5 mm nonsolid nodule, RUL. Impression: 6 x 5 mm solid nodule",
        ),
        report(4, None, baseline, patient_sid=2),
    ]
    assert map_to_first_mentions(spark, reports * 2) == {
        "1:rep:1": "1:rep:1",
        "1:rep:2": "1:rep:2",
        "1:imp:1": "1:rep:2",
        "2:rep:2": "2:rep:2",
        "3:rep:1": "3:rep:1",
        "3:rep:2": "1:rep:1",
        "3:rep:3": "1:rep:2",
        "3:rep:4": "1:rep:1",
        "4:rep:1": "4:rep:1",
        "4:rep:2": "4:rep:2",
    }


@pytest.mark.parametrize("stretch", [2, 64])
def test_handles_skipped_mentions_missing_lobes_and_multiple_nodules_per_sentence(
    spark, stretch
):
    two_nodules = (
        "4 mm nodule in the right upper lobe and 12 mm nodule in the left lower lobe"
    )
    histories = {
        1: [
            "5 mm solid nodule, RUL. 14 mm GGO, RUL",
            "14 mm GGO, RUL",
            "5 mm solid nodule, RUL",
        ],
        2: [
            "9 mm solid nodule, RUL",
            "The 9 mm solid lung nodule is unchanged",
            "9 mm mass, LLL",
        ],
        3: [two_nodules, "LLL: 13 mm nodule, previously 12 mm, RUL: 4 mm nodule"],
        4: ["A 4 mm solid nodule, RUL. A second 4 mm solid nodule, RUL"],
        5: [
            "A nodular density lies in the lingula. It measures 0.6 × 0.5 cm",
            "LUL nodule, 6-mm",
        ],
    }
    reports = [
        report(10 * patient + visit, None, f"Lungs: {text}", patient_sid=patient)
        for patient, texts in histories.items()
        for visit, text in enumerate(texts)
    ]
    first_mentions = map_to_first_mentions(spark, reports, stretch=stretch)
    assert sorted(group_by(sorted(first_mentions), first_mentions.get).values()) == [
        ["10:rep:1", "12:rep:1"],
        ["10:rep:2", "11:rep:1"],
        ["20:rep:1", "21:rep:1"],
        ["22:rep:1"],
        ["30:rep:1", "31:rep:1+"],
        ["30:rep:1+", "31:rep:1"],
        ["40:rep:1"],
        ["40:rep:2"],
        ["50:rep:2", "51:rep:1"],
    ]


@pytest.mark.parametrize("stretch", [8, 64])
def test_links_nodule_after_hundreds_of_reports_omit_it(spark, stretch):
    texts = [
        "5 mm solid nodule, RUL. 30 mm mass, RML",
        *["12 mm GGO, LLL. A new 3 mm nodule, LUL"] * 200,
        "6 mm nodule, RUL. The 30 mm lung mass is unchanged. 12 mm GGO, LLL. 9 mm nodule, RLL",
    ]
    reports = [report(sid, None, f"Lungs: {text}") for sid, text in enumerate(texts)]
    first_mentions = map_to_first_mentions(spark, reports, stretch=stretch)
    last_report_links = [
        first_mentions[f"201:rep:{phrase_no}"] for phrase_no in range(1, 5)
    ]
    assert last_report_links == ["0:rep:1", "0:rep:2", "1:rep:1", "201:rep:4"]
    assert len(first_mentions) == 406 and len(set(first_mentions.values())) == 204


def generate_shared_registration_reports(length: int) -> list[dict]:
    """Generate reports with random nodules, simulating many people sharing one patient ID."""
    rng = random.Random(6)

    def make_sentence():
        kind = f"{rng.choice(['', '', '', 'new'])} {rng.choice(['', 'solid', 'ground glass'])}"
        return f"{rng.choice([3, 4, 9, 25])} mm {kind} lung nodule {rng.choice(['', 'RUL', 'LLL'])}"

    texts = (
        ". ".join(make_sentence() for _ in range(rng.randint(1, 4)))
        for _ in range(length)
    )
    return [report(sid, None, text) for sid, text in enumerate(texts)]


def test_nodule_ids_are_independent_of_chunk_size(spark):
    input_dfs = create_df(spark, generate_shared_registration_reports(32)), create_df(
        spark, [], "rad_exams"
    )
    unchunked, *chunked = (
        sorted(assign_nodule_ids(*input_dfs, n).collect()) for n in (100_000, 2, 17)
    )
    assert chunked == [unchunked, unchunked]
    keys = [
        (row.report_sid, row.nodule_id)
        for row in unchunked
        if row.link != "same_report"
    ]
    assert len(set(keys)) == len(keys) > 2 * len({row.nodule_id for row in unchunked})


def test_rows_per_task_stay_bounded_for_long_histories(spark, monkeypatch):
    chunk_row_counts = []
    original_link_fn = tracking._links_by_stretch

    def record_chunk_sizes(ends_df, required_df, stretch):
        counts_df = (
            required_df.selectExpr(f"position div {stretch} AS part")
            .groupBy("part")
            .count()
        )
        chunk_row_counts.extend(
            count for _, count in counts_df.collect() if stretch > 100
        )
        return original_link_fn(ends_df, required_df, stretch)

    monkeypatch.setattr(tracking, "_links_by_stretch", record_chunk_sizes)
    # New nodules never recur, and each small nodule is too small to match one that has grown.
    filler = [
        "New 3 mm lung nodule, LUL",
        *(f"{mm} mm lung nodule, RLL" for mm in (2, 6, 14)),
    ]
    texts = ["9 mm lung mass, RML", *filler * 99, "9 mm lung mass, RML"]
    first_mentions = map_to_first_mentions(
        spark, [report(*row) for row in enumerate(texts)], stretch=100
    )
    assert first_mentions["397:imp:1"] == "0:imp:1"
    # At a chunk boundary, three observations can link to a parent, with three candidates for each
    # of the four nodule types.
    assert 0 < max(chunk_row_counts) <= 3 + 3 * 4


def test_extracts_lobe_and_texture_at_any_distance_from_measurement(spark):
    filler = "which was looked at with great care " * 9
    texts = [
        f"Lungs: a 7 mm nodule, {filler}is solid and lies in the left lower lobe",
        f"Lungs: in the RML a ground glass nodule, {filler}measures 7 mm",
        f"Lungs: scarring in the RUL {filler}7 mm nodule in the lingula {filler}clear RLL",
        f"Lungs: a nodule in the RUL {filler}hilar node of 7 mm",
        "Lungs: no nodule larger than 6 mm in the right upper lobe. No new 4 mm nodule, LLL",
        "lungs: 7 mm nodule pleura: fluid at the left base upper abdomen: fatty liver",
    ]
    reports_df = create_df(
        spark, [report(sid, None, text) for sid, text in enumerate(texts)]
    )
    result_df = assign_nodule_ids(reports_df, create_df(spark, [], "rad_exams"))
    assert sorted(result_df.select("report_sid", "lobe", "texture").collect()) == [
        (0, "LLL", "solid"),
        (1, "RML", "ground_glass"),
        (2, "LUL", None),
        (5, None, None),
    ]


def test_missing_report_fields_fall_back_to_exam_registry(spark):
    text = "5 mm lung nodule, LLL"
    null_fields = {"patient_sid": None, "exam_at": None}
    reports = [
        report(5, text),
        *(report(sid, text, **null_fields) for sid in (6, 7, 8)),
    ]
    exams = [{"exam_sid": 6, "patient_sid": 1, "exam_at": datetime_at_day(0)}] * 2
    assert map_to_first_mentions(spark, reports, exams) == {
        "5:imp:1": "6:imp:1",
        "6:imp:1": "6:imp:1",
        "7:imp:1": "7:imp:1",
        "8:imp:1": "8:imp:1",
    }


def test_recovers_synthetic_nodules_with_stable_ids(spark):
    rng = random.Random(5)
    reports = []
    ground_truth = {}
    for patient in range(60):
        nodules = [
            (
                rng.choice(["RUL", "RLL", "LUL"]),
                rng.choice(["solid", "part-solid"]),
                rng.uniform(3, 20),
            )
            for _ in range(rng.randint(1, 4))
        ]
        for visit in range(5):
            sid, sentences = 10 * patient + visit, []
            for nodule_idx in rng.sample(range(len(nodules)), len(nodules)):
                lobe, texture, baseline_mm = nodules[nodule_idx]
                measured_mm = baseline_mm * 1.05**visit + rng.uniform(-0.5, 0.5)
                lobe_suffix = f", {lobe}" if rng.random() > 0.1 else ""
                text = f"{measured_mm:.0f} mm {texture} lung nodule{lobe_suffix}"
                if rng.random() < 0.2:
                    continue
                if sentences and " and " not in sentences[-1] and rng.random() < 0.3:
                    sentences[-1] += f" and {text}"
                    ground_truth[f"{sid}:rep:{len(sentences)}+"] = patient, nodule_idx
                else:
                    sentences.append(text)
                    ground_truth[f"{sid}:rep:{len(sentences)}"] = patient, nodule_idx
            reports.append(report(sid, None, ". ".join(sentences), patient_sid=patient))

    def get_same_nodule_pairs(labels):
        clusters = group_by(sorted(labels), labels.get).values()
        return {pair for members in clusters for pair in combinations(members, 2)}

    first_mentions = map_to_first_mentions(spark, reports)
    predicted_pairs = get_same_nodule_pairs(first_mentions)
    true_pairs = get_same_nodule_pairs(ground_truth)
    assert len(predicted_pairs & true_pairs) >= 0.95 * max(
        len(predicted_pairs), len(true_pairs)
    )
    early_first_mentions = map_to_first_mentions(
        spark, [r for r in reports if r["report_sid"] % 10 < 3]
    )
    assert early_first_mentions.items() <= first_mentions.items()


def test_nodule_belongs_to_one_patient_and_uses_first_mention_id(spark, tables):
    rows = collect_dicts(nodule_identity_tracking(spark, tables.folder))
    mentions_by_id = {format_mention_id(row): row for row in rows}
    texts_by_report = {r.report_sid: r.texts for r in tables.current}
    assert len(mentions_by_id) == len(rows)
    for row in rows:
        text_prefix = texts_by_report[row["report_sid"]][row["note_type"]][
            : row["end_pos"]
        ]
        assert text_prefix.lower().endswith(("mm", "cm", "meter", "meters"))
        first_mention = mentions_by_id[row["nodule_id"]]
        assert (row["link"] == "first") == (first_mention is row)
        assert first_mention["patient_sid"] == row["patient_sid"]
        assert (
            first_mention["report_sid"] == row["report_sid"]
            or first_mention["exam_date"] <= row["exam_date"]
        )


def test_nodule_ids_agree_with_hand_labelled_pairs(spark, sample):
    rows = collect_dicts(nodule_identity_tracking(spark, sample.folder))
    nodule_by_mention = {format_mention_id(row): row["nodule_id"] for row in rows}
    labelled_pairs = [
        vars(pair)
        for pair in sample.mention_pair_labels
        if pair.same_nodule is not None
    ]
    agreements = [
        (nodule_by_mention[left_id] == nodule_by_mention[right_id])
        == pair["same_nodule"]
        for pair in labelled_pairs
        if {
            left_id := format_mention_id(pair),
            right_id := format_mention_id(pair, "other_"),
        }
        <= nodule_by_mention.keys()
    ]
    assert len(agreements) > 0.95 * len(labelled_pairs) and sum(agreements) > 0.9 * len(
        agreements
    )


def test_extracts_same_mentions_from_long_and_short_texts(spark):
    findings = (
        "Lungs: 6 × 5 mm solid nodule, RUL 📌 and a new 4 mm GGO, LLL. A mass lies in the lingula.\n"
        "It measures 2 cm pleura: clear. Stable 3 mm nodule."
    )
    reports = [
        report(n, None, "Régular 📌 outline. " * n + findings) for n in (1, 5000)
    ]
    rows = current_facts(create_df(spark, reports), LUNG_MENTIONS).collect()
    short_result, long_result = (
        [(m.lobe, m.texture, m.size_mm, m.is_new) for m in r.mentions] for r in rows
    )
    assert long_result == short_result
    assert short_result == [
        ("RUL", "solid", 6, False),
        ("LLL", "ground_glass", 4, True),
        ("LUL", None, 20, False),
        (None, None, 3, False),
    ]
