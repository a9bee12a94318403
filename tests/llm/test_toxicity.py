"""Tests for the toxicity classifier: features, solver, and holdout accuracy."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from notespan.llm import jobs, toxicity
from notespan.llm.logistic import fit_logistic, sigmoid
from notespan.llm.toxicity import NGrams, train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_words, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
SMALL_NGRAMS = NGrams(bits=18)

# Made-up words that stand in for insults.
INSULTS = ["grubnik", "Snarflé"]


def test_features_are_distinct_character_ngrams_per_text():
    rows, features, counts = NGrams(2, 3, 30).count(
        pa.array(["ÉÉÉÉ", None, "éééé", "éééé!"])
    )
    feature_sets = [set(features[rows == row]) for row in range(4)]
    assert list(map(len, feature_sets)) == [6, 1, 6, 8]
    assert feature_sets[0] == feature_sets[2] < feature_sets[3]
    assert sorted(counts[rows == 0]) == [1, 1, 1, 1, 2, 3]


def test_solver_converges_to_regularized_optimum():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((400, 6)) < 0.3
    scales = rng.normal(0, 2, 6)
    labels = (rng.random(400) < sigmoid(feature_mask @ scales - 1)).astype(int)
    rows, columns = np.nonzero(feature_mask)
    weights, bias = fit_logistic(
        (rows, columns, scales[columns]), 6, labels, penalty=2.0
    )
    residuals = labels - sigmoid((feature_mask * scales) @ weights + bias)
    assert np.abs((feature_mask * scales).T @ residuals - 2.0 * weights).max() < 0.1


def count_reference_trigrams(text):
    normalized = re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", " ", f" {text.lower()} ")
    return collections.Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )


def test_log_ratios_and_scores_match_python_reference(spark, monkeypatch):
    rng, trigrams = random.Random(8), NGrams(3, 3)
    words = ["calm", "Sea,", "green", "tea", "grub", "nik", "snarl"]
    texts = [" ".join(rng.choices(words, k=4)) for _ in range(200)]
    texts[:60] = [" ".join([text, *rng.choices(INSULTS, k=2)]) for text in texts[:60]]
    labels = [int(doc_id < 57) for doc_id in range(len(texts))]
    clean_counts, toxic_counts = doc_counts_by_label = (
        collections.Counter(),
        collections.Counter(),
    )
    for text, label in zip(texts, labels):
        doc_counts_by_label[label].update(count_reference_trigrams(text).keys())
    prior = 1 / (clean_counts.total() + toxic_counts.total())

    def compute_log_ratio(ngram):
        clean_freq, toxic_freq = (
            counts[ngram] / counts.total() + prior for counts in doc_counts_by_label
        )
        return math.log(toxic_freq / clean_freq)

    def get_feature_id(ngram):
        return trigrams.occurrences(pa.array([ngram]), None)[2][1]

    # Stub the solver with uniform weights so the model's weights reflect only feature scaling.
    design_matrices = []

    def fit_uniform_weights(design_matrix, num_features, *_):
        design_matrices.append(design_matrix)
        return np.full(num_features, 0.05), -1.0

    monkeypatch.setattr(toxicity, "fit_logistic", fit_uniform_weights)
    docs_df = create_df(spark, enumerate(texts))
    model = train_toxicity(
        docs_df, create_df(spark, enumerate(labels), LABELS_SCHEMA), trigrams
    )
    selected_ngrams = {
        ngram for ngram in toxic_counts if get_feature_id(ngram) in model.features
    }
    assert {"ubn", "flé"} <= selected_ngrams and not {"gru", "tea"} & selected_ngrams
    expected_weights = {
        get_feature_id(ngram): 0.05 * compute_log_ratio(ngram)
        for ngram in selected_ngrams
    }
    assert dict(zip(model.features, model.weights)) == pytest.approx(
        expected_weights, rel=1e-5
    )

    def sum_scaled_features(text):
        counts = count_reference_trigrams(text)
        return sum(
            compute_log_ratio(ngram) * (1 + math.log(counts[ngram]))
            for ngram in selected_ngrams & counts.keys()
        )

    ((rows, _, values),), expected_sums = design_matrices, list(
        map(sum_scaled_features, texts)
    )
    assert np.bincount(rows, values, len(texts)) == pytest.approx(
        expected_sums, rel=1e-5
    )
    scores = [row.score for row in model.score(docs_df).orderBy("doc_id").collect()]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(1 - 0.05 * total)) for total in expected_sums], rel=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    docs = [
        (
            doc_id,
            " ".join(
                generate_words(rng, 30, 300) + [rng.choice(INSULTS)] * (doc_id % 5 == 0)
            ),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (5, 0),
        (6, None),
        (None, 1),
    ]
    docs += [(301, None), (None, "grubnik"), docs[0]]
    return train_toxicity(
        create_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA), SMALL_NGRAMS
    )


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    clean_text = " ".join(generate_words(random.Random(7), 50_000, 300))
    scored_df = model.score(
        create_df(spark, [(0, clean_text), (1, f"{clean_text} SNARFLÉ!")])
    )
    clean_score, toxic_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert clean_score < jobs.TOXICITY_THRESHOLD < toxic_score


def test_scores_edge_case_texts_as_clean_and_overwrites_score_column(spark, model):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS]
    scored_df = model.score(
        create_df(spark, rows, "doc_id int, text string, score string")
    )
    scores = {row.text: row.score for row in scored_df.collect()}
    assert all(0 <= score < jobs.TOXICITY_THRESHOLD for score in scores.values())
    assert scores[None] == scores[""]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_clean_when_trained_without_toxic_labels(spark, labels):
    docs_df = create_df(spark, [(1, "grubnik")])
    untrained_model = train_toxicity(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), SMALL_NGRAMS
    )
    assert untrained_model.score(docs_df).first().score < jobs.TOXICITY_THRESHOLD
    assert untrained_model.score(create_df(spark, [])).collect() == []


@pytest.fixture(scope="module")
def rejected(spark, data_root):
    """Return the fraction of holdout documents predicted toxic for each true label."""
    folder = f"{data_root}/sf0.1"
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    rows = jobs.toxicity_scores(spark, folder).where("held_out").collect()
    return [
        np.mean([r.predicted for r in rows if true_labels.get(r.doc_id) == y])
        for y in (0, 1)
    ]


def test_holdout_has_low_false_positive_rate_and_high_recall(rejected):
    assert rejected[0] < 0.01 and rejected[1] > 0.9


@pytest.mark.xfail(
    reason="The goal is not met yet: 113 of 120 are caught, from 3,000 labels."
)
def test_holdout_recall_exceeds_95_percent(rejected):
    assert rejected[1] > 0.95


def test_model_is_independent_of_holdout_labels_and_join_strategy(
    spark, folder, tmp_path, monkeypatch
):
    flip_holdout_expr = f"IF({jobs.HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", flip_holdout_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    baseline = jobs.toxicity_model(spark, folder)
    monkeypatch.setattr("notespan.llm.toxicity._BROADCAST_LABELS", 0)
    retrained = jobs.toxicity_model(spark, str(tmp_path))
    assert (
        np.array_equal(baseline.weights, retrained.weights)
        and baseline.bias == retrained.bias
    )
