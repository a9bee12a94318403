"""Tests for the GRU's gradients and the language identifier's held-out accuracy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from notespan.llm import jobs
from notespan.llm.gru import PAD_ID, BiGRU, GRUDirection
from notespan.llm.language import LanguageModel, _sample_passages, train_language_model
from tests.llm.support import collect_sorted_tuples, create_df, read_rows

LABELLED_SCHEMA = "text string, lang string"


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network_fp32 = BiGRU.random(labels=3, hidden=4, embedded=2, rng=rng)
    weights_fp64 = [param.astype(np.float64) for param in network_fp32.weights()]
    network = BiGRU(GRUDirection(*weights_fp64[:4]), GRUDirection(*weights_fp64[4:]))
    symbols = rng.integers(5, size=(7, 3))
    labels = np.array([2, 0, 1])
    symbols[4:, 1] = PAD_ID

    def compute_loss():
        label_probs = network.probabilities(symbols)[:, labels, np.arange(3)]
        return -np.log(label_probs[symbols != PAD_ID]).mean()

    for param, gradient in zip(network.weights(), network.gradients(symbols, labels)):
        delta = 1e-7 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def compute_reference_logits(direction, symbols):
    """Yield per-step logits using a scalar implementation of the standard GRU equations."""
    embedding, gate_weights, candidate_weights, output_weights = (
        param.tolist() for param in direction
    )
    hidden_size = len(candidate_weights)
    state = [0.0] * hidden_size
    for symbol in symbols:
        inputs = [*(row[symbol] for row in embedding), 1.0]
        gates = [
            1 / (1 + math.exp(-2 * math.sumprod(row, state + inputs)))
            for row in gate_weights
        ]
        reset_state = [gate * old for gate, old in zip(gates, state)]
        candidate = [
            math.tanh(math.sumprod(row, inputs + reset_state))
            for row in candidate_weights
        ]
        state = [
            z * old + (1 - z) * new
            for z, old, new in zip(gates[hidden_size:], state, candidate)
        ]
        yield [math.sumprod(row, state) for row in output_weights]


def test_predictions_match_python_reference(spark):
    network = BiGRU.random(labels=3, hidden=4, embedded=2, rng=np.random.default_rng(1))
    texts = ["a", "Exactly8", "Émile reads 日本 and 😀 all day"]
    predictions_df = LanguageModel(network, ("x", "y", "z"), 8).identify(
        create_df(spark, enumerate(texts))
    )
    for row in predictions_df.collect():
        byte_ids, byte_probs = list(row.text.encode().lower()), []
        for start in range(0, len(byte_ids), 8):
            window = (byte_ids[start : start + 8] + [PAD_ID] * 8)[:8]
            backward_logits = reversed(
                list(compute_reference_logits(network.backward, window[::-1]))
            )
            for logits_pair in zip(
                compute_reference_logits(network.forward, window), backward_logits
            ):
                exp_logits = [math.exp(sum(logits)) for logits in zip(*logits_pair)]
                byte_probs.append([value / sum(exp_logits) for value in exp_logits])
        mean_probs = [
            sum(column) / len(byte_ids) for column in zip(*byte_probs[: len(byte_ids)])
        ]
        assert row.lang_pred == "xyz"[mean_probs.index(max(mean_probs))]
        assert row.score == pytest.approx(max(mean_probs), abs=1e-5)


def test_ties_are_broken_by_language_sort_order(spark):
    model = train_language_model(
        create_df(spark, [("b", "zz"), ("a", "aa")], LABELLED_SCHEMA), steps=0
    )
    model.network.forward.output[:] = model.network.backward.output[:] = 0
    prediction = model.identify(create_df(spark, [(1, "b")])).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", 0.5)


def test_passages_are_sampled_across_entire_text(spark):
    long_text, short_text = (
        " ".join(f"w{i}" for i in range(size)) for size in (100_000, 2000)
    )
    df = create_df(spark, [(long_text, "long"), (short_text, "short")], LABELLED_SCHEMA)
    sample = _sample_passages(df, size=400, stride=512, overlap=64, seed=0).to_pylist()
    offsets = [
        long_text.index(row["passage"]) for row in sample if row["lang"] == "long"
    ]
    assert len(sample) <= 400 and {
        10 * offset // len(long_text) for offset in offsets
    } == set(range(10))
    sampled_text = " ".join(row["passage"] for row in sample if row["lang"] == "short")
    assert all(
        short_text[start : start + 64] in sampled_text
        for start in range(len(short_text))
    )


def test_supports_thousands_of_languages(spark):
    df = create_df(spark, [(f"word{i}", f"l{i}") for i in range(2500)], LABELLED_SCHEMA)
    model = train_language_model(df, window=8, steps=2)
    assert len(model.languages) == 2500
    assert model.identify(df).where("lang_pred LIKE 'l%'").count() == 2500


def generate_synthetic_text(rng, syllables, num_words):
    """Generate text in a synthetic language. The two languages below differ only in letter order."""
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


FORWARD = ["abc", "bca", "cab"]
BACKWARD = ["cba", "acb", "bac"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [(generate_synthetic_text(rng, FORWARD, 20), "fw") for _ in range(60)]
    rows += [(generate_synthetic_text(rng, BACKWARD, 20), "bw") for _ in range(10)]
    rows += [(None, "xx"), ("123", "xx"), ("abc", None), rows[0]]
    return train_language_model(
        create_df(spark, rows, LABELLED_SCHEMA), window=16, steps=120
    )


def test_prediction_uses_every_byte_of_long_text(spark, model):
    rng = random.Random(9)
    text = f"{generate_synthetic_text(rng, FORWARD, 5_000)} {generate_synthetic_text(rng, BACKWARD, 15_000)}"
    row = model.identify(create_df(spark, [(1, text)])).first()
    assert row.lang_pred == "bw" and row.score == pytest.approx(0.75, abs=0.05)
    assert row.lang_bytes["fw"] / len(text) == pytest.approx(0.25, abs=0.03)


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("bw", "fw")
    rows = [
        (text, 5, "zz") for text in (None, "", "12 + 3 😀", "ABCBCA CABABC", "日本")
    ]
    predictions = model.identify(
        create_df(spark, rows, "text string, score int, lang string")
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert (
        predictions[3].lang_pred == "fw" and predictions[4].lang_pred in model.languages
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("abc", "fw")], ("fw", 1.0))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    predictions_df = model.identify(create_df(spark, [(1, "xyz")]))
    assert collect_sorted_tuples(predictions_df.select("lang_pred", "score")) == [
        expected
    ]
    assert model.identify(create_df(spark, [])).collect() == []


def test_held_out_accuracy_exceeds_97_percent(spark, folder):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(folder, "documents")}
    rows = jobs.language_id(spark, folder).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
