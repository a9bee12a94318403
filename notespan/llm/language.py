"""Language identification with a bidirectional GRU that labels every byte.

Each text is processed in full as consecutive fixed-size windows, with A-Z lowercased. Windowing
keeps batches rectangular regardless of text length. A document's probabilities are the mean of its
per-byte probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from notespan.llm import arrays, corpus
from notespan.llm.gru import PAD_ID, BiGRU
from notespan.llm.words import concat_text_bytes
from notespan.operators.joins import lookup
from notespan.sources.scratch import materialize

UNDETERMINED = "und"

_HAS_LETTER = r"\p{L}"

# Sized so that a step's arrays fit in the CPU cache.
_WINDOWS_PER_INFERENCE_BATCH = 768

# Reduces the texts and windows per batch when the number of languages is very large.
_OUTPUTS_PER_BATCH = 1 << 18

_RESULT_SCHEMA = "lang_pred string, score double, lang_bytes map<string, bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with its output labels and window size in bytes."""

    network: BiGRU
    languages: tuple[str, ...]
    window: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language, its probability, and the byte count per language.

        The columns are ``lang_pred``, ``score`` and ``lang_bytes``; the last reveals mixed-language
        texts. A text that is null or has no letters is ``und`` with score 0. Ties go to the
        language that sorts first. Rows are scored independently, and an empty table gives an empty
        result.
        """
        predict_udf = corpus.text_function(self._label, _RESULT_SCHEMA, 1 << 20)
        is_identified = col("text").rlike(_HAS_LETTER) & (
            col("lang_pred") != UNDETERMINED
        )
        return corpus.with_struct_fields(docs, predict_udf("text")).withColumns(
            {
                "lang_pred": when(is_identified, col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": when(is_identified, col("score")).otherwise(0.0),
            }
        )

    def _label(self, texts: pa.Array) -> pa.StructArray:
        batch_size = max(1, _OUTPUTS_PER_BATCH // len(self.languages))
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        )
        return pa.concat_arrays(
            [
                self._pool(batch, min(batch_size, _WINDOWS_PER_INFERENCE_BATCH))
                for batch in batches
            ]
        )

    def _pool(self, texts: pa.Array, windows_per_batch: int) -> pa.StructArray:
        data, bounds = _to_lowercase_bytes(texts)
        lengths = np.diff(bounds)
        windows_per_text = -(-lengths // self.window)
        window_bounds = arrays.sizes_to_offsets(windows_per_text)
        windows = np.full((window_bounds[-1], self.window), PAD_ID, np.int16)
        windows.reshape(-1)[
            arrays.concat_ranges(window_bounds[:-1] * self.window, lengths)
        ] = data

        rows = arrays.owners(windows_per_text)
        n_langs = len(self.languages)
        prob_sum = np.zeros((len(texts), n_langs))
        votes = np.zeros((len(texts), n_langs), np.int64)
        for start in range(0, len(windows), windows_per_batch):
            batch = slice(start, start + windows_per_batch)
            symbols = windows[batch].T.astype(np.intp, order="C")
            is_byte = (symbols != PAD_ID)[:, None]
            probabilities = self.network.probabilities(symbols) * is_byte
            labels = (
                probabilities == probabilities.max(axis=1, keepdims=True)
            ) & is_byte
            np.add.at(
                prob_sum, rows[batch], probabilities.sum(axis=0).T.astype(np.float64)
            )
            np.add.at(votes, rows[batch], labels.sum(axis=0).T)

        scores = prob_sum.max(axis=1) / np.maximum(prob_sum.sum(axis=1), 1)
        names, (text_idx, lang_idx) = pa.array(self.languages), np.nonzero(votes)
        offsets = arrays.sizes_to_offsets(np.count_nonzero(votes, axis=1)).astype(
            np.int32
        )
        return arrays.to_struct_array(
            lang_pred=names.take(prob_sum.argmax(axis=1)),
            score=scores,
            lang_bytes=pa.MapArray.from_arrays(
                offsets, names.take(lang_idx), votes[text_idx, lang_idx]
            ),
        )


def train_language_model(
    labelled: DataFrame,
    sample_passages: int = 20_000,
    passage_characters: int = 512,
    hidden: int = 16,
    embedded: int = 8,
    window: int = 64,
    steps: int = 400,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    With no training data, the model predicts ``und`` for every text.

    Args:
        sample_passages: The maximum training sample size. Each text is split into passages that
            cover it in full, and each language's quota is sampled uniformly from its passages.
            A language that does not exceed its quota contributes all of its passages.
        passage_characters: The stride between passages. They overlap by one window.
        hidden: The hidden state size of each direction.
        embedded: The byte embedding dimension.
        steps: The number of weight updates, each from ``batch_size`` windows.
    """
    sample = _sample_passages(
        labelled, sample_passages, passage_characters, window, seed
    )
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded_langs.dictionary.to_pylist()) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    network = BiGRU.random(len(languages), hidden, embedded, rng)
    if len(languages) > 1:
        passages = sample["passage"].combine_chunks()
        labels = encoded_langs.indices.to_numpy()
        batches = _iter_training_batches(passages, labels, window, batch_size, rng)
        network.train(batches, np.linspace(0.03, 0.001, steps))
    return LanguageModel(network, languages, window)


def _sample_passages(
    labelled: DataFrame, size: int, stride: int, overlap: int, seed: int
) -> pa.Table:
    """Sample at most ``size`` rows of ``lang`` and ``passage``, deduplicated and sorted."""
    valid = labelled.where(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    ).selectExpr(
        "string(lang) AS lang",
        "text",
        f"xxhash64(text, {seed}) AS seed",
        f"int(greatest(ceil((length(text) - {overlap}) / {stride}), 1)) AS passages",
    )
    totals = materialize(valid.groupBy("lang").agg(F.sum("passages").alias("total")))
    quota = size / max(1, totals.count())

    # Approximate each passage's rank in a random permutation of its language's passages.
    rank = f"pmod(xxhash64(seed, place), {1 << 53}) / {1 << 53} * (total - 1)"
    sample_expr = f"explode(filter(sequence(0, passages - 1), place -> {rank} < {quota}D)) AS place"
    with_totals = lookup(valid, totals, "lang", spread_by="seed", key_counts=totals)
    passages = with_totals.selectExpr("*", sample_expr).selectExpr(
        "lang",
        f"{rank} AS draw",
        f"substr(text, 1 + place * {stride}, {stride + overlap}) passage",
    )
    sample = passages.distinct().orderBy("draw", "lang").limit(size).toArrow()
    return sample.sort_by([("lang", "ascending"), ("passage", "ascending")])


def _iter_training_batches(
    passages: pa.Array,
    labels: np.ndarray,
    window: int,
    batch_size: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling languages uniformly.

    Some windows are truncated to mimic the final window of a text.
    """
    data, bounds = _to_lowercase_bytes(passages)
    lang_starts, lang_counts = arrays.find_runs(labels)
    offsets = np.arange(window)[:, None]
    while True:
        languages = rng.integers(len(lang_starts), size=batch_size)
        passage_idx = lang_starts[languages] + rng.integers(lang_counts[languages])
        n_bytes = bounds[passage_idx + 1] - bounds[passage_idx]
        lengths = np.minimum(
            np.minimum(rng.integers(1, 4 * window, batch_size), window), n_bytes
        )
        starts = bounds[passage_idx] + rng.integers(n_bytes - lengths + 1)
        symbols = data.take(starts + offsets, mode="clip").astype(np.intp)
        yield np.where(offsets < lengths, symbols, PAD_ID), languages


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = concat_text_bytes(texts)
    return np.frombuffer(data.lower(), np.uint8), bounds
