"""Tests for executor-side word splitting and hashing, and the duplicate detection built on them."""

from __future__ import annotations

import collections
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notespan.llm import arrays
from notespan.llm.repeats import (
    FIRST,
    LATER,
    STATE,
    VALUE,
    pack_entries,
    find_repeated_entries,
)
from notespan.llm.words import (
    CASE_INSENSITIVE,
    CASE_SENSITIVE,
    Spans,
    Words,
    iter_text_chunks,
)
from tests.llm.support import lowercase_ascii, create_df, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé😀\x00 \n\t ", max_size=40), max_size=8
)


@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_reference(texts):
    words = Words(pa.array(texts, pa.string()), CASE_INSENSITIVE)
    expected = [split_words(lowercase_ascii(text)) for text in texts]
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(flat_words)) == len(set(zip(hashes, flat_words)))


def test_long_word_hashes_depend_on_chunk_order():
    text = "aaaaaaaabbbbbbbbc bbbbbbbbaaaaaaaac a a\x00 \x00a \x00 \x00\x00"
    assert len(set(Words(pa.array([text]), CASE_SENSITIVE).hashes())) == 7


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    input_starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    starts, ends = arrays.merge_spans(input_starts, input_starts + lengths)
    assert list(arrays.concat_ranges(starts, ends - starts)) == sorted(
        set(arrays.concat_ranges(input_starts, lengths))
    )
    assert (starts[1:] > ends[:-1]).all()


def test_removing_spans_preserves_surrounding_whitespace():
    words = Words(pa.array(["a  b c\nd e", "untouched", "all gone"]), CASE_SENSITIVE)
    spans = Spans(*np.array([[0, 1, 3], [0, 4, 5], [2, 0, 2]]).T)
    assert words.without(spans).to_pylist() == ["a  \nd ", None, ""]


def test_chunking_never_splits_a_text():
    chunks = iter_text_chunks(pa.array(["ab", None, "x" * 50, "cd", "ef"]), 10)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 2), (2, 3), (3, 5)]


@pytest.mark.parametrize("parts", [1, 20, 100_000])
def test_duplicate_detection_is_independent_of_shuffle_partition_count(
    spark, settings, parts
):
    settings({"spark.sql.shuffle.partitions": str(parts)})
    rng = random.Random(0)
    keys = [0 if doc_index % 3 == 0 else rng.randrange(200) for doc_index in range(300)]
    docs_df = create_df(
        spark, [(doc_index - 100, str(key)) for doc_index, key in enumerate(keys)]
    )
    duplicates_df = find_repeated_entries(
        docs_df,
        lambda ids, texts: pack_entries(
            arrays.mix64(texts.cast("int64").to_numpy()), ids
        ),
        64,
    ).selectExpr("doc", STATE)
    key_counts = collections.Counter(keys)
    assert sorted(duplicates_df.collect()) == [
        (doc_index - 100, FIRST if keys.index(key) == doc_index else LATER)
        for doc_index, key in enumerate(keys)
        if key_counts[key] > 1
    ]


def test_entries_are_shuffled_once_as_flat_rows(spark):
    docs_df = create_df(spark, [(1, "-7"), (2, "-7"), (3, "8")])
    duplicates_df = find_repeated_entries(
        docs_df,
        lambda ids, texts: pack_entries(texts.cast("int64").to_numpy(), ids, 5),
        64,
    )
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert [dtype for _, dtype in duplicates_df.dtypes] == ["bigint"] * 3
    unpacked_df = duplicates_df.selectExpr("key", "doc", VALUE, STATE)
    assert sorted(unpacked_df.collect()) == [(-7, 1, 5, FIRST), (-7, 2, 5, LATER)]
