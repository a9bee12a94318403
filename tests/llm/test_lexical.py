"""Tests for BM25 top-k search against a brute-force reference."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from notespan.llm import jobs
from notespan.llm.cross_check import get_duckdb_query
from notespan.llm.lexical import (
    BM25,
    TopKAccumulator,
    MaxSketches,
    QueryBatch,
    Shard,
    search,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    lowercase_ascii,
    create_df,
    generate_words,
    read_rows,
    run_duckdb_query,
)

ITEMS_SCHEMA = "item_id string, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text)
    )


def brute_force_bm25(docs, items, k=10, k1=12, b=75):
    doc_stats = [
        (doc_id, collections.Counter(extract_terms(text))) for doc_id, text in docs
    ]
    doc_stats = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, term_freqs in doc_stats
        if term_freqs
    ]
    num_docs = len(doc_stats)
    total_length = sum(doc_length for *_, doc_length in doc_stats)
    doc_freqs = collections.Counter(
        term for _, term_freqs, _ in doc_stats for term in term_freqs
    )
    query_terms = collections.defaultdict(set)
    results = []
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score_term(term, term_freqs, doc_length):
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * doc_length * num_docs // total_length
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (
                -sum(
                    score_term(term, term_freqs, doc_length)
                    for term in terms & term_freqs.keys()
                ),
                doc_id,
            )
            for doc_id, term_freqs, doc_length in doc_stats
            if doc_id is not None
        )
        top_k = enumerate(ranked[:k], 1)
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score
        ]
    return sorted(results, key=repr)


def generate_corpus_with_ties():
    """Generate documents of widely varying length, a third of which duplicate the same text."""
    rng = random.Random(20)
    texts = [
        " ".join(generate_words(rng, rng.randrange(1, 200), 900)) for _ in range(200)
    ]
    texts += [texts[0].upper()] * 100 + [
        " ".join(generate_words(rng, 40_000, 5000)),
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@pytest.mark.parametrize("sketch_size", [1, 512])
def test_top_k_is_exact_for_any_sketch_size(spark, any_side_size, sketch_size):
    rng = random.Random(21)
    docs = generate_corpus_with_ties()
    texts = [
        " ".join(generate_words(rng, rng.randrange(1, 12), 1200)) for _ in range(300)
    ]
    texts += [
        docs[0][1],
        " ".join(generate_words(rng, 20_000, 6000)),
        "unheard of",
        *EDGE_CASE_TEXTS,
    ]
    items = [(f"q{i}", text) for i, text in enumerate(texts)]
    limits = {"sketch_size": sketch_size, "shard_bytes": 16 << 10}
    result_df = search(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), **limits
    )
    assert collect_sorted_tuples(result_df) == brute_force_bm25(docs, items)


def test_upper_bounds_are_valid_and_prune_most_documents(monkeypatch):
    rng = random.Random(22)
    texts = [" ".join(generate_words(rng, 150, 20_000)) for _ in range(2000)]
    shard = Shard(pa.array(range(len(texts))), pa.array(texts))
    sketches = MaxSketches(shard, BM25().damping(shard.lengths, 2000, 300_000), 4096)
    query_terms = [
        [
            {"term": term.encode(), "weight": rng.randrange(1, 9000)}
            for term in set(terms)
        ]
        for terms in (generate_words(rng, 20, 20_000) for _ in range(30))
    ]
    queries = QueryBatch(pa.array(query_terms), shard)
    exact_scores = sketches.scores(
        queries, *np.divmod(np.arange(30 * 2000), 2000)
    ).reshape(30, 2000)
    assert (sketches.bounds(queries) >= exact_scores).all()

    scored_pairs = []

    def record_scores(_, query_indices, doc_indices):
        scored_pairs.extend(zip(query_indices, doc_indices))
        return exact_scores[query_indices, doc_indices]

    monkeypatch.setattr(sketches, "scores", record_scores)
    top_k = TopKAccumulator(30, 10)
    top_k.challenge(sketches, queries)
    assert (
        top_k.ids.tolist() == np.argsort(-exact_scores, kind="stable")[:, :10].tolist()
    )
    assert len(scored_pairs) == len(set(scored_pairs)) < 0.03 * exact_scores.size


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "a a"), (2, "B-c"), (3, None), (4, "d")]
    items = [("x", "a"), ("x", "a"), ("x", "C"), (None, "b"), ("y", None)]
    extra_columns = ", score int, term int, rank int"
    result_df = search(
        create_df(
            spark,
            [(*row, 7, 8, 9) for row in docs],
            f"doc_id int, text string{extra_columns}",
        ),
        create_df(
            spark, [(*row, 7, 8, 9) for row in items], ITEMS_SCHEMA + extra_columns
        ),
    )
    assert collect_sorted_tuples(result_df) == brute_force_bm25(docs, items)
    assert [row[:3] for row in collect_sorted_tuples(result_df)[:3]] == [
        ("x", 1, 2),
        ("x", 2, 1),
        ("x", 3, 1),
    ]


@pytest.mark.parametrize(
    "docs, items",
    [([], [("x", "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [("x", "a")])],
)
def test_returns_no_rows_when_nothing_matches(spark, docs, items):
    assert (
        search(create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )


def test_job_matches_python_and_duckdb_references(spark, folder):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(folder, "benchmark")]
    result_df = jobs.lexical_search(spark, folder)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == brute_force_bm25(docs, items, k1=8, b=90)
    assert collect_sorted_tuples(result_df) == run_duckdb_query(
        get_duckdb_query("lexical_search"), folder
    )
