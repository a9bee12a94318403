"""Tests for source mixing against iterative budget redistribution and hash-ordered sampling."""

from __future__ import annotations

import collections
import random

import pytest

from notespan.llm import jobs
from notespan.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    create_df,
    read_rows,
    split_words,
)

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_budget(sizes, weights, budget, max_passes):
    targets = dict.fromkeys(sizes, 0.0)
    remaining, uncapped = budget * sum(sizes.values()), {
        s for s in sizes if weights.get(s, 0) > 0
    }
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_passes * sizes[source]
        }
        if not capped:
            break
        targets |= {source: max_passes * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def generate_skewed_corpus():
    rng = random.Random(10)
    sources = (
        ["big"] * 4000 + ["B"] * 300 + ["é"] * 40 + [None] * 200 + ["unlisted", "tiny"]
    )
    rows = [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "B") for text in EDGE_CASE_TEXTS] + [(-1, None, "hollow")]
    return [*rows, (-2, "w " * 20_000, "é")]


def test_copy_counts_follow_hash_order_and_are_monotonic_in_budget(spark):
    weights = {"big": 3.0, "B": 1.0, "é": 2.0, None: 0.2, "tiny": 5.0, "hollow": 1.0}
    budgets = (0.0, 0.3, 1.5, 9.0)
    plan_df = plan_mix(
        create_df(spark, generate_skewed_corpus(), SOURCED_DOCS_SCHEMA),
        create_df(spark, weights.items(), WEIGHTS_SCHEMA),
        budgets,
        2.5,
    )
    rows = plan_df.selectExpr(
        "*", f"pmod(xxhash64(0, doc_id, text), {2**60}) AS hash"
    ).collect()
    sizes = collections.Counter()
    for row in rows:
        assert row.size == len(split_words(row.text)) and row.copies == sorted(
            row.copies
        )
        sizes[row.source] += row.size

    for i, budget in enumerate(budgets):
        targets = redistribute_budget(sizes, weights, budget, 2.5)
        cumulative_sizes = collections.Counter()
        for row in sorted(rows, key=lambda row: row.hash):
            assert row.source_size == sizes[row.source]
            assert row.targets[i] == pytest.approx(targets[row.source])
            passes, remainder = divmod(
                int(row.targets[i] + 0.5), max(row.source_size, 1)
            )
            has_extra_copy = cumulative_sizes[row.source] + row.size / 2 < remainder
            assert row.copies[i] == (passes + has_extra_copy if row.size else 0)
            cumulative_sizes[row.source] += row.size


def test_mix_repeats_rows_and_preserves_input_columns(spark):
    rows = [(1, "a b", "x", 7, 8, 9), (1, "a b", "x", 7, 8, 9), (2, "c", "y", 7, 8, 9)]
    docs_df = create_df(
        spark, rows, f"{SOURCED_DOCS_SCHEMA}, size int, copies int, row int"
    )
    mixed_df = mix_sources(
        docs_df,
        create_df(spark, [("x", 1.0), ("y", None)], WEIGHTS_SCHEMA),
        5,
        max_passes=2,
    )
    assert (
        mixed_df.columns == docs_df.columns
        and collect_sorted_tuples(mixed_df) == [rows[0]] * 4
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = create_df(
        spark,
        [(1, "", source) for source in (None, "a", "é", "Z", "a")],
        SOURCED_DOCS_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "Z": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }


def test_computes_targets_for_thousands_of_sources_without_single_partition(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(12)
    sizes = {
        f"host{n:04}": min(int(rng.paretovariate(0.8)), 5_000) for n in range(3_000)
    }
    docs_df = create_df(
        spark,
        [(0, "w " * size, source) for source, size in sizes.items()],
        SOURCED_DOCS_SCHEMA,
    )
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert (
        "SinglePartition"
        not in weights_df._jdf.queryExecution().executedPlan().toString()
    )
    plan_df = plan_mix(docs_df, weights_df, [1.5], 2).selectExpr("source", "targets[0]")
    expected = redistribute_budget(sizes, dict(zip(sizes, [3, 1, 2] * 1_000)), 1.5, 2)
    assert dict(plan_df.collect()) == pytest.approx(expected, rel=1e-12)


def test_empty_corpus_returns_no_rows(spark):
    docs_df = create_df(spark, [], SOURCED_DOCS_SCHEMA)
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []


def test_job_output_is_within_half_a_document_of_each_target(spark, folder):
    source_by_doc = {
        row["doc_id"]: row["source"] for row in read_rows(folder, "documents")
    }
    rows_by_source = collections.defaultdict(list)
    for row in jobs.source_mixing(spark, folder).collect():
        rows_by_source[source_by_doc.pop(row.doc_id)].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * len(sizes))), 1.5, 2
    )
    assert not source_by_doc
    for source, rows in rows_by_source.items():
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 0.5
