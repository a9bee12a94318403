"""Tests for line deduplication against exact per-line document frequencies."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from notespan.llm import jobs, lines
from notespan.llm.bloom import DuplicateBloomFilter
from notespan.llm.cross_check import get_duckdb_query
from notespan.llm.lines import drop_repeated_lines
from notespan.operators import joins
from notespan.sources.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    lowercase_ascii,
    create_df,
    generate_words,
    read_rows,
    sha256,
    run_duckdb_query,
)


def reference_dedup(
    rows, select_canonical_id=min, least_characters=20, least_documents=3
):
    def normalize(line):
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        is_duplicate = (
            len(normalize(line)) >= least_characters and len(doc_ids) >= least_documents
        )
        return not is_duplicate or doc_id == select_canonical_id(doc_ids)

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    doc_ids_by_line = collections.defaultdict(set)
    result = []
    for doc_id, doc_lines in lines_by_doc.items():
        for line in doc_lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, doc_lines in lines_by_doc.items():
        clean_lines = [line for line in doc_lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                len(doc_lines),
                len(doc_lines) - len(clean_lines),
                "\n".join(clean_lines),
            )
        )
    return sorted(result, key=repr)


def generate_pages_with_boilerplate():
    """Generate pages with duplicate lines that vary in case and whitespace.

    One boilerplate line appears in a third of the pages.
    """
    rng = random.Random(30)
    boilerplate = [
        " ".join(generate_words(rng, rng.randrange(1, 5))) for _ in range(250)
    ]
    boilerplate += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "\xa0" + "x" * 20,
        "x" * 20,
        "",
    ] * 3
    formatters = [str, str.title, " \t{}\r".format, "\v{}\f".format]

    def generate_page(index):
        page_lines = [" ".join(generate_words(rng, 6)) for _ in range(rng.randrange(3))]
        page_lines += [
            rng.choice(formatters)(rng.choice(boilerplate))
            for _ in range(rng.randrange(4))
        ]
        page_lines += ["All rights reserved by nobody"] * (2 * (index % 3 == 0))
        return "\n".join(rng.sample(page_lines, len(page_lines)))

    long_page = "\n".join([*generate_words(rng, 20_000), *boilerplate[:20] * 500])
    texts = [*map(generate_page, range(450)), long_page, "\n\n", *EDGE_CASE_TEXTS * 3]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


def collect_dedup_result(df):
    return collect_sorted_tuples(
        df.selectExpr("doc_id", "n_lines", "n_dropped", "nvl(clean_text, '')")
    )


@pytest.mark.parametrize("keep, keeper", [("first", min), ("last", max)])
def test_duplicate_lines_are_kept_in_one_document(spark, any_side_size, keep, keeper):
    rows = generate_pages_with_boilerplate()
    assert collect_dedup_result(
        drop_repeated_lines(create_df(spark, rows), keep=keep)
    ) == reference_dedup(rows, keeper)


def test_saturated_bloom_filters_and_salted_joins_do_not_affect_result(
    spark, any_side_size, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    rows = [
        *generate_pages_with_boilerplate(),
        (0, "\n".join(map(str, range(200_000)))),
    ]
    result_df = drop_repeated_lines(create_df(spark, rows), 0, 2, bits_per_line=0.01)
    assert collect_dedup_result(result_df) == reference_dedup(rows, min, 0, 2)


def test_bloom_filter_detects_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(31).integers(-(2**63), 2**63, 60_000)
    duplicate_hashes = hashes[:3000]
    unique_hashes = hashes[3000:]
    chunks = [
        *np.array_split(hashes, 40),
        duplicate_hashes,
        np.repeat(duplicate_hashes[:1], 30_000),
    ]
    df = create_df(
        spark, [(chunk.tolist(),) for chunk in chunks], "hashes array<bigint>", 7
    )
    bloom = DuplicateBloomFilter.sized_for(len(hashes), 16)
    duplicate_bits = bloom.gathered(bloom.seen_twice(df))
    assert bloom.holds(duplicate_bits, duplicate_hashes).all()
    assert bloom.holds(duplicate_bits, unique_hashes).mean() < 0.01
    assert (
        duplicate_bits.tolist()
        == bloom.gathered(bloom.seen_twice(df.coalesce(1))).tolist()
    )


def test_unique_lines_are_pruned_from_duplicate_candidates(spark, any_side_size):
    rows = [
        (doc_id, f"only in {doc_id}\nonly in {doc_id}\nshared {doc_id // 2}")
        for doc_id in range(4000)
    ]
    with Workspace() as workspace:
        candidates = lines._find_duplicate_candidates(
            create_df(spark, rows), 1, 16, workspace
        ).collect()
    prefix_counts = collections.Counter(bytes(row.key).split()[0] for row in candidates)
    assert prefix_counts[b"shared"] == 4000 and prefix_counts[b"only"] < 40


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    schema = (
        "doc_id bigint, text string, dropped int, n_lines string, key int, `a.b` int"
    )
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "a"),
        (2, "a\nc"),
        (3, "A"),
        (4, None),
        (None, "a\nb"),
    ]
    df = create_df(spark, [(*row, 7, "n", 8, 9) for row in rows], schema)
    result_df = drop_repeated_lines(df, least_characters=1, least_documents=2)
    assert collect_sorted_tuples(
        result_df.select("doc_id", "clean_text", "n_lines", "dropped", "`a.b`")
    ) == [
        (1, "a\nb", 2, 7, 9),
        (2, "c", 2, 7, 9),
        (3, "", 1, 7, 9),
        (4, None, 1, 7, 9),
        (None, "a\nb", 2, 7, 9),
    ]


def test_empty_corpus_returns_no_rows(spark, any_side_size):
    assert drop_repeated_lines(create_df(spark, [])).collect() == []


def test_job_matches_python_and_duckdb_references(spark, folder):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    expected = [
        (*fields, sha256(clean_text))
        for *fields, clean_text in reference_dedup(rows, max)
    ]
    assert collect_sorted_tuples(jobs.line_dedup(spark, folder)) == expected
    assert run_duckdb_query(get_duckdb_query("line_dedup"), folder) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)
