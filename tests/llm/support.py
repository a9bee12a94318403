"""Synthetic data and comparison helpers for testing the training-data operators."""

from __future__ import annotations

import hashlib
import random
import re
import string

import duckdb
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Émile 😀 a b c\x00d \x1c e f",
    "x" * 100_000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    """Generate synthetic words of 2 to about 20 characters."""
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [f"w{word_id}" * (1 + word_id % 3) for word_id in word_ids]


def create_df(spark, rows, schema=DOCS_SCHEMA, num_partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), schema
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(conn.sql(query).fetchall(), key=repr)
