"""Joins optimized for skewed keys and wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from notespan.sources.tables import estimated_bytes

# Keys with more rows than this are treated as hot keys.
ROWS_PER_TASK = 200_000

SALT_COLUMN = "_salt"

# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# Bloom filter size in 64-bit words, which limits its broadcast to tens of megabytes.
_FILTER_WORDS = 1 << 20


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= conf.autoBroadcastJoinThreshold()


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join a lookup table that has at most one row per join key.

    A table known to be small is broadcast. Otherwise hot keys, including null, are salted across
    several tasks, and only the lookup rows for those keys are replicated.

    Args:
        how: ``left`` or ``inner``.
        spread_by: A SQL expression that distinguishes rows within a key, hashed to get the salt.
        key_source: A DataFrame to count keys from, if one is cheaper to scan than ``df``.
        key_counts: Precomputed counts, as two columns: key and row count.
        rows_per_task: Overrides the `ROWS_PER_TASK` hot key threshold for wide or costly rows.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), key, how)

    if key_counts is None:
        key_counts = (df if key_source is None else key_source).groupBy(key).count()
    salted_df, replicated_df = salt_hot_keys(
        df, table, key, spread_by, key_counts, rows_per_task
    )
    return salted_df.join(replicated_df, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    key_counts: DataFrame,
    rows_per_task: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides, salting hot keys in ``df`` and replicating in ``table``."""
    hot_keys = broadcast(
        key_counts.toDF("_hot_key", "_rows")
        .selectExpr(
            "_hot_key", f"ceil(_rows / {rows_per_task or ROWS_PER_TASK}) AS _tasks"
        )
        .where("_tasks > 1")
        .orderBy(desc("_tasks"), "_hot_key")
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        tagged_df = side_df.join(hot_keys, expr(f"{key} <=> _hot_key"), "left")
        return tagged_df.withColumn(SALT_COLUMN, expr(salt_expr)).drop(
            "_hot_key", "_tasks"
        )

    salted_df = add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(_tasks, 1))")
    return salted_df, add_salt(table, "explode(sequence(0, coalesce(_tasks, 1) - 1))")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose integer key is not in ``keys_df``, without shuffling ``df``.

    Use this before a selective join on wide rows. The Bloom filter has no false negatives, but its
    size is fixed, so the false positive rate climbs beyond roughly twenty million keys.
    """
    return df.join(*_build_bloom_filter(keys_df, key), "left_semi")


def bloom_anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti join on an integer key, shuffling only the rows that pass `bloom_prefilter`.

    This scans ``df`` twice. Rows with a null key are always kept.
    """
    keys_df = excluded_df.select(key)
    bloom_df, might_contain = _build_bloom_filter(keys_df, key)
    false_positives = df.join(bloom_df, might_contain, "left_semi").join(
        keys_df, key, "left_anti"
    )
    return df.join(bloom_df, might_contain, "left_anti").unionByName(false_positives)


def _build_bloom_filter(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    hashed = f"xxhash64(CAST({key} AS BIGINT))"
    word_index = f"pmod(shiftright({hashed}, 12), {_FILTER_WORDS})"
    mask = f"(shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(shiftright({hashed}, 6) & 63)))"
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    has_bits = bloom_df["_bits"].bitwiseAND(expr(mask)) == expr(mask)
    return broadcast(bloom_df), (expr(word_index) == bloom_df["_word"]) & has_bits
