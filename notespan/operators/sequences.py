"""Skew-resistant lag, row numbering and as-of joins over each key's ordered history.

A standard window sends all rows for a key to one task. These operators spread hot keys over many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    monotonically_increasing_id,
    struct,
)

from notespan.operators.joins import SALT_COLUMN, salt_hot_keys
from notespan.sources.scratch import materialize

# ``monotonically_increasing_id`` puts the row number in these low bits, the partition id above.
_ROW_BITS = 33
_PARTITION_ID_EXPR = f"shiftright(_place, {_ROW_BITS})"


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the key's preceding row, or null.

    Rows are range-partitioned into roughly equal sorted runs, with a window applied to each. A
    run's first row is evaluated in the previous run, and a copy remains as the second row's lag.
    ``order_by`` must be unique within a key, so that retried tasks produce the same runs.
    """
    # Range boundaries are sampled from input rows, so only the last run can be empty.
    run_ids = f"sequence({_PARTITION_ID_EXPR} - int(_place % {1 << _ROW_BITS} = 0), {_PARTITION_ID_EXPR})"
    run_window = Window.partitionBy(*keys, "_run").orderBy("_place")
    return (
        _placed(df, [*keys, *order_by])
        .withColumn("_run", explode(expr(run_ids)))
        .withColumn("previous", lag(struct(*lag_cols)).over(run_window))
        .where(f"_place != shiftleft(_run, {_ROW_BITS})")
        .drop("_place", "_run")
    )


def with_position(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the zero-based row number within each non-null key.

    Rows are range-partitioned into sorted runs. The per-key window sees only one aggregate per run.
    """
    sorted_df = materialize(
        _placed(df, [key, *order_by]).withColumn("_run", expr(_PARTITION_ID_EXPR))
    )
    run_stats = sorted_df.groupBy(key, "_run").agg(
        F.min("_place").alias("first"), count("*").alias("n")
    )
    preceding_count = F.sum("n").over(Window.partitionBy(key).orderBy("_run")) - col(
        "n"
    )
    offsets = run_stats.select(
        key, "_run", (preceding_count - col("first")).alias("_offset")
    )
    position = (col("_place") + col("_offset")).alias("position")
    return sorted_df.join(offsets, [key, "_run"]).select(*df.columns, position)


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    day_col: str,
    tiebreak_cols: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``event``, the key's first event on a later day or null, using a forward as-of join.

    At most one event per key and day is relevant, so hot keys can be salted across several tasks
    with those events replicated to each. The rows are shuffled only once.

    Args:
        df: Has non-null ``key`` and ``day_col``, plus ``tiebreak_cols`` to distinguish rows.
        events: Has non-null ``key``, ``day_col`` and ``event``. Each day's minimum event is used.
        key_source: A DataFrame to count keys from, if one is cheaper to scan than ``df``.
    """
    daily_events = events.groupBy(key, day_col).agg(F.min("event").alias("_own_event"))
    key_counts = (df if key_source is None else key_source).groupBy(key).count()
    salted_df, replicated_df = salt_hot_keys(
        df, daily_events, key, ", ".join(tiebreak_cols), key_counts
    )

    # Sort days descending, with rows ahead of same-day events so only later events are in frame.
    window = Window.partitionBy(key, SALT_COLUMN).orderBy(
        desc(day_col), isnotnull("_own_event")
    )
    next_event = last("_own_event", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_df.unionByName(replicated_df, allowMissingColumns=True)
        .withColumn("event", next_event)
        .where("_own_event IS NULL")
        .select(*df.columns, "event")
    )


def _placed(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_place", monotonically_increasing_id())
