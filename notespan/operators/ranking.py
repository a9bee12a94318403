"""Top-N selection, deduplication and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lit


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit that also runs before the shuffle. Each
    task emits at most ``limit`` rows per group, so a hot key cannot overload a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, ranking nulls lowest."""
    return first_per_group(df, keys, [desc_nulls_last(column) for column in order_by])


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank in its group by descending score; null scores get a null rank.

    The rank is one plus the number of rows with a higher score. The window runs over a group's
    distinct scores rather than its rows. Counts that sum to N have at most sqrt(2N) such values.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(F.sum("count").over(window), lit(0)) + 1).cast("int")
    ranks = (
        df.groupBy(*keys, score_col)
        .count()
        .select(*keys, score_col, rank.alias(rank_col))
    )
    return df.join(ranks, [*keys, score_col], "left").select(*df.columns, rank_col)


def with_share(
    counts: DataFrame, count: str, within: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add each count's share of its group total. Intended for a fixed set of classes."""
    return counts.withColumn(
        name, col(count) / F.sum(count).over(Window.partitionBy(*within))
    )
