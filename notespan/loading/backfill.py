"""Resumable backfill of a report archive into a findings table partitioned by exam month."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, floor, lit

from notespan.functions.sql import is_in
from notespan.operators.extraction import extract_findings, is_lung_report, total_spans
from notespan.sources.scratch import Workspace
from notespan.sources.store import VersionedTable

_EXAM_MONTH = "coalesce(date_format(to_date(exam_at), 'yyyy-MM'), 'unknown')"


def backfill_months(
    reports: DataFrame,
    table: VersionedTable,
    *,
    redo: Collection[str] = (),
    months_per_step: int = 6,
) -> list[str]:
    """Extract findings for months missing from the table, plus those listed in ``redo``.

    A month counts as loaded only once it is fully written, so rerunning an interrupted call
    resumes the backfill and repeats at most one step. Archives are rarely sorted by exam date, so
    the lung reports for pending months are first staged in a single scan, partitioned by step.

    Returns:
        The months that were written, as ``yyyy-MM``, or ``unknown`` for undated reports.
    """
    dated_df = reports.withColumn("exam_month", expr(_EXAM_MONTH))
    source_months = {
        row.exam_month for row in dated_df.select("exam_month").distinct().collect()
    }
    months = sorted(source_months.difference(table.parts()).union(redo))
    if table.parts() and not months:
        return []

    position = array_position(lit(months).cast("array<string>"), col("exam_month"))
    pending_df = dated_df.where(is_in("exam_month", months)).where(is_lung_report())
    batched_df = pending_df.withColumn("_step", floor((position - 1) / months_per_step))
    with Workspace() as workspace:
        staged_df = workspace.store(batched_df, partition_by=["_step"])
        for step, step_months in enumerate(
            list(batched(months, months_per_step)) or [()]
        ):
            findings = extract_findings(
                staged_df.where(f"_step = {step}").drop("_step")
            )
            # Rebalance for few, evenly sized files: coalesce small months and split large ones.
            table.replace_partitions(
                findings.hint("rebalance", "exam_month"), "exam_month", step_months
            )
    return months


def reconcile(reports: DataFrame, table: VersionedTable) -> DataFrame:
    """Count input rows, lung reports, stored rows and spans for each month in the archive."""
    source_df = reports.selectExpr(
        f"{_EXAM_MONTH} AS exam_month",
        "1 AS input_rows",
        f"int({is_lung_report()}) AS lung_rows",
    )
    target_df = table.read().selectExpr(
        "exam_month", "1 AS stored_rows", f"{total_spans()} AS span_count"
    )
    count_cols = ("input_rows", "lung_rows", "stored_rows", "span_count")
    return (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy("exam_month")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .where("input_rows > 0")
    )
