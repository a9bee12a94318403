"""Merge a change data capture (CDC) feed of report upserts and deletes into a findings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from notespan.columns import REPORT_KEY
from notespan.operators.current import get_latest_versions
from notespan.operators.extraction import (
    add_groups,
    extract_findings,
    has_findings,
    is_lung_report,
)
from notespan.operators.ranking import latest_per_key
from notespan.sources.store import KeyedTable
from notespan.vocabulary import GROUPS


def findings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the wide findings table at ``path``, keyed by exam and report."""
    return KeyedTable(spark, path, REPORT_KEY, sequence="change_id")


def load_archive(reports: DataFrame, table: KeyedTable) -> None:
    """Run a full refresh of the table from the latest version of every report."""
    findings = extract_findings(get_latest_versions(reports))
    cdc_defaults = "bigint(NULL) AS change_id", f"false AS {table.DELETED}"
    table.replace(findings.selectExpr("*", *cdc_defaults))


def merge_changes(
    changes: DataFrame, table: KeyedTable, batch_id: int | None = None
) -> None:
    """Apply a change feed, extracting and writing only the changed reports.

    The highest ``change_id`` per key takes precedence, so late, duplicate and out-of-order changes
    are safe. A ``DELETE`` removes the key. An ``UPSERT`` replaces it, or removes it if extraction
    would filter out the new report. Other change types are ignored.
    """
    supported_df = changes.where("change_type IN ('UPSERT', 'DELETE')")
    latest_df = latest_per_key(supported_df, REPORT_KEY, ["change_id"])
    keep_condition = (
        f"change_type = 'UPSERT' AND {has_findings()} AND {is_lung_report()}"
    )
    df = add_groups(latest_df, GROUPS).withColumn(
        table.DELETED, expr(f"NOT ({keep_condition})")
    )
    table.append(df.drop("change_type", "changed_at"), batch_id)
