"""Streaming jobs that replay the stored tables. Rerun with the same ``output_dir`` to resume.

To run a job on live files, use `notespan.streaming.core.read_stream` as the input to its ``start``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from notespan.columns import EXTRACTION_INPUT, REPORT_KEY
from notespan.loading.merge import findings_table
from notespan.operators.extraction import summarize_findings
from notespan.sources.scratch import create_scratch_folder
from notespan.sources.store import IncrementalTable
from notespan.sources.tables import table_path
from notespan.streaming import monitors
from notespan.streaming.findings import append_findings, upsert_findings
from notespan.streaming.stored import StoredInput, replay_stored_inputs


def stream_extract_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append wide-format findings to a table as reports arrive."""
    table = IncrementalTable(
        spark, output_dir or create_scratch_folder(spark, "findings")
    )
    start_query = partial(append_findings, table=table)
    replay_stored_inputs(
        table,
        [_build_stored_input(data_dir, "rad_reports", EXTRACTION_INPUT)],
        start_query,
    )
    return table.read()


def stream_upsert_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert findings from the streaming change feed and return a summary of the table."""
    table = findings_table(spark, output_dir or create_scratch_folder(spark, "upserts"))
    changes = _build_stored_input(
        data_dir, "report_changes", ["*"], order=["loaded_at", "change_id"]
    )
    replay_stored_inputs(table, [changes], partial(upsert_findings, table=table))
    return summarize_findings(table.read(), *REPORT_KEY, "change_id", "version_no")


def stream_daily_category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of Lung-RADS categories per facility and exam date."""
    counts = monitors.DailyCategoryCounts(
        spark, output_dir or create_scratch_folder(spark, "counts")
    )
    replay_stored_inputs(
        counts.table,
        [_build_stored_input(data_dir, "rad_reports", counts.REPORT_COLUMNS)],
        counts.start,
    )
    return counts.read()


def stream_suspicious_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming report with a suspicious category."""
    alerts = monitors.SuspiciousAlerts(
        spark, output_dir or create_scratch_folder(spark, "alerts")
    )
    replay_stored_inputs(
        alerts.table,
        [_build_stored_input(data_dir, "rad_reports", alerts.REPORT_COLUMNS)],
        alerts.start,
    )
    return alerts.read()


def stream_patient_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each patient's latest and most severe category as reports arrive."""
    status = monitors.PatientStatus(
        spark, output_dir or create_scratch_folder(spark, "status")
    )
    replay_stored_inputs(
        status.table,
        [_build_stored_input(data_dir, "rad_reports", status.REPORT_COLUMNS)],
        status.start,
    )
    return status.read()


def stream_followup_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Open a case per positive result and close it when a later chest scan or biopsy arrives."""
    cases = monitors.FollowupCases(
        spark, output_dir or create_scratch_folder(spark, "cases")
    )
    reports = _build_stored_input(data_dir, "rad_reports", cases.REPORT_COLUMNS)
    exams = _build_stored_input(data_dir, "rad_exams", cases.EXAM_COLUMNS)
    replay_stored_inputs(cases.table, [reports, exams], cases.start)
    return cases.read()


def _build_stored_input(
    data_dir: str, name: str, columns: Sequence[str], order: Sequence[str] = ()
) -> StoredInput:
    return StoredInput(name, table_path(data_dir, name), columns, order)
