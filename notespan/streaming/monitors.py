"""Screening programme monitors, each a stored table maintained by a streaming query."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from notespan.analytics.facts import SEVERITY
from notespan.analytics.outcomes import CHEST_SCANS, get_completed_exams
from notespan.columns import ROW_IDS, TEXTS
from notespan.functions import rads
from notespan.operators.joins import lookup
from notespan.operators.sequences import with_next_event
from notespan.operators.spans import with_columns_evaluated_once
from notespan.sources.store import IncrementalTable, KeyedTable
from notespan.streaming.core import deduplicate_stream, write_stream

_RAD_CLASS_EXPR = f"{rads.severity_to_class('severity')} AS rad_class"

_SCORING_INPUT_COLUMNS = (*ROW_IDS, *TEXTS.values())

_CASE_COLUMNS = (*ROW_IDS, "patient_sid", "rad_class", "exam_date")
_PERIOD_DAYS = 183


class DailyCategoryCounts:
    """Total and miscoded row counts per exam date, facility and Lung-RADS category.

    Exact duplicates count once, and late-arriving rows always count towards their exam date.
    """

    REPORT_COLUMNS = (*_SCORING_INPUT_COLUMNS, "facility_id", "exam_at", "diag_codes")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = IncrementalTable(spark, path, fold=self._summed)

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Add each batch's new rows to the counts."""
        agreement_expr = rads.agreement("severity", rads.normalized_codes("diag_codes"))
        scored_reports = _score_and_filter(
            reports.where("exam_at IS NOT NULL"), "severity IS NOT NULL"
        ).selectExpr(
            *ROW_IDS,
            "to_date(exam_at) AS exam_date",
            "facility_id",
            _RAD_CLASS_EXPR,
            "1 AS row_count",
            f"int({agreement_expr} = {rads.AGREEMENT['disagreed']}) AS miscoded",
        )

        def append_counts(batch_df: DataFrame, batch_id: int) -> None:
            self.table.append(self._summed(batch_df), batch_id)

        return write_stream(
            deduplicate_stream(scored_reports, ROW_IDS),
            self.table,
            append_counts,
            every=every,
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read()

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy("exam_date", "facility_id", "rad_class").agg(
            F.sum("row_count").alias("row_count"), F.sum("miscoded").alias("miscoded")
        )


class SuspiciousAlerts:
    """One alert per report and suspicious category, regardless of duplicate or late deliveries."""

    REPORT_COLUMNS = (*_SCORING_INPUT_COLUMNS, "patient_sid", "loaded_at")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = IncrementalTable(spark, path)

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Append each alert in the batch that first triggers it."""
        suspicious_reports = _score_and_filter(
            reports, rads.is_class("severity", rads.SUSPICIOUS)
        ).selectExpr(
            "report_sid",
            _RAD_CLASS_EXPR,
            f"{rads.severity_to_label('severity')} AS worst_lungrad",
            "version_no",
            "patient_sid",
            "loaded_at",
        )
        alerts = deduplicate_stream(suspicious_reports, ["report_sid", "rad_class"])
        return write_stream(alerts, self.table, every=every)

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.table.read()


class PatientStatus:
    """Each patient's latest and worst Lung-RADS category.

    The state is one min and two max aggregates per patient, so duplicates and arrival order do not
    affect the result, and each patient's rows are partially aggregated before the shuffle.
    """

    REPORT_COLUMNS = (*_SCORING_INPUT_COLUMNS, "patient_sid", "exam_at")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["patient_sid"], sequence="batch_id")

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Upsert the status of the patients in each batch."""
        valid_reports = reports.where("patient_sid IS NOT NULL AND exam_at IS NOT NULL")
        status = (
            _score_and_filter(valid_reports, rads.is_class("severity", rads.SCORED))
            .groupBy("patient_sid")
            .agg(
                expr("min(exam_at) AS first_at"),
                expr(
                    "max(struct(exam_at, report_sid, version_no, severity)) AS latest"
                ),
                expr("max(severity) AS worst"),
            )
            .selectExpr(
                "patient_sid",
                "to_date(first_at) AS first_date",
                "latest.report_sid AS latest_report_sid",
                "to_date(latest.exam_at) AS latest_date",
                f"{rads.severity_to_class('latest.severity')} AS latest_class",
                f"{rads.severity_to_class('worst')} AS worst_class",
            )
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.append(
                batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
            )

        return write_stream(status, self.table, upsert_batch, every=every)

    def read(self) -> DataFrame:
        """Return the current status of every patient with a scored report."""
        return self.table.read().drop("batch_id")


class FollowupCases:
    """One case per positive screening result, closed by the patient's next chest scan or biopsy.

    A stream-stream join would pair each of a patient's cases with each of their exams and could
    never evict state. Instead, both streams are written to a narrow ledger partitioned by period.
    Each batch reads only the partitions within the follow-up horizon of its rows, runs an as-of
    join for the affected patients, and upserts the cases it opened or closed. A late-arriving
    exam with an earlier date corrects its case.
    """

    REPORT_COLUMNS = (*_SCORING_INPUT_COLUMNS, "patient_sid", "exam_at")
    EXAM_COLUMNS = (
        "exam_sid",
        "patient_sid",
        "procedure_code",
        "exam_status",
        "exam_at",
    )

    def __init__(self, spark: SparkSession, path: str, horizon_days: int = 365) -> None:
        self.table = KeyedTable(spark, f"{path}/cases", ROW_IDS, sequence="batch_id")
        self._ledger = IncrementalTable(
            spark, f"{path}/ledger", partition_by=["period"]
        )
        self._horizon_days = horizon_days

    def start(
        self, reports: DataFrame, exams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Open and close cases as reports and exams arrive, in either order."""
        valid_reports = reports.where("patient_sid IS NOT NULL AND exam_at IS NOT NULL")
        positive_results = _score_and_filter(
            valid_reports, rads.is_class("severity", rads.POSITIVE)
        ).selectExpr(
            *ROW_IDS, "patient_sid", _RAD_CLASS_EXPR, "to_date(exam_at) AS exam_date"
        )
        followup_exams = get_completed_exams(exams, (*CHEST_SCANS, "LUNG_BIOPSY"))
        entries = positive_results.unionByName(followup_exams, allowMissingColumns=True)
        return write_stream(entries, self.table, self._apply, every=every)

    def read(self) -> DataFrame:
        """Return all cases. Open cases have null ``closing_exam_sid`` and ``days_to_close``."""
        return self.table.read().drop("batch_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = self._related(
            self._ledger.append(self._condensed(batch_df, batch_id), batch_id)
        )
        grouped_cases = entries.where("event IS NULL").groupBy(*_CASE_COLUMNS)
        cases = grouped_cases.agg(F.min("arrival").alias("arrival"))
        exams = entries.where("event IS NOT NULL")
        exams = exams.withColumn(
            "event", col("event").withField("arrival", col("arrival"))
        )
        joined_cases = with_next_event(
            cases, exams, "patient_sid", "exam_date", ROW_IDS, entries
        )
        days_to_close = "datediff(event.exam_at, exam_date)"
        within_horizon = f"{days_to_close} <= {self._horizon_days}"
        changed_cases = joined_cases.where(
            f"arrival = {batch_id} OR event.arrival = {batch_id} AND {within_horizon}"
        )
        updates = changed_cases.selectExpr(
            *ROW_IDS,
            "patient_sid",
            "rad_class",
            f"IF({within_horizon}, event.exam_sid, NULL) AS closing_exam_sid",
            f"IF({within_horizon}, {days_to_close}, NULL) AS days_to_close",
            f"{batch_id}L AS batch_id",
        )
        self.table.append(updates, batch_id)

    def _related(self, new_entries: DataFrame) -> DataFrame:
        """Return the ledger entries that could close, or be closed by, the new entries."""
        horizon_periods = math.ceil(self._horizon_days / _PERIOD_DAYS)
        periods = [
            row.period for row in new_entries.select("period").distinct().collect()
        ]
        periods_to_scan = {
            period + offset
            for period in periods
            for offset in range(-horizon_periods, horizon_periods + 1)
        }
        entries = self._ledger.read().where(col("period").isin(periods_to_scan))
        patients = new_entries.select("patient_sid").distinct()
        return lookup(
            entries, patients, "patient_sid", "inner", spread_by="report_sid, exam_date"
        )

    @staticmethod
    def _condensed(entries: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate cases and keep only the first exam per patient and day."""
        deduplicated = entries.groupBy(*_CASE_COLUMNS).agg(
            F.min("event").alias("event")
        )
        period_expr = f"int(floor(unix_date(exam_date) / {_PERIOD_DAYS})) AS period"
        return deduplicated.selectExpr(
            "*", f"{batch_id}L AS arrival", period_expr
        ).hint("rebalance", "period")


def _score_and_filter(reports: DataFrame, condition: str) -> DataFrame:
    return with_columns_evaluated_once(reports, {SEVERITY.name: SEVERITY.sql}).where(
        condition
    )
