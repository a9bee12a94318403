"""Data quality checks to run on ingested reports before relying on their findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from notespan.columns import REPORT_KEY
from notespan.functions.text import is_blank


def audit_report_keys(reports: DataFrame) -> DataFrame:
    """Find and classify duplicate or null report keys that would fan out or drop rows in a join."""
    problem_expr = """CASE WHEN exam_sid IS NULL THEN 'null_key'
        WHEN version_count > 1 THEN 'versions' ELSE 'copies' END"""
    return (
        reports.groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("version_no").alias("version_count"),
            F.max("version_no").alias("latest_version"),
        )
        .where("row_count > 1 OR exam_sid IS NULL")
        .withColumn("problem", expr(problem_expr))
    )


def profile_deliveries(
    reports: DataFrame, exams: DataFrame, patients: DataFrame, late_hours: int = 168
) -> DataFrame:
    """Count rows per facility with missing text or codes, orphaned foreign keys or late arrival."""
    report_metrics = {
        "row_count": "count(*)",
        "blank_impressions": f"count_if({is_blank('impression_text')})",
        "blank_reports": f"count_if({is_blank('report_text')})",
        "null_code_lists": "count_if(diag_codes IS NULL)",
        "late_rows": f"count_if(loaded_at > exam_at + INTERVAL {late_hours} HOURS)",
        "max_report_chars": "max(length(report_text))",
    }
    profile = reports.groupBy("facility_id").agg(
        *(expr(f"{sql} AS {name}") for name, sql in report_metrics.items())
    )
    for table, key, name in (
        (exams, "exam_sid", "unknown_exams"),
        (patients, "patient_sid", "unknown_patients"),
    ):
        # Pre-aggregate to limit join skew: a hot key contributes only one row per facility.
        key_counts = reports.groupBy("facility_id", key).agg(count("*").alias(name))
        orphan_counts = key_counts.join(
            table.select(key).distinct(), key, "left_anti"
        ).drop(key)
        profile = profile.unionByName(orphan_counts, allowMissingColumns=True)

    count_cols = ["row_count", "blank_impressions", "blank_reports", "null_code_lists"]
    count_cols += ["unknown_exams", "unknown_patients", "late_rows"]
    return profile.groupBy("facility_id").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
        F.max("max_report_chars").alias("max_report_chars"),
    )
