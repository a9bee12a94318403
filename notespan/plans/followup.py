"""Jobs that analyze follow-up recommendations and their outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from notespan.analytics import followup, guidelines, prescriptions, screening
from notespan.sources.tables import read_reports, read_table

# Default as-of date for assessing follow-up.
AS_OF = dt.date(2025, 1, 1)


def followup_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow-up due date for each report."""
    return followup.due_dates(read_reports(spark, data_dir))


def followup_adherence(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """Check whether each recommended follow-up was completed on time with a chest scan."""
    exams, patients = (
        read_table(spark, data_dir, name) for name in ("rad_exams", "patients")
    )
    return followup.compute_adherence(
        read_reports(spark, data_dir), exams, patients, today
    )


def overdue_followup_worklist(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """List the 25 highest-priority overdue patients to contact at each facility."""
    exams, patients = (
        read_table(spark, data_dir, name) for name in ("rad_exams", "patients")
    )
    return followup.build_overdue_worklist(
        read_reports(spark, data_dir), exams, patients, today
    )


def suspicious_without_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with a suspicious category or a large nodule but no recommendation."""
    return followup.find_suspicious_without_recommendation(
        read_reports(spark, data_dir)
    )


def time_to_workup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon each facility follows a very suspicious result with PET or biopsy."""
    exams = read_table(spark, data_dir, "rad_exams")
    return followup.compute_time_to_workup(read_reports(spark, data_dir), exams)


def advised_tasks_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommended follow-up tasks by Lung-RADS category."""
    return followup.count_tasks_by_category(read_reports(spark, data_dir))


def advised_interval_by_nodule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recommended follow-up intervals by nodule size and texture."""
    return followup.summarize_intervals_by_nodule(read_reports(spark, data_dir))


def guideline_followup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each report's recommendation against the guideline for its nodules and patient."""
    return guidelines.audit_followup(*_read_guideline_tables(spark, data_dir))


def guideline_audit_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that pass the audit only because the rules miss their nodule or score."""
    return guidelines.audit_blind_spots(*_read_guideline_tables(spark, data_dir))


def guideline_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task and interval that the network's guideline rules prescribe for each report."""
    return prescriptions.match_guideline_rules(*_read_guideline_tables(spark, data_dir))


def screening_return_rates(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """Compute the rate of return for screening after a negative result, per facility and year."""
    table_names = ("rad_exams", "patients", "patient_links")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return screening.compute_return_rates(read_reports(spark, data_dir), *tables, today)


def cancer_detection_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lung cancers by stage and by prior screening or incidental nodule finding."""
    table_names = ("rad_exams", "cancer_diagnoses", "patient_links")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return screening.classify_detection_routes(read_reports(spark, data_dir), *tables)


def _read_guideline_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("rad_exams", "patients", "solid_parts", "guideline_rules")
    return [
        read_reports(spark, data_dir),
        *(read_table(spark, data_dir, name) for name in table_names),
    ]
