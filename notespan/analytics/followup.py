"""Follow-up recommendations and adherence metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from notespan.analytics import nodules
from notespan.analytics.facts import (
    FOLLOWUP_INTERVAL,
    HAS_RECOMMENDATION,
    LARGEST_SIZE,
    SEVERITY,
    TASK_KINDS,
)
from notespan.analytics.outcomes import CHEST_SCANS, WORKUPS, get_completed_exams
from notespan.functions import advice, rads
from notespan.operators.current import Fact, current_facts
from notespan.operators.joins import lookup
from notespan.operators.ranking import first_per_group, top_n_per_group
from notespan.operators.sequences import with_next_event

GRACE_DAYS = 30


def due_dates(reports: DataFrame, *more: Fact) -> DataFrame:
    """Return the due date and ``more`` facts per current lung report with a follow-up interval.

    Only intervals in the same sentence as follow-up wording are considered. The impression takes
    precedence over the body, and the shortest interval within a note is used.
    """
    return (
        current_facts(reports, FOLLOWUP_INTERVAL, *more)
        .where("followup IS NOT NULL")
        .selectExpr(
            "report_sid",
            "patient_sid",
            "facility_id",
            "exam_date",
            "followup.*",
            "date_add(exam_date, followup.interval_days) AS due_date",
            *(fact.name for fact in more),
        )
    )


def compute_adherence(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    as_of_date: dt.date,
    *more: Fact,
) -> DataFrame:
    """Check each recommended follow-up against the patient's next chest scan at any facility.

    The outcome is ``on_time`` (at most `GRACE_DAYS` after the due date) or ``late``. If there is no
    scan, it is ``deceased``, ``overdue`` or ``pending``.
    """
    followups = due_dates(reports, *more).where(
        "patient_sid IS NOT NULL AND due_date IS NOT NULL"
    )
    scans = get_completed_exams(exams, CHEST_SCANS).where(
        f"exam_date < DATE '{as_of_date}'"
    )
    with_next_scan = with_next_event(
        followups, scans, "patient_sid", "exam_date", ["report_sid"], reports
    )
    deaths = patients.where(f"death_date < DATE '{as_of_date}'").select(
        "patient_sid", "death_date"
    )
    deadline = f"date_add(due_date, {GRACE_DAYS})"
    outcome = f"""CASE
        WHEN to_date(event.exam_at) <= {deadline} THEN 'on_time'
        WHEN event IS NOT NULL THEN 'late'
        WHEN death_date IS NOT NULL THEN 'deceased'
        WHEN {deadline} < DATE '{as_of_date}' THEN 'overdue'
        ELSE 'pending' END"""
    with_death_date = lookup(
        with_next_scan,
        deaths,
        "patient_sid",
        spread_by="report_sid",
        key_source=reports,
    )
    return with_death_date.selectExpr(
        "report_sid",
        "patient_sid",
        "facility_id",
        "due_date",
        "event.exam_sid AS closing_exam_sid",
        "to_date(event.exam_at) AS closing_date",
        f"{outcome} AS outcome",
        *(fact.name for fact in more),
    )


def build_overdue_worklist(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    as_of_date: dt.date,
    length: int = 25,
) -> DataFrame:
    """Return each facility's top overdue patients, ranked by severity, nodule size and due date."""
    followups = compute_adherence(
        reports, exams, patients, as_of_date, SEVERITY, LARGEST_SIZE
    )
    overdue = followups.where("outcome = 'overdue'")
    priority_order = [desc("severity"), desc("size_mm"), "due_date", "report_sid"]
    top_per_patient = first_per_group(
        overdue, ["facility_id", "patient_sid"], priority_order
    )
    return top_n_per_group(
        top_per_patient, ["facility_id"], priority_order, length, "list_rank"
    ).select(
        "facility_id",
        "list_rank",
        "patient_sid",
        "report_sid",
        "severity",
        "size_mm",
        "due_date",
    )


def find_suspicious_without_recommendation(
    reports: DataFrame, min_size_mm: float = 8
) -> DataFrame:
    """Find reports with a suspicious category or a large nodule but no follow-up recommendation."""
    is_suspicious = rads.is_class("severity", rads.SUSPICIOUS)
    is_large = f"size_mm >= {min_size_mm}"
    return (
        current_facts(reports, SEVERITY, LARGEST_SIZE, HAS_RECOMMENDATION)
        .where(f"({is_suspicious} OR {is_large}) AND NOT gives_advice")
        .selectExpr(
            "report_sid",
            "patient_sid",
            "facility_id",
            "exam_date",
            f"{rads.severity_to_class('severity')} AS rad_class",
            "size_mm",
            f"""CASE WHEN {is_suspicious} AND {is_large} THEN 'both'
                WHEN {is_suspicious} THEN 'category' ELSE 'size' END AS reason""",
        )
    )


def compute_time_to_workup(
    reports: DataFrame, exams: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Per facility, how soon a very suspicious result is followed by PET or biopsy.

    The quantiles are exact yet cheap: Spark keeps one counter per distinct wait.
    """
    suspicious_reports = (
        current_facts(reports, SEVERITY)
        .where("patient_sid IS NOT NULL AND exam_date IS NOT NULL")
        .where(rads.is_class("severity", rads.VERY_SUSPICIOUS))
        .select("report_sid", "patient_sid", "facility_id", "exam_date")
    )
    workups = get_completed_exams(exams, WORKUPS)
    wait_days = "datediff(event.exam_at, exam_date)"
    return (
        with_next_event(
            suspicious_reports,
            workups,
            "patient_sid",
            "exam_date",
            ["report_sid"],
            reports,
        )
        .withColumn(
            "wait", expr(f"IF({wait_days} <= {horizon_days}, {wait_days}, NULL)")
        )
        .groupBy("facility_id")
        .agg(
            expr("count(*) AS report_count"),
            expr("count(wait) AS worked_up"),
            expr("percentile(wait, 0.5) AS median_days"),
            expr("percentile(wait, 0.9) AS p90_days"),
        )
    )


def count_tasks_by_category(reports: DataFrame) -> DataFrame:
    """Count the reports recommending each kind of follow-up task, by Lung-RADS category."""
    task_counts = (
        expr(f"count_if(array_contains(task_kinds, '{kind}')) AS {kind}_reports")
        for kind in advice.TASK_KINDS
    )
    return (
        current_facts(reports, SEVERITY, TASK_KINDS)
        .groupBy(
            expr(f"coalesce({rads.severity_to_class('severity')}, 'NONE') AS rad_class")
        )
        .agg(expr("count(*) AS report_count"), *task_counts)
    )


def summarize_intervals_by_nodule(reports: DataFrame) -> DataFrame:
    """Compute the mean and mode of follow-up intervals by dominant nodule size band and texture."""
    interval_filter = "FILTER (WHERE interval_days IS NOT NULL)"
    return (
        nodules.dominant(reports, FOLLOWUP_INTERVAL)
        .groupBy("size_band", "texture", "followup.interval_days")
        .count()
        .groupBy("size_band", "texture")
        .agg(
            expr("sum(count) AS report_count"),
            expr(f"coalesce(sum(count) {interval_filter}, 0) AS advised_count"),
            expr(
                f"sum(count * interval_days) / sum(count) {interval_filter} AS mean_days"
            ),
            expr(
                f"min_by(interval_days, (-count, interval_days)) {interval_filter} AS usual_days"
            ),
            expr(
                f"max(count) {interval_filter} / sum(count) {interval_filter} AS usual_share"
            ),
        )
    )
