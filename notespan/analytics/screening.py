"""Screening programme effectiveness: return rates and early cancer detection.

Both are person-level analyses, so linked patient registrations are resolved to a single person.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, year

from notespan.analytics.facts import LARGEST_SIZE, SEVERITY
from notespan.analytics.outcomes import (
    SCREENING,
    get_completed_exams,
    get_first_lung_cancer_diagnoses,
)
from notespan.functions import rads
from notespan.operators.current import current_facts
from notespan.operators.graphs import connected_components
from notespan.operators.joins import lookup
from notespan.operators.ranking import with_share
from notespan.operators.sequences import with_next_event
from notespan.sources.scratch import materialize


def compute_return_rates(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    links: DataFrame,
    today: dt.date,
    window_days: int = 456,
) -> DataFrame:
    """Compute the share of negative results followed by another screening, per facility and year.

    Annual screening adherence is usually defined as returning within 15 months. Results whose
    window is still open are excluded. Patients who ``died`` within the window without returning
    are excluded from the denominator.
    """
    resolve_person_ids = _make_person_resolver(links)
    negatives = (
        current_facts(reports, SEVERITY)
        .where(
            f"patient_sid IS NOT NULL AND {rads.is_class('severity', rads.NEGATIVE)}"
        )
        .where(f"date_add(exam_date, {window_days}) < DATE '{today}'")
        .select("report_sid", "patient_sid", "facility_id", "exam_date")
    )
    negatives = resolve_person_ids(materialize(negatives))
    screenings = resolve_person_ids(get_completed_exams(exams, [SCREENING]))
    deaths = resolve_person_ids(patients.select("patient_sid", "death_date").dropna())
    deaths = deaths.groupBy("patient_sid").agg(F.max("death_date").alias("death_date"))

    with_next_screening = with_next_event(
        negatives, screenings, "patient_sid", "exam_date", ["report_sid"]
    )
    returned_in_window = f"datediff(event.exam_at, exam_date) <= {window_days}"
    died_in_window = f"datediff(death_date, exam_date) BETWEEN 0 AND {window_days}"
    return (
        lookup(
            with_next_screening,
            deaths,
            "patient_sid",
            spread_by="report_sid",
            key_source=negatives,
        )
        .groupBy("facility_id", year("exam_date").alias("exam_year"))
        .agg(
            expr("count(*) AS negative_results"),
            expr(f"count_if({returned_in_window}) AS returned"),
            expr(
                f"count_if({died_in_window} AND ({returned_in_window}) IS NOT TRUE) AS died"
            ),
        )
        .withColumn(
            "return_rate", expr("try_divide(returned, negative_results - died)")
        )
    )


def classify_detection_routes(
    reports: DataFrame,
    exams: DataFrame,
    diagnoses: DataFrame,
    links: DataFrame,
    lookback_days: int = 730,
) -> DataFrame:
    """Count first lung cancer diagnoses by stage and detection route, based on prior imaging.

    Each person gets the first matching route: ``positive_screen``, ``negative_screen`` (an interval
    cancer), ``unread_screen`` (a screening scan without a parseable score), ``incidental_nodule``,
    ``no_finding``, ``short_history`` (the lookback window starts before the earliest report) or
    ``not_imaged``. ``share`` is computed within each route.
    """
    resolve_person_ids = _make_person_resolver(links)
    report_facts = current_facts(reports, SEVERITY, LARGEST_SIZE)
    report_facts = materialize(
        report_facts.select("patient_sid", "exam_date", "severity", "size_mm")
    )
    screenings = (
        get_completed_exams(exams, [SCREENING])
        .withColumn("screened", lit(True))
        .drop("event")
    )
    # Pre-aggregate by day to limit join skew from hot patient keys.
    daily_imaging = (
        resolve_person_ids(
            report_facts.unionByName(screenings, allowMissingColumns=True)
        )
        .groupBy("patient_sid", "exam_date")
        .agg(*(F.max(name).alias(name) for name in ("severity", "size_mm", "screened")))
    )
    min_exam_date = (
        reports.selectExpr("to_date(min(exam_at))").first()[0] or dt.date.max
    )
    lookback_filter = (
        f"FILTER (WHERE datediff(cancer_date, exam_date) BETWEEN 0 AND {lookback_days})"
    )
    route_expr = f"""CASE
        WHEN {rads.is_class(f"max(severity) {lookback_filter}", rads.POSITIVE)} THEN 'positive_screen'
        WHEN {rads.is_class(f"max(severity) {lookback_filter}", rads.NEGATIVE)} THEN 'negative_screen'
        WHEN count(screened) {lookback_filter} > 0 THEN 'unread_screen'
        WHEN count(size_mm) {lookback_filter} > 0 THEN 'incidental_nodule'
        WHEN count(*) {lookback_filter} > 0 THEN 'no_finding'
        WHEN datediff(cancer_date, DATE '{min_exam_date}') < {lookback_days} THEN 'short_history'
        ELSE 'not_imaged' END"""
    return (
        get_first_lung_cancer_diagnoses(resolve_person_ids(diagnoses))
        .join(daily_imaging, "patient_sid", "left")
        .groupBy("patient_sid", "cancer_stage", "cancer_date")
        .agg(expr(f"{route_expr} AS route"))
        .groupBy("route", "cancer_stage")
        .agg(count("*").alias("patient_count"))
        .transform(with_share, "patient_count", ["route"])
    )


def _make_person_resolver(links: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that replaces ``patient_sid`` with the person's lowest linked ID."""
    edges = links.select("patient_sid", "other_patient_sid")
    person_mapping = connected_components(edges).toDF("patient_sid", "person")

    def resolve_person_ids(df: DataFrame) -> DataFrame:
        joined = lookup(
            df, person_mapping, "patient_sid", spread_by=", ".join(df.columns)
        )
        return joined.withColumn("patient_sid", coalesce("person", "patient_sid")).drop(
            "person"
        )

    return resolve_person_ids
