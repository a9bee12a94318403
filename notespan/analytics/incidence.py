"""Cumulative incidence of lung cancer after a patient's first measured nodule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, product

from notespan.analytics import nodules
from notespan.analytics.outcomes import get_first_lung_cancer_diagnoses
from notespan.operators.current import Fact
from notespan.operators.ranking import first_per_group


def build_nodule_cohort(
    reports: DataFrame, patients: DataFrame, diagnoses: DataFrame, *facts: Fact
) -> DataFrame:
    """Return each patient's first dated nodule report, with their attributes and ``cancer_date``.

    Patients diagnosed with lung cancer before that report are excluded.
    """
    nodule_reports = nodules.dominant(reports, *facts)
    dated_reports = nodule_reports.where(
        "patient_sid IS NOT NULL AND exam_date IS NOT NULL"
    )
    return (
        first_per_group(dated_reports, ["patient_sid"], ["exam_date", "report_sid"])
        .join(patients.drop("facility_id"), "patient_sid", "left")
        .join(get_first_lung_cancer_diagnoses(diagnoses), "patient_sid", "left")
        .where("cancer_date IS NULL OR cancer_date >= exam_date")
    )


def estimate_cancer_incidence(
    reports: DataFrame, patients: DataFrame, diagnoses: DataFrame, censor_date: dt.date
) -> DataFrame:
    """Estimate cumulative lung cancer incidence by nodule size with the Aalen-Johansen estimator.

    Patients from `build_nodule_cohort` are followed until the earliest of diagnosis, death and
    ``censor_date``, with ties broken in that order. Patients with negative follow-up time are
    excluded. Death is treated as a competing event: censoring it, as Kaplan-Meier does, would
    assume that deceased patients could still develop cancer.

    Returns:
        One row per size band and follow-up day with an event or censoring. The curves use window
        functions over these rows, so their cost scales with days observed rather than patients.
    """
    end_date = f"least(cancer_date, death_date, DATE '{censor_date}')"
    outcomes = build_nodule_cohort(reports, patients, diagnoses).selectExpr(
        "size_band",
        f"datediff({end_date}, exam_date) AS follow_days",
        f"""CASE {end_date} WHEN cancer_date THEN 'cancers' WHEN death_date THEN 'deaths'
            ELSE 'censored' END AS ending""",
    )
    event_types = ("cancers", "deaths", "censored")
    by_day = outcomes.where("follow_days >= 0").groupBy("size_band", "follow_days")
    daily_counts = by_day.agg(
        *(
            count_if(col("ending") == event_type).alias(event_type)
            for event_type in event_types
        )
    )

    band_window = Window.partitionBy("size_band")
    cumulative_window = band_window.orderBy("follow_days")
    at_risk_window = band_window.orderBy(desc("follow_days"))
    event_free_survival = product(expr("1 - (cancers + deaths) / at_risk")).over(
        cumulative_window
    )
    incidence_increment = expr("cancers / at_risk") * lag("event_free", 1, 1.0).over(
        cumulative_window
    )
    return (
        daily_counts.withColumn(
            "at_risk", F.sum(expr(" + ".join(event_types))).over(at_risk_window)
        )
        .select(
            "size_band",
            "follow_days",
            "at_risk",
            *event_types,
            event_free_survival.alias("event_free"),
        )
        .withColumn("cancer_incidence", incidence_increment)
        .withColumn(
            "cancer_incidence", F.sum("cancer_incidence").over(cumulative_window)
        )
    )
