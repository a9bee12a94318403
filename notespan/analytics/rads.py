"""Lung-RADS categories per report, agreement with diagnosis codes, and programme statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    isnotnull,
    when,
    year,
)

from notespan.analytics.facts import CODE_AGREEMENT, SEVERITY
from notespan.analytics.outcomes import get_first_lung_cancer_diagnoses
from notespan.columns import ROW_IDS, TEXTS
from notespan.functions import rads
from notespan.operators.current import Fact, current_facts, select_facts
from notespan.operators.ranking import with_share
from notespan.operators.sequences import with_previous
from notespan.operators.spans import extract_group_spans
from notespan.vocabulary import RADS_GROUP


def extract_standard_labels(reports: DataFrame) -> DataFrame:
    """Extract each Lung-RADS statement and map it to a standard label, short name and severity."""
    return (
        extract_group_spans(reports, RADS_GROUP)
        .withColumn("severity", expr(rads.severity("match_text")))
        .selectExpr(
            *ROW_IDS,
            "note_type",
            "begin_pos",
            "match_text",
            f"{rads.severity_to_label('severity')} AS rad_label",
            f"{rads.severity_to_class('severity')} AS rad_class",
            "severity",
        )
    )


def get_most_severe_categories(reports: DataFrame) -> DataFrame:
    """Return each row's most severe category from the impression, falling back to the body."""
    severity_expr = rads.report_severity("in_impression", rads.statements(TEXTS["rep"]))
    return (
        reports.withColumn("in_impression", expr(rads.statements(TEXTS["imp"])))
        .withColumn("severity", expr(severity_expr))
        .selectExpr(
            *ROW_IDS,
            """CASE WHEN size(in_impression) > 0 THEN 'imp'
                WHEN severity IS NOT NULL THEN 'rep' END AS source_note""",
            f"{rads.severity_to_label('severity')} AS worst_lungrad",
            f"{rads.severity_to_class('severity')} AS rad_class",
            "severity",
        )
    )


def normalize_diagnosis_codes(reports: DataFrame) -> DataFrame:
    """Normalize Lung-RADS variants in each row's diagnosis codes and count the changes."""
    variants_expr = (
        f"filter(coalesce(diag_codes, array()), code -> {rads.is_variant_code('code')})"
    )
    return reports.selectExpr(
        *ROW_IDS,
        f"{rads.normalized_codes('diag_codes')} AS diag_codes",
        f"size({variants_expr}) AS changed_count",
    )


def code_concordance(reports: DataFrame) -> DataFrame:
    """Compare each row's dictated category with its diagnosis codes; see `rads.AGREEMENT`."""
    agreement_expr = rads.agreement("severity", rads.normalized_codes("diag_codes"))
    return select_facts(reports, SEVERITY, keep=(*ROW_IDS, "diag_codes")).selectExpr(
        *ROW_IDS,
        f"{rads.severity_to_label('severity')} AS worst_lungrad",
        f"{agreement_expr} AS lungrad_compare_flag",
    )


def code_confusion(reports: DataFrame) -> DataFrame:
    """Count current lung reports by dictated and coded category, using ``NONE`` when missing."""
    coded_severity = Fact("coded_severity", rads.coded_severity("diag_codes"))
    return (
        current_facts(reports, SEVERITY, coded_severity)
        .groupBy(
            expr(
                f"coalesce({rads.severity_to_class('severity')}, 'NONE') AS text_class"
            ),
            expr(
                f"coalesce({rads.severity_to_class('coded_severity')}, 'NONE') AS coded_class"
            ),
        )
        .agg(count("*").alias("report_count"))
        .transform(with_share, "report_count", ["text_class"])
    )


def compute_coding_agreement(reports: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute coding agreement and completeness per facility, relative to dictated categories."""
    outcome_counts = (
        expr(f"count_if(lungrad_compare_flag = {flag}) AS {name}")
        for name, flag in rads.AGREEMENT.items()
    )
    scores = (
        current_facts(reports, CODE_AGREEMENT)
        .groupBy("facility_id")
        .agg(*outcome_counts)
        .join(facilities, "facility_id", "left")
        .selectExpr(
            "facility_id",
            "facility_name",
            *rads.AGREEMENT,
            "try_divide(agreed, agreed + disagreed) AS agreement",
            "try_divide(agreed + disagreed, agreed + disagreed + text_only) AS completeness",
        )
    )
    rank = F.rank().over(Window.orderBy(desc_nulls_last("agreement")))
    return scores.withColumn("agreement_rank", when(isnotnull("agreement"), rank))


def find_section_conflicts(reports: DataFrame) -> DataFrame:
    """Find current lung reports whose impression and body state different categories."""
    severities = (
        Fact(f"{note}_severity", rads.max_severity(rads.statements(text)))
        for note, text in TEXTS.items()
    )
    return (
        current_facts(reports, *severities)
        .where("imp_severity != rep_severity")
        .selectExpr(
            "report_sid",
            "facility_id",
            "radiologist_id",
            f"{rads.severity_to_class('imp_severity')} AS imp_class",
            f"{rads.severity_to_class('rep_severity')} AS rep_class",
            "rep_severity > imp_severity AS report_is_worse",
        )
    )


def build_volume_rollup(reports: DataFrame, facilities: DataFrame) -> DataFrame:
    """Roll up scored report counts and positive rates by network, facility and year."""
    per_patient = (
        _get_scored_reports(reports)
        .groupBy("facility_id", year("exam_date").alias("exam_year"), "patient_sid")
        .agg(
            expr("count(*) AS scored"),
            expr(f"count_if({rads.is_class('severity', rads.POSITIVE)}) AS positive"),
            expr(
                f"count_if({rads.is_class('severity', rads.SUSPICIOUS)}) AS suspicious"
            ),
        )
    )
    rollup_cols = ["network_name", "facility_id", "exam_year"]
    count_cols = ["scored", "positive", "suspicious"]
    grain_expr = """CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'facility'
        WHEN 3 THEN 'network' ELSE 'total' END AS grain"""
    return (
        per_patient.join(facilities, "facility_id", "left")
        .fillna({"network_name": "unknown"})
        .rollup(*rollup_cols)
        .agg(
            expr(grain_expr),
            *(F.sum(name).alias(name) for name in count_cols),
            count_distinct("patient_sid").alias("patient_count"),
        )
        .select("grain", *rollup_cols, *count_cols, "patient_count")
        .withColumn("positive_rate", expr("positive / scored"))
    )


def transitions(reports: DataFrame) -> DataFrame:
    """Summarize category transitions between each patient's consecutive scored reports."""
    history = (
        _get_scored_reports(reports)
        .where("patient_sid IS NOT NULL AND exam_at IS NOT NULL")
        .select("patient_sid", "exam_at", "report_sid", "severity")
    )
    return (
        with_previous(
            history, ["patient_sid"], ["exam_at", "report_sid"], ["severity", "exam_at"]
        )
        .where("previous IS NOT NULL")
        .groupBy(
            expr(f"{rads.severity_to_class('previous.severity')} AS from_class"),
            expr(f"{rads.severity_to_class('severity')} AS to_class"),
        )
        .agg(
            expr("count(*) AS transition_count"),
            expr("avg(datediff(exam_at, previous.exam_at)) AS mean_days"),
        )
        .transform(with_share, "transition_count", ["from_class"], name="probability")
        .select(
            "from_class", "to_class", "transition_count", "probability", "mean_days"
        )
    )


def compute_cancer_yield(
    reports: DataFrame, diagnoses: DataFrame, cutoff: dt.date, horizon_days: int = 365
) -> DataFrame:
    """Compute the share of reports per category followed by a first lung cancer diagnosis.

    Args:
        cutoff: Exams on or after this date are excluded because the registry does not yet cover
            their follow-up horizon.
        horizon_days: Maximum number of days from the exam to the diagnosis.
    """
    # Pre-aggregate by day to limit join skew from hot patient keys.
    daily_counts = (
        current_facts(reports, SEVERITY)
        .where(
            f"patient_sid IS NOT NULL AND severity IS NOT NULL AND exam_date < DATE '{cutoff}'"
        )
        .groupBy("patient_sid", "exam_date", "severity")
        .count()
    )
    within_horizon = f"datediff(cancer_date, exam_date) <= {horizon_days}"
    return (
        daily_counts.join(
            get_first_lung_cancer_diagnoses(diagnoses), "patient_sid", "left"
        )
        .where("cancer_date IS NULL OR cancer_date >= exam_date")
        .groupBy(expr(f"{rads.severity_to_class('severity')} AS rad_class"))
        .agg(
            expr("sum(count) AS report_count"),
            expr(f"sum(IF({within_horizon}, count, 0)) AS cancer_reports"),
        )
        .withColumn("cancer_rate", expr("cancer_reports / report_count"))
    )


def _get_scored_reports(reports: DataFrame) -> DataFrame:
    return current_facts(reports, SEVERITY).where(
        rads.is_class("severity", rads.SCORED)
    )
