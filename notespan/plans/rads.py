"""Jobs that analyze Lung-RADS categories and diagnosis codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from notespan.analytics import rads
from notespan.sources.tables import read_reports, read_table


def rads_standard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each Lung-RADS statement to its standard label and severity."""
    return rads.extract_standard_labels(read_reports(spark, data_dir))


def rads_worst_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's most severe category, giving precedence to the impression."""
    return rads.get_most_severe_categories(read_reports(spark, data_dir))


def diag_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Lung-RADS variants in each row's diagnosis codes."""
    return rads.normalize_diagnosis_codes(read_table(spark, data_dir, "rad_reports"))


def rads_code_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row's dictated category agrees with its diagnosis codes."""
    return rads.code_concordance(read_reports(spark, data_dir))


def rads_code_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of dictated versus coded categories."""
    return rads.code_confusion(read_reports(spark, data_dir))


def coding_agreement_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by agreement between coded and dictated categories."""
    facilities = read_table(spark, data_dir, "facilities")
    return rads.compute_coding_agreement(read_reports(spark, data_dir), facilities)


def rads_section_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose impression and body state different categories."""
    return rads.find_section_conflicts(read_reports(spark, data_dir))


def rads_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up screening volume and positive rate by network, facility and year."""
    facilities = read_table(spark, data_dir, "facilities")
    return rads.build_volume_rollup(read_reports(spark, data_dir), facilities)


def rads_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize category transitions between consecutive reports of the same patient."""
    return rads.transitions(read_reports(spark, data_dir))


def cancer_yield_by_category(
    spark: SparkSession, data_dir: str, before: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Compute the rate of lung cancer diagnosis within one year for each category."""
    diagnoses = read_table(spark, data_dir, "cancer_diagnoses")
    return rads.compute_cancer_yield(read_reports(spark, data_dir), diagnoses, before)
