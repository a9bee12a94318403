"""Jobs that train a model on the input tables and run inference on the same tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from notespan.learning.assertions import predict_assertions
from notespan.learning.profiles import cluster_profiles
from notespan.learning.reports import predict_rads_category, predict_review_labels
from notespan.learning.risk import predict_cancer_risk
from notespan.learning.suggestions import suggest_vocabulary
from notespan.sources.tables import read_reports, read_table, repartition_if_needed


def learned_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each report shows a nodule and recommends action."""
    reviews = read_table(spark, data_dir, "chart_reviews")
    return predict_review_labels(read_reports(spark, data_dir), reviews)


def learned_term_assertion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each nodule mention as present, absent, uncertain or historical."""
    labels = repartition_if_needed(read_table(spark, data_dir, "phrase_labels"))
    return predict_assertions(labels, read_reports(spark, data_dir))


def learned_rads_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each report's Lung-RADS category from its findings alone."""
    return predict_rads_category(read_reports(spark, data_dir))


def learned_cancer_risk(
    spark: SparkSession, data_dir: str, observed_until: dt.date = dt.date(2022, 12, 31)
) -> DataFrame:
    """Predict the risk of lung cancer within two years of each patient's first measured nodule."""
    tables = (
        read_table(spark, data_dir, name) for name in ("patients", "cancer_diagnoses")
    )
    return predict_cancer_risk(read_reports(spark, data_dir), *tables, observed_until)


def finding_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lung reports into eight clusters by finding profile."""
    return cluster_profiles(read_reports(spark, data_dir))


def learned_vocabulary_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unmatched words and short phrases used similarly to each category's matches."""
    return suggest_vocabulary(read_reports(spark, data_dir))
