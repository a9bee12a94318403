"""Extraction jobs on the report table: the full pipeline, or a single step or pattern group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notespan import vocabulary
from notespan.columns import EXTRACTION_INPUT
from notespan.operators import current, extraction, site_groups
from notespan.operators.spans import extract_group_spans, split_phrases
from notespan.sources.site_patterns import load_site_patterns
from notespan.sources.tables import read_reports, read_table


def extract_findings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract matches, offsets, flags and the Lung-RADS result of lung reports in wide format."""
    return extraction.extract_findings(
        read_reports(spark, data_dir).select(*EXTRACTION_INPUT)
    )


def extract_findings_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract wide-format findings with the legacy rules, to reproduce existing results."""
    reports = read_reports(spark, data_dir).select(*EXTRACTION_INPUT)
    return extraction.extract_findings(reports, mode=extraction.Mode.AS_CODED)


def lung_report_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to lung-related rows and indicate which of their texts matched."""
    return extraction.lung_hits(read_table(spark, data_dir, "rad_reports"))


def current_lung_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per lung report, dropping duplicates, old versions and extra exams."""
    return current.current_lung_reports(read_table(spark, data_dir, "rad_reports"))


def phrase_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both texts into sentences with their offsets."""
    return split_phrases(read_reports(spark, data_dir))


def section_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, for every row, whether each group occurs in the impression, the report or both."""
    return extraction.presence_flags(read_reports(spark, data_dir))


def size_term_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sizes and nodule terms that co-occur in a sentence."""
    return extract_group_spans(
        read_reports(spark, data_dir), vocabulary.SIZE_TERM_GROUP
    )


def location_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lobe locations."""
    return extract_group_spans(read_reports(spark, data_dir), vocabulary.LOCATION_GROUP)


def descriptor_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nodule descriptors: solid, ground glass, calcified, spiculated."""
    return extract_group_spans(
        read_reports(spark, data_dir), vocabulary.DESCRIPTOR_GROUP
    )


def progression_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract terms that indicate growth or clinical concern."""
    return extract_group_spans(
        read_reports(spark, data_dir), vocabulary.PROGRESSION_GROUP
    )


def recommendation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recommendation terms."""
    return extract_group_spans(
        read_reports(spark, data_dir), vocabulary.RECOMMENDATION_GROUP
    )


def recommended_task_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract follow-up tasks: scans, biopsies, consultations and board reviews."""
    return extract_group_spans(read_reports(spark, data_dir), vocabulary.TASK_GROUP)


def followup_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract follow-up terms."""
    return extract_group_spans(read_reports(spark, data_dir), vocabulary.FOLLOWUP_GROUP)


def followup_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract time intervals written in digits or words."""
    return extract_group_spans(
        read_reports(spark, data_dir), vocabulary.FOLLOWUP_TIME_GROUP
    )


def rads_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract Lung-RADS statements from anywhere in a text, excluding known noise."""
    return extract_group_spans(read_reports(spark, data_dir), vocabulary.RADS_GROUP)


def custom_group_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the matches of site-defined pattern groups."""
    patterns = load_site_patterns(read_table(spark, data_dir, "site_patterns"))
    return site_groups.extract_site_spans(read_reports(spark, data_dir), patterns)


def custom_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match lists, offsets and a flag for each site-defined group that a row matches."""
    patterns = load_site_patterns(read_table(spark, data_dir, "site_patterns"))
    return site_groups.extract_site_flags(read_reports(spark, data_dir), patterns)
