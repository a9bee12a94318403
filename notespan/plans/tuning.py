"""Jobs for tuning the patterns: accuracy, coverage and the impact of each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notespan.analytics import coverage, review, rule_effects, sections
from notespan.sources.tables import read_reports, read_table


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the extracted flags against manual chart review."""
    reviews = read_table(spark, data_dir, "chart_reviews")
    return review.accuracy(read_reports(spark, data_dir), reviews)


def concordance_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample reports for clinician audit, stratified by code concordance outcome."""
    reviews = read_table(spark, data_dir, "chart_reviews")
    return review.concordance_sample(read_reports(spark, data_dir), reviews)


def marked_up_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with all matched spans marked up."""
    return review.marked_texts(read_reports(spark, data_dir))


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both texts into sections by heading, each with the matches that start in it."""
    return sections.report_sections(read_reports(spark, data_dir))


def term_negation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every nodule term with its preceding word and whether that word negates it."""
    return rule_effects.detect_term_negations(read_reports(spark, data_dir))


def size_term_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentences that pass the size-and-term co-occurrence gate, and failures by reason."""
    return rule_effects.count_gate_outcomes(read_reports(spark, data_dir))


def negation_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches removed by the negation check, by category and negation cue."""
    return rule_effects.count_negations(read_reports(spark, data_dir))


def wider_negation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that pass the negation check despite a negation cue a few words earlier."""
    return rule_effects.find_distant_negations(read_reports(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-category impact of switching from the as-coded to the documented rules."""
    return rule_effects.compare_extraction_modes(read_reports(spark, data_dir))


def flag_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lung reports by flag combination."""
    return rule_effects.count_flag_combinations(read_reports(spark, data_dir))


def unmatched_lung_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lung reports dropped by the extraction and whether they mention a nodule."""
    return rule_effects.summarize_unmatched_reports(read_reports(spark, data_dir))


def match_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms that each pattern matches by frequency."""
    return coverage.rank_matched_terms(read_reports(spark, data_dir))


def uncovered_nodule_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that precede nodule terms and are not captured by any pattern."""
    return coverage.find_uncovered_words(read_reports(spark, data_dir))


def rads_unread_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Lung-RADS mentions by facility: parsed, dropped as noise, unclassified, missed."""
    return coverage.summarize_rads_mentions(read_reports(spark, data_dir))


def score_capture_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a facility's screening reports stop yielding a Lung-RADS category."""
    exams = read_table(spark, data_dir, "rad_exams")
    return coverage.detect_rads_capture_drift(read_reports(spark, data_dir), exams)


def approx_stock_nodule_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate sentences that cause many nodule-term matches, with approximate counts."""
    return coverage.find_boilerplate_phrases(read_reports(spark, data_dir))
