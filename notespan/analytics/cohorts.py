"""Cohort study tables at the patient, person, report and finding category level."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from notespan.analytics.facts import LARGEST_SIZE, SEVERITY, SPAN_COUNTS
from notespan.columns import TEXTS
from notespan.functions import rads
from notespan.functions.regex import replace_all
from notespan.functions.sql import array, literal
from notespan.operators.current import Fact, current_facts
from notespan.operators.extraction import is_lung_report
from notespan.operators.graphs import connected_components
from notespan.operators.joins import lookup
from notespan.operators.spans import has_spans, spans, with_dependent_spans
from notespan.sources.scratch import materialize
from notespan.vocabulary import (
    CATEGORIES,
    DESCRIPTOR,
    DESCRIPTOR_GROUP,
    GROUPS,
    PROGRESSION,
    PROGRESSION_GROUP,
)

# Registration records use the sentinel values -1 and 999 for an unknown smoking history.
KNOWN_PACK_YEARS = "IF(pack_years >= 0 AND pack_years < 999, pack_years, NULL)"
AGE_AT_EXAM = "year(exam_date) - birth_year"


def with_patient_attributes(
    df: DataFrame, patients: DataFrame, reports: DataFrame
) -> DataFrame:
    """Join patient attributes to rows derived from ``reports``; unmatched rows get nulls."""
    attributes = patients.drop("facility_id")
    return lookup(
        df, attributes, "patient_sid", spread_by="report_sid", key_source=reports
    )


def build_nodule_registry(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Summarize nodule history and worst Lung-RADS category per patient with a measured nodule."""
    measured_filter = "FILTER (WHERE size_mm IS NOT NULL)"
    attributes = patients.select(
        "patient_sid", "birth_year", "smoking_status", "death_date"
    )
    return (
        current_facts(reports, LARGEST_SIZE, SEVERITY)
        .where("patient_sid IS NOT NULL")
        .groupBy("patient_sid")
        .agg(
            expr("count(size_mm) AS nodule_reports"),
            expr("max(size_mm) AS max_size_mm"),
            expr(f"min(exam_date) {measured_filter} AS first_nodule_date"),
            expr(f"max(exam_date) {measured_filter} AS last_nodule_date"),
            expr(
                f"max_by(size_mm, (exam_date, report_sid)) {measured_filter} AS latest_size_mm"
            ),
            expr(f"{rads.severity_to_class('max(severity)')} AS worst_class"),
        )
        .where("nodule_reports > 0")
        .join(attributes, "patient_sid", "left")
    )


def aggregate_findings_by_person(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate findings per person across all linked patient registrations.

    Each person is identified by their lowest patient ID.
    """
    edges = links.select("patient_sid", "other_patient_sid")
    registrations = (
        edges.selectExpr("explode(array(*)) AS patient_sid")
        .union(reports.select("patient_sid"))
        .distinct()
        .withColumn("registrations", lit(1))
    )
    # Pre-aggregate by patient and facility to reduce join skew from hot patient keys.
    patient_facility_stats = (
        current_facts(reports, SEVERITY, LARGEST_SIZE)
        .groupBy("patient_sid", "facility_id")
        .agg(
            expr("count(*) AS reports"),
            expr("max(severity) AS severity"),
            expr("max(size_mm) AS size_mm"),
        )
    )
    return (
        registrations.unionByName(patient_facility_stats, allowMissingColumns=True)
        .where("patient_sid IS NOT NULL")
        .join(
            connected_components(edges).toDF("patient_sid", "person"),
            "patient_sid",
            "left",
        )
        .groupBy(expr("coalesce(person, patient_sid) AS person_sid"))
        .agg(
            expr("count(registrations) AS registration_count"),
            expr("coalesce(sum(reports), 0) AS report_count"),
            expr("count(DISTINCT facility_id) AS facility_count"),
            expr(f"{rads.severity_to_class('max(severity)')} AS worst_class"),
            expr("max(size_mm) AS max_size_mm"),
        )
    )


def build_feature_table(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Build features per current lung report: match counts, size, severity, age and pack-years."""
    features = (*SPAN_COUNTS, LARGEST_SIZE, SEVERITY)
    return with_patient_attributes(
        current_facts(reports, *features), patients, reports
    ).selectExpr(
        "report_sid",
        *(fact.name for fact in features),
        f"{AGE_AT_EXAM} AS age",
        f"{KNOWN_PACK_YEARS} AS pack_years",
    )


def estimate_patients_per_finding(
    reports: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct patients per category and year; a null year marks the all-years rollup.

    The HyperLogLog sketches have a standard error of ``1.04 / sqrt(2 ** precision_bits)``.
    """
    dated_reports = reports.where(
        f"patient_sid IS NOT NULL AND exam_at IS NOT NULL AND {is_lung_report()}"
    )
    matched_categories = array(
        f"IF({has_spans(c)}, {literal(c.name)}, NULL)" for c in CATEGORIES
    )
    return (
        with_dependent_spans(dated_reports, GROUPS)
        .selectExpr(
            f"explode(array_compact({matched_categories})) AS category",
            "exam_at",
            "patient_sid",
        )
        .groupBy("category", year("exam_at").alias("exam_year"))
        .agg(hll_sketch_agg("patient_sid", precision_bits).alias("sketch"))
        .groupingSets(
            [("category", "exam_year"), ("category",)], "category", "exam_year"
        )
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"))
    )


def find_frequent_itemsets(
    reports: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Mine frequent itemsets of descriptors and progression terms in impressions with FP-Growth.

    Minimum support is ``1 / support_denominator`` of the impressions containing any such term.
    """
    terms = (
        f"concat({spans('imp', DESCRIPTOR)}, {spans('imp', PROGRESSION)}).match_text"
    )
    items = f"array_distinct(transform({terms}, word -> {replace_all('lower(word)', '[^a-z]', '')}))"
    impressions = current_facts(
        reports,
        Fact("items", items, (DESCRIPTOR_GROUP, PROGRESSION_GROUP)),
        redact=lambda text: text if text == TEXTS["imp"] else "''",
    )
    baskets = materialize(impressions.where("size(items) > 0").select("items"))
    basket_count = baskets.count()
    # Subtract 0.5 from the minimum count so rounding cannot drop itemsets exactly at the threshold.
    min_reports = -(-basket_count // support_denominator)
    fp_growth = FPGrowth(minSupport=max(min_reports - 0.5, 0) / max(basket_count, 1))
    return fp_growth.fit(baskets).freqItemsets.selectExpr(
        "array_join(sort_array(items), '+') AS item_set",
        "size(items) AS item_count",
        "freq AS report_count",
        f"try_divide(freq, {basket_count}) AS support",
    )
