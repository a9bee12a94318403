"""Nodule measurement analytics: per sentence, per report, over time, and across the population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.analytics import facts
from notespan.columns import NOTE_TYPES, ROW_IDS, TEXTS
from notespan.functions.nodules import largest_nodule, size_band
from notespan.functions.sql import array, literal, struct
from notespan.functions.text import is_blank
from notespan.operators.current import Fact, current_facts
from notespan.operators.sequences import with_previous
from notespan.operators.spans import spans, with_spans
from notespan.vocabulary import MENTION, MENTION_GROUP, SIZE_TERM_GROUP


def extract_measurements(
    reports: DataFrame, keep: tuple[str, ...] = ROW_IDS
) -> DataFrame:
    """Extract size matches that state a length, with the count and range of their values in mm."""
    per_note = array(
        struct(note_type=literal(n), measured=facts.measurements(n)) for n in NOTE_TYPES
    )
    return (
        with_spans(reports, [SIZE_TERM_GROUP])
        .selectExpr(*keep, f"inline({per_note})")
        .selectExpr(*keep, "note_type", "inline(measured)")
        .selectExpr(
            *keep,
            "note_type",
            "begin_pos",
            "match_text",
            "size(values_mm) AS value_count",
            "array_min(values_mm) AS min_mm",
            "array_max(values_mm) AS max_mm",
        )
    )


def compute_size_quantiles(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate size quantiles per facility, with rank error at most ``1 / accuracy``."""
    return (
        extract_measurements(reports, keep=("facility_id",))
        .groupBy("facility_id")
        .agg(
            expr("count(*) AS measurement_count"),
            expr("max(max_mm) AS largest_mm"),
            expr(f"approx_percentile(max_mm, array(0.5, 0.9, 0.99), {accuracy}) AS q"),
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_mm", "q[1] AS p90_mm", "q[2] AS p99_mm"
        )
    )


def extract_nodule_records(reports: DataFrame) -> DataFrame:
    """Return one row per sentence of a current lung report that mentions and measures a nodule."""
    return (
        current_facts(reports, facts.NODULES)
        .selectExpr("report_sid", "inline(nodules)")
        .select(
            "report_sid",
            "note_type",
            "phrase_no",
            "size_mm",
            "lobe",
            "texture",
            "spiculated",
            "progressing",
        )
    )


def dominant(reports: DataFrame, *extra_facts: Fact) -> DataFrame:
    """Return the largest nodule of each current lung report that has one, plus ``extra_facts``.

    Ties go to the first occurrence, with the impression ordered before the body.
    """
    return (
        current_facts(reports, facts.NODULES, *extra_facts)
        .where("size(nodules) > 0")
        .withColumn("nodule", expr(largest_nodule("nodules")))
        .selectExpr(
            "report_sid",
            "exam_sid",
            "patient_sid",
            "facility_id",
            "exam_date",
            "nodule.size_mm",
            f"{size_band('nodule.size_mm')} AS size_band",
            "nodule.lobe",
            "nodule.texture",
            "nodule.spiculated",
            "size(nodules) AS record_count",
            *(fact.name for fact in extra_facts),
        )
    )


def distribution_cube(reports: DataFrame) -> DataFrame:
    """Aggregate dominant nodules by lobe, texture and size band, with ``all`` marking subtotals."""
    dimensions = ["lobe", "texture", "size_band"]
    return (
        dominant(reports)
        .cube(*dimensions)
        .agg(
            expr("count(*) AS report_count"),
            expr("count(DISTINCT patient_sid) AS patient_count"),
            expr("count_if(spiculated) AS spiculated_count"),
            expr("avg(size_mm) AS mean_size_mm"),
        )
        .fillna("all", subset=dimensions)
    )


def growth(reports: DataFrame) -> DataFrame:
    """Compare each patient's largest nodule per lobe to its prior size; add volume doubling time."""
    largest_in_lobe = "array_max(filter(nodules, nodule -> nodule.lobe = lobe).size_mm)"
    per_lobe = f"""transform(array_except(nodules.lobe, array('unknown')),
        lobe -> {struct(lobe="lobe", size_mm=largest_in_lobe)})"""
    observations = (
        current_facts(reports, facts.NODULES)
        .where("patient_sid IS NOT NULL AND exam_at IS NOT NULL")
        .selectExpr("patient_sid", "exam_at", "report_sid", f"inline({per_lobe})")
    )
    order_cols = ["exam_at", "report_sid"]
    doubling_days_expr = """IF(days_between > 0 AND size_mm > prev_size_mm AND prev_size_mm > 0,
        try_divide(days_between * ln(2), 3 * ln(size_mm / prev_size_mm)), NULL)"""
    return (
        with_previous(
            observations, ["patient_sid", "lobe"], order_cols, [*order_cols, "size_mm"]
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "report_sid",
            "lobe",
            "patient_sid",
            "size_mm",
            "previous.report_sid AS prev_report_sid",
            "previous.size_mm AS prev_size_mm",
            "datediff(exam_at, previous.exam_at) AS days_between",
        )
        .withColumn("doubling_days", expr(doubling_days_expr))
    )


def compute_impression_omission_rates(
    reports: DataFrame, min_size_mm: float = 6
) -> DataFrame:
    """Compute how often each radiologist's impression omits a nodule measured in the body.

    Only reports with a non-blank impression and a nodule of at least ``min_size_mm`` are eligible.
    """
    return (
        current_facts(
            reports,
            Fact("body_mm", facts.largest_size("rep"), (SIZE_TERM_GROUP,)),
            Fact("no_impression", is_blank(TEXTS["imp"])),
            Fact("silent", f"size({spans('imp', MENTION)}) = 0", (MENTION_GROUP,)),
        )
        .where(f"body_mm >= {min_size_mm} AND NOT no_impression")
        .groupBy("radiologist_id")
        .agg(
            expr("count(*) AS eligible"),
            expr("count_if(silent) AS omitted"),
            expr("count_if(silent) / count(*) AS omission_rate"),
            expr("max(body_mm) FILTER (WHERE silent) AS largest_omitted_mm"),
        )
    )
