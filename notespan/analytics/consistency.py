"""Consistency checks within a report and across its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.analytics.facts import (
    FOLLOWUP_INTERVAL,
    LARGEST_SIZE,
    LUNG_MENTIONS,
    SEVERITY,
)
from notespan.columns import ROW_IDS, TEXTS
from notespan.functions import rads
from notespan.functions.clinical import ambiguous_lobes, without_comparisons
from notespan.functions.text import is_blank
from notespan.operators.current import Fact, current_facts, select_facts
from notespan.operators.joins import bloom_prefilter
from notespan.operators.ranking import latest_per_key
from notespan.operators.sequences import with_previous


def find_amended_findings(reports: DataFrame) -> DataFrame:
    """Find amendments that changed a report's category, largest nodule size or follow-up interval.

    ``escalated`` flags changes that require notifying the referring clinic again: a higher positive
    category, a larger nodule or an earlier follow-up. Sizes quoted from prior studies are ignored.
    Most single-version reports are filtered out before extraction, and no text is shuffled.
    """
    amended = (
        reports.groupBy("report_sid")
        .agg(expr("min(version_no) < max(version_no) AS is_amended"))
        .where("is_amended")
    )
    cleaned_texts = {text: expr(without_comparisons(text)) for text in TEXTS.values()}
    candidates = bloom_prefilter(reports, amended, "report_sid").withColumns(
        cleaned_texts
    )
    id_columns = (*ROW_IDS, "patient_sid")
    facts = select_facts(
        candidates, SEVERITY, LARGEST_SIZE, FOLLOWUP_INTERVAL, keep=id_columns
    )
    versions = latest_per_key(facts, ["report_sid", "version_no"], ["exam_sid"])
    tracked_columns = ["severity", "size_mm", "interval_days"]
    is_escalated = f"""({rads.is_class("severity", rads.POSITIVE)}
            AND (severity <= previous.severity) IS NOT TRUE
        OR size_mm > coalesce(previous.size_mm, 0)
        OR interval_days < coalesce(previous.interval_days, interval_days + 1)) IS TRUE"""
    return (
        with_previous(
            versions.select("*", "followup.interval_days"),
            ["report_sid"],
            ["version_no"],
            tracked_columns,
        )
        .where(
            f"previous IS NOT NULL AND NOT previous <=> ({', '.join(tracked_columns)})"
        )
        .selectExpr(
            "report_sid",
            "version_no",
            "patient_sid",
            f"{rads.severity_to_class('previous.severity')} AS prev_rad_class",
            f"{rads.severity_to_class('severity')} AS rad_class",
            "previous.size_mm AS prev_size_mm",
            "size_mm",
            "previous.interval_days AS prev_interval_days",
            "interval_days",
            f"{is_escalated} AS escalated",
        )
    )


def find_location_conflicts(reports: DataFrame) -> DataFrame:
    """Find nodules in the impression that have no match in the same lobe in the report body.

    If the body has a nodule of the same size in another lobe, a dictation error is likely:
    ``kind`` is ``other_side`` or ``other_lobe``, and ``body_lobe`` holds that lobe. If the body has
    no nodule in the stated lobe, ``kind`` is ``not_in_body``; nodules added later get ``addendum``.
    Reports without a body are excluded, as are lobes where the body has an unmeasured nodule.
    """
    has_body = Fact("has_body", f"NOT {is_blank(TEXTS['rep'])}")
    ambiguous_body_lobes = Fact("unclear", ambiguous_lobes(TEXTS["rep"]))
    findings = "filter(mentions, m -> NOT m.in_summary)"
    is_restated = "array_contains(mentions.restates, other.id) IS TRUE"
    is_lobe_mismatch = (
        f"other.size_mm = size_mm AND other.lobe != lobe AND NOT {is_restated}"
    )
    conflict_kind = """CASE WHEN in_addendum THEN 'addendum'
        WHEN left(body_lobe, 1) != left(lobe, 1) THEN 'other_side'
        WHEN body_lobe IS NOT NULL THEN 'other_lobe'
        WHEN array_contains(findings.lobe, lobe) IS NOT TRUE THEN 'not_in_body' END"""
    # The impression may round the size, and the findings may omit the lobe.
    has_body_match = """exists(findings, f ->
        IF(f.lobe IS NULL, f.size_mm = size_mm, f.lobe = lobe AND abs(f.size_mm - size_mm) <= 1))"""
    return (
        current_facts(reports, LUNG_MENTIONS, has_body, ambiguous_body_lobes)
        .where("has_body")
        .selectExpr("*", f"{findings} AS findings", "inline(mentions)")
        .where(f"note_type = 'imp' AND lobe IS NOT NULL AND NOT {has_body_match}")
        .where("array_contains(unclear, lobe) IS NOT TRUE")
        .withColumn(
            "body_lobe",
            expr(f"get(filter(findings, other -> {is_lobe_mismatch}), 0).lobe"),
        )
        .selectExpr(
            "report_sid",
            "radiologist_id",
            "phrase_no",
            "size_mm",
            "lobe AS impression_lobe",
            "body_lobe",
            f"{conflict_kind} AS kind",
        )
        .where("kind IS NOT NULL")
    )
