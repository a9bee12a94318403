"""Audit each report's recommendation against the network's follow-up guidelines.

The audit flags reports for manual review. It cannot account for clinical reasons for a deviation,
such as a known cancer or patient preference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from notespan.analytics.facts import LUNG_MENTIONS, VERSIONLESS_SEVERITY
from notespan.analytics.prescriptions import build_guideline_cases, with_prescription
from notespan.columns import TEXTS
from notespan.functions import clinical, rads
from notespan.functions.next_steps import NO_STEP, SCAN, extract_recommendation
from notespan.functions.sql import array, case_when, let, literal, is_in, struct
from notespan.operators.current import Fact, current_facts
from notespan.operators.joins import bloom_prefilter
from notespan.sources.scratch import materialize

# The first matching condition determines the verdict. A null bound imposes no constraint.
_VERDICT_CONDITIONS = {
    "no_rule": "rule_id IS NULL",
    "exempt": "exemption IS NOT NULL",
    "advice_missing": f"advised_step = {NO_STEP} AND advised_step < min_step",
    "less_than_prescribed": "advised_step < min_step",
    "more_than_prescribed": "advised_step > max_step",
    "interval_missing": f"advised_step = {SCAN} AND advised_days IS NULL",
    "too_early": f"advised_step = {SCAN} AND advised_days < min_days",
    "too_late": f"advised_step = {SCAN} AND advised_days > max_days",
}
_VERDICT_EXPR = case_when(
    ((condition, literal(name)) for name, condition in _VERDICT_CONDITIONS.items()),
    "'concordant'",
)

# Verdicts that indicate less care than the guidelines prescribe.
SHORTFALL_VERDICTS = ("advice_missing", "less_than_prescribed", "too_late")

_ID_COLUMNS = ("report_sid", "patient_sid", "facility_id")
_RECOMMENDATION_COLUMNS = ("advised_step", "advised_days")

# All inputs to the verdict other than the recommendation.
_RULE_BOUND_COLUMNS = (
    "rule_id",
    "exemption",
    "min_step",
    "max_step",
    "min_days",
    "max_days",
)

# Highest recommended step and shortest scan interval across the impression and body.
RECOMMENDED_FOLLOWUP = Fact(
    "advice",
    let(
        "said",
        f"transform({array(TEXTS.values())}, note -> {extract_recommendation('note')})",
        struct(
            advised_step="array_max(said.step)", advised_days="array_min(said.days)"
        ),
    ),
)


def audit_followup(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    solid_parts: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Return the prescribed follow-up, recommendation and verdict for each current lung report."""
    cases = build_guideline_cases(
        reports, exams, patients, solid_parts, RECOMMENDED_FOLLOWUP
    ).select("*", "advice.*")
    return _with_verdict(with_prescription(cases, rules)).select(
        *_ID_COLUMNS, *_RULE_BOUND_COLUMNS, *_RECOMMENDATION_COLUMNS, "verdict"
    )


def audit_blind_spots(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    solid_parts: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Find shortfalls that `audit_followup` misses, using a more detailed extraction.

    The standard audit only detects nodules in sentences with a size and a nodule term and no
    mention of calcification or another organ. It therefore misses nodules that abut the aorta, are
    partly calcified or are measured in the next sentence, as well as scores such as "LR 4a". This
    function applies the same rules to those cases. ``audit_verdict`` holds the standard audit's
    verdict, and ``verdict`` holds the shortfall.

    The verdicts can only differ where the prescriptions do, so those are compared first. The most
    expensive step, extracting the recommendation, then runs on the remaining reports.
    """
    cases = build_guideline_cases(
        reports, exams, patients, solid_parts, LUNG_MENTIONS, _lenient_severity()
    )
    bounds = F.struct(*_RULE_BOUND_COLUMNS)
    audited_cases = with_prescription(cases, rules).select(
        *cases.columns, bounds.alias("audited")
    )

    nodule = struct(
        size_mm="m.size_mm",
        texture="IF(m.texture IN ('subsolid', 'ground_glass'), m.texture, 'solid')",
        stable="exists(mentions, same -> same.is_stable AND nvl(same.restates, same.id) = m.id)",
    )
    eligible_mentions = "filter(mentions, m -> m.restates IS NULL AND NOT m.is_benign)"
    nodules = expr(f"transform({eligible_mentions}, m -> {nodule})")
    detailed_cases = audited_cases.withColumn("nodules", nodules).withColumns(
        {
            "nodule_count": size("nodules"),
            "rad_class": expr(rads.severity_to_class("loose_severity")),
        }
    )
    size_mm = expr("array_max(nodules.size_mm) AS size_mm")
    mismatched_cases = materialize(
        with_prescription(detailed_cases, rules)
        .select(*_ID_COLUMNS, "rad_class", size_mm, "audited", bounds.alias("reread"))
        .where("NOT audited <=> reread")
    )

    evaluated_cases = _with_recommendation(mismatched_cases, reports)
    for bounds_column, verdict_column in (
        ("audited", "audit_verdict"),
        ("reread", "verdict"),
    ):
        with_bounds = evaluated_cases.withColumns(
            {name: col(bounds_column)[name] for name in _RULE_BOUND_COLUMNS}
        )
        evaluated_cases = _with_verdict(with_bounds, verdict_column)
    is_shortfall, was_flagged = (
        is_in(name, SHORTFALL_VERDICTS) for name in ("verdict", "audit_verdict")
    )
    return evaluated_cases.where(f"{is_shortfall} AND NOT {was_flagged}").select(
        *_ID_COLUMNS,
        "audit_verdict",
        "rad_class",
        "size_mm",
        "rule_id",
        *_RECOMMENDATION_COLUMNS,
        "verdict",
    )


def _with_recommendation(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each case's current recommendation, using a Bloom filter to skip most other reports."""
    facts = current_facts(
        bloom_prefilter(reports, cases, "report_sid"), RECOMMENDED_FOLLOWUP
    )
    recommendations = facts.select(col("report_sid").alias("advised_in"), "advice")
    return cases.join(recommendations, expr("report_sid <=> advised_in")).select(
        "*", "advice.*"
    )


def _with_verdict(cases: DataFrame, name: str = "verdict") -> DataFrame:
    return cases.withColumn(name, expr(_VERDICT_EXPR))


def _lenient_severity() -> Fact:
    """Return the `build_guideline_cases` severity, falling back to lenient parsing if unscored."""
    texts = map(clinical.without_rads_versions, TEXTS.values())
    lenient_severities = ", ".join(map(clinical.loosely_stated_severity, texts))
    strict_severity = VERSIONLESS_SEVERITY.name
    is_scored = rads.is_class(strict_severity, rads.SCORED)
    return Fact(
        "loose_severity",
        f"IF({is_scored}, {strict_severity}, coalesce({lenient_severities}, {strict_severity}))",
    )
