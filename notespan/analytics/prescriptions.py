"""Match reports against the network's own follow-up guideline rules."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType

from notespan.analytics.facts import VERSIONLESS_SEVERITY, measured_nodules
from notespan.analytics.outcomes import with_procedure
from notespan.columns import NOTE_TYPES
from notespan.functions import clinical, nodules, rads
from notespan.functions.sql import all_of
from notespan.operators.current import Fact, current_facts
from notespan.operators.joins import lookup
from notespan.operators.spans import raw_matches_column
from notespan.vocabulary import SIZE_TERM_GROUP, Category

# Rule inputs extracted from the sentence that contains a nodule measurement.
_EXCLUDED = Category(
    "excluded", r"adrenal|hepatic|kidney|spleen|thyroid|aorta|(?<!no[nt]\W)\bcalcified"
)
_SUBSOLID = Category("subsolid", r"(sub|part(ly)?|semi)\W*solid")
_GROUND_GLASS = Category("ground_glass", r"ground\W*glass|non\W*solid|\bggo\b")
_STABLE = Category("stable", clinical.STABLE)

# Comparisons by rule column; a null rule value acts as a wildcard.
_REPORT_CONDITIONS = {
    "procedure_code": "= procedure_code",
    "rad_class": "= rad_class",
    "risk": "= risk",
    "least_solid_mm": "<= solid_mm",
    "least_nodule_count": "<= nodule_count",
}
_NODULE_CONDITIONS = {
    "texture": "= n.texture",
    "stable": "= n.stable",
    "least_size_mm": "<= n.size_mm",
}

_CASE_COLUMNS = ("procedure_code", "rad_class", "risk", "nodule_count", "solid_mm")
_PRESCRIPTION_COLUMNS = (
    "rule_id",
    "guideline",
    "exemption",
    "min_step",
    "max_step",
    "min_days",
    "max_days",
)


def match_guideline_rules(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    solid_parts: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Return current lung reports that match a rule, with the lowest-ID match's prescription."""
    evaluated = with_prescription(
        build_guideline_cases(reports, exams, patients, solid_parts), rules
    )
    id_cols = ("report_sid", "patient_sid", "facility_id")
    return evaluated.where("rule_id IS NOT NULL").select(
        *id_cols, *_CASE_COLUMNS, *_PRESCRIPTION_COLUMNS
    )


def build_guideline_cases(
    reports: DataFrame,
    exams: DataFrame,
    patients: DataFrame,
    solid_parts: DataFrame,
    *extra_facts: Fact,
) -> DataFrame:
    """Build the rule inputs for each current lung report, plus any ``extra_facts``.

    The ``nodules`` column contains only non-calcified lung nodules. Patients are classified as
    high risk unless recorded as never having smoked.
    """
    facts = current_facts(
        reports, VERSIONLESS_SEVERITY, *map(_lung_nodules, NOTE_TYPES), *extra_facts
    )
    solid_by_report = solid_parts.where("solid_mm > 0").groupBy("report_sid")
    enriched = facts.join(
        solid_by_report.agg(F.max("solid_mm").alias("solid_mm")), "report_sid", "left"
    )
    smoking = patients.select("patient_sid", "smoking_status")
    return lookup(
        with_procedure(enriched, exams, reports),
        smoking,
        "patient_sid",
        spread_by="report_sid",
        key_source=reports,
    ).selectExpr(
        "report_sid",
        "patient_sid",
        "facility_id",
        "procedure_code",
        f"{rads.severity_to_class('severity')} AS rad_class",
        "IF(smoking_status <=> 'never', 'low', 'high') AS risk",
        "greatest(size(imp_nodules), size(rep_nodules)) AS nodule_count",
        "solid_mm",
        "concat(imp_nodules, rep_nodules) AS nodules",
        *(fact.name for fact in extra_facts),
    )


def with_prescription(cases: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the prescription of the matching rule with the lowest ID, or nulls if none matches.

    A rule matches if its conditions hold for the case and for at least one of its nodules.
    """
    predicate = f"{_build_rule_predicate(_REPORT_CONDITIONS)} AND exists(concat(nodules, array(NULL)), n -> {_build_rule_predicate(_NODULE_CONDITIONS)})"
    first_match_expr = (
        f"explode_outer(slice(filter(rules, r -> {predicate}), 1, 1)) AS rule"
    )
    evaluated = cases.withColumn("rules", _rules_to_literal(rules)).selectExpr(
        "*", first_match_expr
    )
    return evaluated.select(
        *cases.columns, *(f"rule.{name}" for name in _PRESCRIPTION_COLUMNS)
    )


def _lung_nodules(note: str) -> Fact:
    def phrase_has(category: Category) -> str:
        return f"array_contains({raw_matches_column(note)}.{category.name}.phrase_no, {nodules.THIS_PHRASE})"

    texture = f"""CASE WHEN {phrase_has(_SUBSOLID)} THEN 'subsolid'
        WHEN {phrase_has(_GROUND_GLASS)} THEN 'ground_glass' ELSE 'solid' END"""
    nodules_expr = measured_nodules(
        note,
        texture=texture,
        stable=phrase_has(_STABLE),
        excluded=phrase_has(_EXCLUDED),
    )
    raw_categories = (_EXCLUDED, _SUBSOLID, _GROUND_GLASS, _STABLE)
    return Fact(
        f"{note}_nodules",
        f"filter({nodules_expr}, n -> NOT n.excluded)",
        (SIZE_TERM_GROUP,),
        raw_categories,
    )


def _build_rule_predicate(conditions: dict[str, str]) -> str:
    return all_of(
        f"(r.{name} IS NULL OR r.{name} {comparison})"
        for name, comparison in conditions.items()
    )


def _rules_to_literal(rules: DataFrame) -> Column:
    """Collect the rules (manually maintained configuration) into an array literal sorted by ID."""
    records = [row.asDict() for row in rules.orderBy("rule_id").collect()]
    return from_json(lit(json.dumps(records)), ArrayType(rules.schema))
