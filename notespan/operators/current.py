"""Deduplicate reports to their current row and derive facts from their texts for analysis.

A report table contains duplicates, amendments and one row per covered exam. Selecting the current
row requires a shuffle, and the text columns dominate row size. Facts are therefore derived
map-side first, so only a few numbers per report are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from notespan.columns import REPORT_KEY, TEXTS
from notespan.operators.extraction import is_lung_report
from notespan.operators.ranking import latest_per_key
from notespan.operators.spans import (
    resolve_group_dependencies,
    with_valid_spans,
    with_raw_matches,
)
from notespan.vocabulary import Category, Group, get_categories

_CONTEXT_COLUMNS = (
    "report_sid",
    "exam_sid",
    "version_no",
    "patient_sid",
    "facility_id",
    "radiologist_id",
    "exam_at",
    "to_date(exam_at) AS exam_date",
)


@dataclass(frozen=True)
class Fact:
    """A value derived from one report.

    Attributes:
        name: The output column name.
        sql: An expression over the report's columns, its text matches, and any facts listed
            before this one.
        groups: The groups whose valid spans the expression reads.
        raw: The categories whose raw matches it reads, before gating and negation filtering.
    """

    name: str
    sql: str
    groups: tuple[Group, ...] = ()
    raw: tuple[Category, ...] = ()


def get_latest_versions(reports: DataFrame) -> DataFrame:
    """Return the latest version of each (exam, report) pair."""
    return latest_per_key(reports, REPORT_KEY, ["version_no"])


def get_current_rows(reports: DataFrame) -> DataFrame:
    """Return the latest version of each report, breaking ties by highest exam id."""
    return latest_per_key(reports, ["report_sid"], ["version_no", "exam_sid"])


def current_lung_reports(reports: DataFrame) -> DataFrame:
    """Return the lung-related rows of `get_current_rows`, with no fallback to older versions."""
    return current_facts(
        reports, *(Fact(name, name) for name in (*TEXTS.values(), "diag_codes"))
    )


def current_facts(
    reports: DataFrame, *facts: Fact, redact: Callable[[str], str] = lambda text: text
) -> DataFrame:
    """Return one row per current lung report with its ids, exam time and date, and the facts.

    Args:
        redact: Builds a SQL expression applied to both text columns before facts are derived.
    """
    flagged_df = reports.selectExpr("*", f"{is_lung_report()} AS is_lung")
    # Non-lung rows are needed to select the current row, but their texts need not be searched.
    lung_texts = (
        f"IF(is_lung, {redact(text)}, NULL) AS {text}" for text in TEXTS.values()
    )
    df = flagged_df.selectExpr(*_CONTEXT_COLUMNS, "is_lung", "diag_codes", *lung_texts)
    facts_df = select_facts(df, *facts, keep=(*_CONTEXT_COLUMNS, "is_lung"))
    return get_current_rows(facts_df).where("is_lung").drop("is_lung")


def select_facts(reports: DataFrame, *facts: Fact, keep: tuple[str, ...]) -> DataFrame:
    """Select the ``keep`` expressions and the facts for every row, in one pass over each text."""
    groups = resolve_group_dependencies(
        group for fact in facts for group in fact.groups
    )
    raw_categories = [category for fact in facts for category in fact.raw]
    categories = list(dict.fromkeys([*get_categories(groups), *raw_categories]))
    gated_groups = [
        group for group in groups if set(group.gate).isdisjoint(raw_categories)
    ]
    df = (
        with_raw_matches(reports, categories, gated=gated_groups)
        if categories
        else reports
    )
    df = with_valid_spans(df, groups) if groups else df
    return df.selectExpr(*keep, *(f"{fact.sql} AS {fact.name}" for fact in facts))
