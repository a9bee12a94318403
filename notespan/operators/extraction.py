"""The main extraction job, which turns each radiology report into one wide row of findings."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.columns import (
    NOTE_TYPES,
    ROW_IDS,
    TABLE_COLUMNS,
    ReportColumns,
    resolve_columns,
)
from notespan.functions import rads
from notespan.functions.rules import offset_pairs, presence_flag
from notespan.functions.sql import any_of, identifier
from notespan.functions.text import is_lung_related
from notespan.operators.spans import (
    explode_spans,
    spans,
    with_columns_evaluated_once,
    with_dependent_spans,
    with_spans,
)
from notespan.vocabulary import CATEGORIES, GROUPS, RADS, Group


class Mode(str, Enum):
    """The extraction rule set.

    ``AS_CODED`` reproduces legacy results from before four rules were tightened. It keeps lung
    reports with no matches, reports tasks and intervals without recommendation or follow-up
    wording, assigns a repeated phrase the offsets of its first occurrence, and checks for negation
    before the first occurrence of the matched text in its phrase.
    """

    DOCUMENTED = "documented"
    AS_CODED = "as_coded"


def extract_findings(
    reports: DataFrame,
    *,
    mode: Mode | str = Mode.DOCUMENTED,
    groups: Sequence[Group] = GROUPS,
    columns: ReportColumns | None = None,
) -> DataFrame:
    """Extract wide rows of matches, offsets and flags from lung-related reports.

    The result contains the two keys, all other input columns (with codes normalized), and each
    group's `group_columns`. Non-lung reports are dropped, as are those with no match and no
    Lung-RADS code. Rows are processed independently, so duplicate and null keys are safe, there
    is no shuffle, and the input may be a streaming DataFrame.

    Args:
        reports: Any table with two keys, two text columns and a list of diagnosis codes.
        mode: The rule set; see `Mode`.
        groups: The pattern groups to search for.
        columns: The input column names, if they match neither of the two known naming schemes.

    Raises:
        ValueError: If an input column is missing or its name conflicts with an output column.
    """
    findings = extract_lung_findings(reports, mode=mode, groups=groups, columns=columns)
    return (
        findings.where(has_findings(groups))
        if Mode(mode) is Mode.DOCUMENTED
        else findings
    )


def extract_lung_findings(
    reports: DataFrame,
    *,
    mode: Mode | str = Mode.DOCUMENTED,
    groups: Sequence[Group] = GROUPS,
    columns: ReportColumns | None = None,
) -> DataFrame:
    """Like `extract_findings`, but keep lung reports that have no matches."""
    columns = resolve_columns(reports, columns)
    lung_reports = reports.where(is_lung_report(columns))
    return add_groups(lung_reports, groups, mode=mode, columns=columns)


def add_groups(
    reports: DataFrame,
    groups: Sequence[Group],
    *,
    mode: Mode | str = Mode.DOCUMENTED,
    columns: ReportColumns | None = None,
) -> DataFrame:
    """Normalize diagnosis codes and add each group's columns, without filtering any rows."""
    columns = resolve_columns(reports, columns)
    codes = identifier(columns.codes)
    exprs = {
        name: sql for group in groups for name, sql in _group_sql(group, codes).items()
    }
    if conflicts := [name for name in reports.columns if name in exprs]:
        raise ValueError(
            f"The report table already has output columns: {', '.join(conflicts)}"
        )

    df = reports.withColumn(columns.codes, expr(rads.normalized_codes(codes)))
    if Mode(mode) is Mode.DOCUMENTED:
        df = with_dependent_spans(df, groups, columns.texts)
    else:
        df = with_spans(df, groups, columns.texts, first_copy=True)
    if any(map(_has_rads_category, groups)):
        rads_matches = (f"{spans(note, RADS)}.match_text" for note in NOTE_TYPES)
        df = df.withColumn("_severity", expr(rads.report_severity(*rads_matches)))

    input_cols = dict.fromkeys([*columns.keys, *reports.columns])
    return df.selectExpr(
        *map(identifier, input_cols),
        *(f"{sql} AS {identifier(name)}" for name, sql in exprs.items()),
    )


def group_columns(group: Group) -> list[str]:
    """List a group's output columns: matches and offsets per category and text, then its flag."""
    return list(_group_sql(group, TABLE_COLUMNS.codes))


def flag_column(group: Group) -> str:
    """Return the name of the column indicating which texts the group matched."""
    return f"{group.name}_flag"


def is_lung_report(columns: ReportColumns = TABLE_COLUMNS) -> str:
    """Build a SQL predicate for reports in which either text is lung-related."""
    return any_of(is_lung_related(identifier(text)) for text in columns.texts.values())


def has_findings(groups: Sequence[Group] = GROUPS) -> str:
    """Build a SQL predicate for wide rows that have a flag set or a Lung-RADS code."""
    conditions = [f"{identifier(flag_column(group))} IS NOT NULL" for group in groups]
    if any(map(_has_rads_category, groups)):
        conditions.append("lungrad_compare_flag > 0")
    return any_of(conditions)


def total_spans() -> str:
    """Build a SQL expression that counts the matches in a wide row."""
    return " + ".join(
        f"size({n}_{c.name}_matches)" for c in CATEGORIES for n in NOTE_TYPES
    )


def summarize_findings(findings: DataFrame, *keep: str) -> DataFrame:
    """Project wide rows to ``keep``, the flags, the Lung-RADS result and the match count."""
    return findings.selectExpr(
        *keep,
        *map(flag_column, GROUPS),
        "worst_lungrad",
        "lungrad_compare_flag",
        f"{total_spans()} AS span_count",
    )


def extract_long(reports: DataFrame) -> DataFrame:
    """Return one row per `extract_findings` match, numbered within each text and category."""
    spans_df = with_dependent_spans(reports.where(is_lung_report()), GROUPS)
    return explode_spans(spans_df, CATEGORIES).select(
        *ROW_IDS,
        "note_type",
        "category",
        "match_no",
        "match_text",
        "begin_pos",
        "end_pos",
    )


def lung_hits(reports: DataFrame) -> DataFrame:
    """Return the ids of lung-related reports, with flags showing which texts matched."""
    hits = {
        f"{note}_hit": is_lung_related(text)
        for note, text in TABLE_COLUMNS.texts.items()
    }
    return (
        with_columns_evaluated_once(reports, hits)
        .where("imp_hit OR rep_hit")
        .select(*ROW_IDS, *hits)
    )


def presence_flags(reports: DataFrame) -> DataFrame:
    """Compute each group's flag for every report, ignoring dependencies between groups."""
    flags = (f"{_flag_sql(group)} AS {flag_column(group)}" for group in GROUPS)
    return with_spans(reports, GROUPS).selectExpr(*ROW_IDS, *flags)


def _group_sql(group: Group, codes: str) -> dict[str, str]:
    exprs = {}
    for category in group.categories:
        for note in NOTE_TYPES:
            spans_col = spans(note, category)
            prefix = f"{note}_{category.name}"
            exprs[f"{prefix}_matches"] = f"{spans_col}.match_text"
            exprs[f"{prefix}_indices"] = offset_pairs(spans_col)
    if _has_rads_category(group):
        exprs["worst_lungrad"] = rads.severity_to_label("_severity")
        exprs["lungrad_compare_flag"] = rads.agreement("_severity", codes)
    exprs[flag_column(group)] = _flag_sql(group)
    return exprs


def _flag_sql(group: Group) -> str:
    return presence_flag(*(spans(note, group.lead) for note in NOTE_TYPES), group)


def _has_rads_category(group: Group) -> bool:
    return any(category.name == RADS.name for category in group.categories)
