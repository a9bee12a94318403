"""One findings table per group, so a pattern change requires rebuilding only one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from notespan.columns import REPORT_KEY, TEXTS
from notespan.functions import rads
from notespan.functions.sql import any_of
from notespan.operators.extraction import (
    add_groups,
    group_columns,
    has_findings,
    is_lung_report,
)
from notespan.operators.ranking import latest_per_key
from notespan.sources.scratch import materialize
from notespan.sources.store import VersionedTable
from notespan.vocabulary import GROUPS, Group

# Struct equality is null-safe per field, so reports with a null exam id still join. Using the same
# key for deduplication and all joins also means the text columns are shuffled only once.
_REPORT_KEY_EXPR = f"struct({', '.join(REPORT_KEY)}) AS report_key"


def write_group_tables(
    reports: DataFrame, base_path: str, groups: Sequence[Group] = GROUPS
) -> None:
    """Overwrite the groups' tables from a single extraction of each report's latest version.

    Each table holds the two keys and the group's columns, for reports with any non-default value.
    """
    columns = [name for group in groups for name in group_columns(group)]
    # Extract findings before deduplicating versions to avoid shuffling the text columns.
    lung_texts = {text: when(col("is_lung"), col(text)) for text in TEXTS.values()}
    flagged_df = reports.withColumn("is_lung", expr(is_lung_report())).withColumns(
        lung_texts
    )
    extracted_df = add_groups(flagged_df, groups).select(
        *REPORT_KEY, "version_no", "is_lung", *columns
    )
    findings = _latest_versions(extracted_df).where("is_lung")
    if len(groups) > 1:
        findings = materialize(findings)
    for group in groups:
        group_cols = group_columns(group)
        group_df = findings.where(
            any_of(f"NOT {name} <=> {_default_value_sql(name)}" for name in group_cols)
        )
        _get_group_table(reports, base_path, group).replace(
            group_df.select(*REPORT_KEY, *group_cols)
        )


def assemble_findings(
    reports: DataFrame, base_path: str, groups: Sequence[Group] = GROUPS
) -> DataFrame:
    """Join the stored group tables into wide findings rows for each report's latest version."""
    df = _latest_versions(reports).where(is_lung_report())
    for group in groups:
        group_df = (
            _get_group_table(reports, base_path, group)
            .read()
            .selectExpr(_REPORT_KEY_EXPR, *group_columns(group))
        )
        df = df.join(group_df, "report_key", "left")
    coalesce_exprs = (
        f"coalesce({name}, {_default_value_sql(name)}) AS {name}"
        for group in groups
        for name in group_columns(group)
    )
    return (
        df.withColumn("diag_codes", expr(rads.normalized_codes("diag_codes")))
        .selectExpr(*dict.fromkeys([*REPORT_KEY, *reports.columns]), *coalesce_exprs)
        .where(has_findings(groups))
    )


def _latest_versions(reports: DataFrame) -> DataFrame:
    return latest_per_key(
        reports.selectExpr("*", _REPORT_KEY_EXPR), ["report_key"], ["version_no"]
    )


def _get_group_table(
    reports: DataFrame, base_path: str, group: Group
) -> VersionedTable:
    return VersionedTable(reports.sparkSession, f"{base_path}/{group.name}")


def _default_value_sql(column: str) -> str:
    if column.endswith(("_matches", "_indices")):
        return "array()"
    return (
        str(rads.AGREEMENT["neither"]) if column == "lungrad_compare_flag" else "NULL"
    )
