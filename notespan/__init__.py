"""Extract lung nodule findings from radiology reports with Spark."""

from notespan.columns import SOURCE_COLUMNS, TABLE_COLUMNS, ReportColumns
from notespan.operators.extraction import (
    Mode,
    add_groups,
    extract_findings,
    extract_long,
)
from notespan.vocabulary import GROUPS, Category, Group, flag_values

__all__ = [
    "GROUPS",
    "SOURCE_COLUMNS",
    "TABLE_COLUMNS",
    "Category",
    "Group",
    "Mode",
    "ReportColumns",
    "add_groups",
    "extract_findings",
    "extract_long",
    "flag_values",
]
