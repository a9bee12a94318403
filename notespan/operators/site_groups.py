"""Match site-specific pattern groups against reports, using the same rules as built-in groups.

The search returns groups as array elements rather than columns, and one set of rule expressions
applies to all of them. The query plan is therefore the same for any number of patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, make_valid_utf8

from notespan.columns import NOTE_TYPES, ROW_IDS, TEXTS
from notespan.functions.locate import make_group_locator_udf
from notespan.functions.rules import has_negation, offset_pairs
from notespan.functions.sql import let, struct
from notespan.sources.site_patterns import SiteGroup

_TAG_TYPE = pa.struct(
    {
        "group_name": pa.string(),
        "pattern_id": pa.int64(),
        "label_name": pa.string(),
        "whole_note": pa.bool_(),
        "flag_values": pa.list_(pa.string()),
    }
)


def extract_site_spans(reports: DataFrame, groups: Sequence[SiteGroup]) -> DataFrame:
    """Return one row per pattern match in each report."""
    stack_args = ", ".join(f"'{note}', {note}" for note in NOTE_TYPES)
    return (
        _extract_valid_spans(reports, groups)
        .selectExpr(*ROW_IDS, "inline(patterns)")
        .selectExpr(
            *ROW_IDS,
            "tag",
            f"stack({len(NOTE_TYPES)}, {stack_args}) AS (note_type, spans)",
        )
        .selectExpr(*ROW_IDS, "note_type", "tag", "inline(spans)")
        .select(
            *ROW_IDS,
            "note_type",
            "tag.pattern_id",
            "tag.group_name",
            "tag.label_name",
            "match_text",
            "begin_pos",
            "end_pos",
        )
    )


def extract_site_flags(reports: DataFrame, groups: Sequence[SiteGroup]) -> DataFrame:
    """Return matches, offsets and the group flag per report and pattern, for matched groups."""
    matched = "IF(exists(patterns, p -> size(p.imp) + size(p.rep) > 0), patterns, NULL)"
    note_mask = "int(size(patterns[0].imp) > 0) + 2 * int(size(patterns[0].rep) > 0)"
    flag = f"get(patterns[0].tag.flag_values, {note_mask} - 1) AS group_flag"
    exprs = []
    for note in NOTE_TYPES:
        exprs += [
            f"{note}.match_text AS {note}_matches",
            f"{offset_pairs(note)} AS {note}_indices",
        ]
    tag_cols = ("tag.group_name", "tag.pattern_id", "tag.label_name")
    df = _extract_valid_spans(reports, groups).selectExpr(
        *ROW_IDS, flag, f"inline({matched})"
    )
    return df.selectExpr(*ROW_IDS, *tag_cols, *exprs, "group_flag")


def _extract_valid_spans(reports: DataFrame, groups: Sequence[SiteGroup]) -> DataFrame:
    """Return one row per report and group with a raw match; ``patterns`` holds the valid spans."""
    tags = [
        (
            site.group.name,
            pattern_id,
            label,
            category.whole_note,
            site.group.flag_values,
        )
        for site in groups
        for pattern_id, label, category in zip(
            site.pattern_ids, site.label_names, site.group.categories
        )
    ]
    locate_udf = make_group_locator_udf(
        [site.group for site in groups], pa.array(tags, _TAG_TYPE), NOTE_TYPES
    )
    raw_matches = explode(
        locate_udf(*(make_valid_utf8(text) for text in TEXTS.values()))
    )

    def build_matching_phrases_sql(note: str) -> str:
        """Build SQL for the phrases that match all of the group's phrase-level patterns."""
        indices = f"transform(filter(found, p -> NOT p.tag.whole_note), p -> p.{note}.phrase_no)"
        return f"reduce({indices}, get({indices}, 0), (both, own) -> array_intersect(both, own))"

    def build_valid_spans_sql(note: str) -> str:
        is_negated = has_negation("span.token_before")
        is_valid = (
            f"array_contains({note}_passing, span.phrase_no) AND NOT {is_negated}"
        )
        return f"filter(pattern.{note}, span -> pattern.tag.whole_note OR {is_valid})"

    pattern_struct = struct(
        tag="pattern.tag", **{note: build_valid_spans_sql(note) for note in NOTE_TYPES}
    )
    patterns = f"transform(found, pattern -> {pattern_struct})"
    for note in NOTE_TYPES:
        patterns = let(f"{note}_passing", build_matching_phrases_sql(note), patterns)
    df = reports.select(*ROW_IDS, raw_matches.alias("found"))
    return df.selectExpr(*ROW_IDS, f"explode(array({patterns})) AS patterns")
