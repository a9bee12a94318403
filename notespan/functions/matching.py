"""Deduplicate mentions that describe the same nodule within a report.

A *mention* is a struct produced by `notespan.functions.clinical.mentions`. An *observation* is a
mention that does not restate another, reduced to the fields that distinguish nodules. All
expressions operate within a single row.
"""

from __future__ import annotations

from notespan.functions.sql import let, struct
from notespan.functions.succession import (
    MISSING_LOBE_PENALTY,
    RANK_MISMATCH_PENALTY,
    TEXTURE_MISMATCH_PENALTY,
    PADDING_MM,
)

# Maximum distance between two mentions of the same nodule within a report.
_MAX_RESTATEMENT_DISTANCE = 0.25

_DISTANCE_EXPR = f"""abs(ln((m.size_mm + {PADDING_MM}) / (other.size_mm + {PADDING_MM})))
    + IF(m.texture != other.texture, {TEXTURE_MISMATCH_PENALTY}, 0)"""


def with_restatements(mentions: str) -> str:
    """Add ``restates`` to each mention in a report: the id of an earlier mention of the same nodule.

    A summary mention restates the most similar nodule in the preceding text. A mention is also a
    restatement if it has the same size and no lobe or texture, or if it repeats a sentence verbatim.
    Otherwise ``restates`` is null and the mention is a distinct nodule.
    """
    in_other_section = (
        "(other.note_type, other.in_summary) != (m.note_type, m.in_summary)"
    )
    is_summary_match = f"m.in_summary AND {in_other_section} AND {_DISTANCE_EXPR} <= {_MAX_RESTATEMENT_DISTANCE}"
    is_size_only_match = "m.lobe IS NULL AND m.texture IS NULL AND NOT m.is_other AND other.size_mm = m.size_mm"
    is_duplicate = f"other.phrase_no != m.phrase_no AND (other.wording = m.wording OR {is_size_only_match})"
    candidates = f"""filter(slice(mentions, 1, i),
        other -> (other.lobe != m.lobe) IS NOT TRUE AND ({is_summary_match} OR {is_duplicate}))"""
    distance = f"""{_DISTANCE_EXPR} + IF(other.lobe IS NULL, {MISSING_LOBE_PENALTY}, 0)
        + IF(m.is_other != other.is_other, {RANK_MISMATCH_PENALTY}, 0)"""
    best_match = f"array_min(transform({candidates}, other -> {struct(by=distance, id='other.id')}))"
    resolved = f"""struct(m.id, m.note_type, m.phrase_no, m.end_pos, m.lobe, m.texture, m.size_mm,
        m.is_new, m.is_stable, m.is_benign, m.in_summary, m.in_addendum,
        {best_match}.id AS restates)"""
    return let("mentions", mentions, f"transform(mentions, (m, i) -> {resolved})")


def least_change(candidates: str) -> str:
    """Return the distance from observation ``m`` to the closest compatible earlier one, or null."""
    distance = f"""{_DISTANCE_EXPR} + IF(m.lobe = other.lobe, 0, {MISSING_LOBE_PENALTY})
        + IF(m.place = other.place, 0, {RANK_MISMATCH_PENALTY})"""
    return f"array_min(transform({candidates}, other -> IF(m.lobe != other.lobe, NULL, {distance})))"


def nodule_observations(mentions: str) -> str:
    """Return a report's distinct nodules, with ``place`` as the size rank per lobe and texture."""
    larger_nodules = """filter(nodules, other ->
        other.size_mm > m.size_mm AND other.lobe <=> m.lobe AND other.texture <=> m.texture)"""
    ranked = f"struct(m.id, m.lobe, m.texture, m.size_mm, m.is_new, size({larger_nodules}) AS place)"
    deduplicated = f"filter({mentions}, m -> m.restates IS NULL)"
    return let("nodules", deduplicated, f"transform(nodules, m -> {ranked})")
