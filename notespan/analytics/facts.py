"""Per-report facts shared across analyses; see `notespan.operators.current`."""

from __future__ import annotations

from collections.abc import Callable

from notespan.columns import NOTE_TYPES, TEXTS
from notespan.functions import advice, clinical, matching, nodules, rads
from notespan.functions.sql import let, literal, struct
from notespan.operators.current import Fact
from notespan.operators.spans import (
    dependent_spans,
    has_spans,
    raw_matches_column,
    spans,
)
from notespan.vocabulary import (
    DESCRIPTOR,
    DESCRIPTOR_GROUP,
    FOLLOWUP,
    FOLLOWUP_GROUP,
    FOLLOWUP_TIME,
    FOLLOWUP_TIME_GROUP,
    GROUPS,
    LOCATION,
    LOCATION_GROUP,
    PROGRESSION,
    PROGRESSION_GROUP,
    RECOMMENDATION,
    RECOMMENDATION_GROUP,
    SIZE,
    SIZE_TERM_GROUP,
    TASK,
    TASK_GROUP,
    TERM,
)


def measurements(note: str) -> str:
    """Return SQL for a note's size spans that state a length, with values in millimetres."""
    return nodules.measurements(spans(note, SIZE))


def measured_nodules(note: str, **extra_fields: str) -> str:
    """Return SQL for a note's measured nodules; see `notespan.functions.nodules.nodules`."""
    return nodules.nodules(measurements(note), spans(note, TERM), **extra_fields)


def largest_size(note: str) -> str:
    """Return SQL for a note's largest nodule size, which is null if none is measured."""
    return f"array_max({measured_nodules(note)}.size_mm)"


def _nodules_with_attributes(note: str) -> str:
    descriptors = nodules.in_phrase(spans(note, DESCRIPTOR))
    return measured_nodules(
        note,
        note_type=literal(note),
        lobe=nodules.lobe(nodules.in_phrase(spans(note, LOCATION))),
        texture=nodules.texture(descriptors),
        spiculated=nodules.is_spiculated(descriptors),
        progressing=f"size({nodules.in_phrase(spans(note, PROGRESSION))}) > 0",
    )


def _lung_mentions(note: str) -> str:
    return clinical.mentions(TEXTS[note], raw_matches_column(note), note)


def _versionless_statements(text: str) -> str:
    return rads.statements(clinical.without_rads_versions(text))


def _followup_interval(note: str) -> str:
    intervals = advice.beside(spans(note, FOLLOWUP_TIME), spans(note, FOLLOWUP))
    followup_struct = struct(note_type=literal(note), interval_days="shortest")
    return let(
        "shortest",
        advice.shortest_interval(intervals),
        f"IF(shortest > 0, {followup_struct}, NULL)",
    )


def _recommended_tasks(note: str) -> str:
    return advice.beside(spans(note, TASK), spans(note, RECOMMENDATION))


def map_note_types(build_expr: Callable[[str], str]) -> str:
    """Build a SQL argument list with one expression per note type (impression and report body)."""
    return ", ".join(map(build_expr, NOTE_TYPES))


# Severity of the report's Lung-RADS category; null if none is stated.
SEVERITY = Fact("severity", rads.report_severity(*map(rads.statements, TEXTS.values())))

# Like SEVERITY, but version numbers such as "Lung-RADS 1.1" are not parsed as scores.
VERSIONLESS_SEVERITY = Fact(
    "severity", rads.report_severity(*map(_versionless_statements, TEXTS.values()))
)

# Agreement between the Lung-RADS category and the diagnosis codes.
CODE_AGREEMENT = Fact(
    "lungrad_compare_flag",
    let(
        "worst",
        SEVERITY.sql,
        rads.agreement("worst", rads.normalized_codes("diag_codes")),
    ),
)

# Measured nodules from the impression, followed by those from the body.
NODULES = Fact(
    "nodules",
    f"concat({map_note_types(_nodules_with_attributes)})",
    (SIZE_TERM_GROUP, LOCATION_GROUP, DESCRIPTOR_GROUP, PROGRESSION_GROUP),
)

# Size of the largest measured nodule; null if there is none.
LARGEST_SIZE = Fact(
    "size_mm", f"greatest({map_note_types(largest_size)})", (SIZE_TERM_GROUP,)
)

# All lung nodule measurements from the more detailed clinical extraction, body first.
LUNG_MENTIONS = Fact(
    "mentions",
    matching.with_restatements(
        f"concat({_lung_mentions('rep')}, {_lung_mentions('imp')})"
    ),
    raw=clinical.CLINICAL_CATEGORIES,
)

# Recommended follow-up interval and its note type, preferring the impression; null if absent.
FOLLOWUP_INTERVAL = Fact(
    "followup",
    f"coalesce({map_note_types(_followup_interval)})",
    (FOLLOWUP_GROUP, FOLLOWUP_TIME_GROUP),
)

# Kinds of follow-up task that co-occur with recommendation wording.
TASK_KINDS = Fact(
    "task_kinds",
    advice.task_kinds(f"concat({map_note_types(_recommended_tasks)})"),
    (RECOMMENDATION_GROUP, TASK_GROUP),
)

# Whether the report contains any recommendation or follow-up wording.
HAS_RECOMMENDATION = Fact(
    "gives_advice",
    has_spans(RECOMMENDATION, FOLLOWUP),
    (RECOMMENDATION_GROUP, FOLLOWUP_GROUP),
)

# Match count per category, consistent with the main extraction output.
SPAN_COUNTS = tuple(
    Fact(
        f"n_{category.name}",
        " + ".join(
            f"size({dependent_spans(note, category, group)})" for note in NOTE_TYPES
        ),
        (group,),
    )
    for group in GROUPS
    for category in group.categories
)
