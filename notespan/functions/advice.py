"""Derive the recommended action and interval from recommendation and follow-up spans."""

from __future__ import annotations

from notespan.functions.regex import all_matches, holds
from notespan.functions.sql import case_when, literal
from notespan.vocabulary import NUMBER_WORDS

_DAYS_PER_UNIT = {"week": 7, "month": 30, "year": 365}

# Longer durations refer to a patient's age or history, not a follow-up interval.
_MAX_INTERVAL_DAYS = 5 * 365

# Cue pattern for each kind of follow-up task. The first match takes precedence.
_TASK_CUES = {
    "pet": "^pet",
    "tissue": "biopsy|bronchoscopy|visualization",
    "referral": "consultation|board",
    "mri": "^mr",
    "ct": "ct",
}
TASK_KINDS = (*_TASK_CUES, "unspecified")


def beside(spans: str, anchors: str) -> str:
    """Return the text of each span that is in the same phrase as an anchor span."""
    shares_phrase = f"array_contains({anchors}.phrase_no, span.phrase_no)"
    return f"filter({spans}, span -> {shares_phrase}).match_text"


def shortest_interval(intervals: str) -> str:
    """Return the shortest plausible interval in days, or null if there is none.

    Ranges use their upper bound, so ``3-6 months`` is 180 days.
    """
    interval_days = f"transform({intervals}, stated -> {_interval_to_days('stated')})"
    return f"int(array_min(filter({interval_days}, n -> n >= 1 AND n <= {_MAX_INTERVAL_DAYS})))"


def task_kinds(tasks: str) -> str:
    """Classify the task texts and return the distinct `TASK_KINDS`."""
    cases = [(holds("task", cue), literal(kind)) for kind, cue in _TASK_CUES.items()]
    kind = case_when(cases, "'unspecified'")
    return f"array_distinct(transform({tasks}, task -> {kind}))"


def _interval_to_days(interval: str) -> str:
    unit_pattern = "|".join(_DAYS_PER_UNIT)
    numeric_amount = (
        f"array_max(CAST({all_matches(interval, '[0-9]+')} AS array<double>))"
    )
    word_amount = case_when(
        (holds(interval, rf"^{word}-?\s*({unit_pattern})"), str(number))
        for number, word in enumerate(NUMBER_WORDS, start=1)
    )
    unit_days = case_when(
        (holds(interval, name), str(days)) for name, days in _DAYS_PER_UNIT.items()
    )
    return f"""IF({holds(interval, "(?s)annual|month.*year")},
        {_DAYS_PER_UNIT["year"]}, coalesce({numeric_amount}, {word_amount}) * {unit_days})"""
