"""Map dictated Lung-RADS statements to standard categories and compare them with diagnosis codes.

Categories are represented by their severity, a small integer where higher means more serious.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from notespan.functions.regex import all_matches, holds, whole_words
from notespan.functions.rules import is_noise
from notespan.functions.sql import array, case_when, let, literal, is_in
from notespan.functions.text import without_punctuation
from notespan.vocabulary import RADS, RADS_STATEMENTS, make_possessive


class RadsClass(NamedTuple):
    """A Lung-RADS category and the pattern that matches its description."""

    name: str
    meaning: str
    severity: int
    in_words: str

    @property
    def cue(self) -> str:
        """The pattern for the category's name (case-sensitive) or description (case-insensitive)."""
        return f"{whole_words(self.name)}|(?i:{self.in_words})"

    @property
    def label(self) -> str:
        """The standard label, spelled as in the diagnosis codes."""
        return f"LUNGRADS {self.name}: {self.meaning}" if self.meaning else self.name


# Statements are tested against the categories in this order; the first match wins.
RADS_CLASSES = (
    RadsClass("0", "INCOMPLETE", 1, whole_words("incomplete")),
    RadsClass("1", "NEGATIVE", 2, whole_words("negative")),
    RadsClass(
        "2", "BENIGN APPEARANCE OR BEHAVIOR", 3, whole_words(r"(?<!probably\s)benign")
    ),
    RadsClass("3", "PROBABLY BENIGN", 4, whole_words(r"probably\s*benign")),
    RadsClass(
        "S",
        "SIGNIFICANT INCIDENTAL FINDING",
        0,
        whole_words("significant incidental finding"),
    ),
    RadsClass(
        "4A",
        "SUSPICIOUS",
        5,
        whole_words(r"(?<!very\s)suspicious(?!\W+with additional features\b)"),
    ),
    RadsClass("4B", "SUSPICIOUS", 6, whole_words(r"very\s*suspicious")),
    RadsClass(
        "4X",
        "SUSPICIOUS WITH ADDITIONAL FEATURES",
        7,
        "suspicious with additional features",
    ),
)
OTHER = RadsClass("OTHER", "", -1, "")

SCORED = ("0", "1", "2", "3", "4A", "4B", "4X")
NEGATIVE = ("1", "2")
POSITIVE = ("3", "4A", "4B", "4X")
SUSPICIOUS = ("4A", "4B", "4X")
VERY_SUSPICIOUS = ("4B", "4X")

# Variant diagnosis codes; removing the word NODULE gives the standard label.
VARIANT_CODES = (
    "LUNGRADS 2: BENIGN NODULE APPEARANCE OR BEHAVIOR",
    "LUNGRADS 3: PROBABLY BENIGN NODULE",
    "LUNGRADS 4A: SUSPICIOUS NODULE",
    "LUNGRADS 4B: SUSPICIOUS NODULE",
    "LUNGRADS 4X: SUSPICIOUS NODULE WITH ADDITIONAL FEATURES",
)

# The values of ``lungrad_compare_flag``.
AGREEMENT = {"neither": 0, "code_only": 1, "agreed": 2, "disagreed": 3, "text_only": 4}

_CLASSES_BY_SEVERITY = sorted((OTHER, *RADS_CLASSES), key=lambda c: c.severity)

# The JVM searches 4x faster when a pattern starts with a literal letter instead of an alternation.
_STATEMENT = make_possessive(
    f"l(?:{'|'.join(pattern.removeprefix('l') for pattern in RADS_STATEMENTS)})"
)


def statements(text: str) -> str:
    """The Lung-RADS statements of a text without noise, as ``array<string>``; never null."""
    matches = all_matches(f"coalesce({text}, '')", _STATEMENT)
    return f"filter({matches}, statement -> NOT {is_noise('statement', RADS)})"


def severity(statement: str) -> str:
    """Return the severity of the category in a single statement."""
    cases = [
        (holds("score", c.cue, any_case=False), str(c.severity)) for c in RADS_CLASSES
    ]
    return let(
        "score", without_punctuation(statement), case_when(cases, str(OTHER.severity))
    )


def max_severity(statement_list: str) -> str:
    """Return the highest severity among the statements; null if there are none."""
    return (
        f"array_max(transform({statement_list}, statement -> {severity('statement')}))"
    )


def report_severity(imp_statements: str, rep_statements: str) -> str:
    """Return the impression's severity, falling back to the report body if it has no statements."""
    selected_statements = let(
        "stated", imp_statements, f"IF(size(stated) > 0, stated, {rep_statements})"
    )
    return max_severity(selected_statements)


def severity_to_class(severity_value: str) -> str:
    """Map a severity to its short name, such as ``4A``; null for null input."""
    return _lookup_by_severity(severity_value, (c.name for c in _CLASSES_BY_SEVERITY))


def severity_to_label(severity_value: str) -> str:
    """The standard label for a severity, such as ``LUNGRADS 4A: SUSPICIOUS``; null for null."""
    return _lookup_by_severity(severity_value, (c.label for c in _CLASSES_BY_SEVERITY))


def is_class(severity_value: str, class_names: Iterable[str]) -> str:
    """Check whether a severity belongs to one of the named categories."""
    severities = ", ".join(
        str(c.severity) for c in RADS_CLASSES if c.name in class_names
    )
    return f"{severity_value} IN ({severities})"


def is_variant_code(code: str) -> str:
    """Check whether a diagnosis code exactly matches one of `VARIANT_CODES`."""
    return is_in(code, VARIANT_CODES)


def normalized_codes(codes: str) -> str:
    """Replace variant codes with their standard labels; a null array becomes empty."""
    normalized = f"IF({is_variant_code('code')}, replace(code, ' NODULE'), code)"
    return f"transform(coalesce({codes}, array()), code -> {normalized})"


def coded_severity(codes: str) -> str:
    """Return the highest severity among codes that start with a standard category, or null."""
    cases = [
        (holds("code", rf"^LUNGRADS {c.name}\b"), str(c.severity)) for c in RADS_CLASSES
    ]
    return f"array_max(transform({codes}, code -> {case_when(cases)}))"


def agreement(severity_value: str, standard_codes: str) -> str:
    """Compare the dictated category with the normalized codes and return an `AGREEMENT` value."""
    matches_label = case_when(
        (
            f"{severity_value} = {c.severity}",
            f"regexp_like(code, {literal('(?i)' + c.label)})",
        )
        for c in _CLASSES_BY_SEVERITY
    )
    has_matching_code = f"exists({standard_codes}, code -> {matches_label})"
    has_rads_code = (
        f"exists({standard_codes}, code -> regexp_like(code, '(?i)lungrad'))"
    )
    return f"""CASE
        WHEN {severity_value} IS NULL
            THEN IF({has_rads_code}, {AGREEMENT["code_only"]}, {AGREEMENT["neither"]})
        WHEN {has_matching_code} THEN {AGREEMENT["agreed"]}
        ELSE IF({has_rads_code}, {AGREEMENT["disagreed"]}, {AGREEMENT["text_only"]}) END"""


def _lookup_by_severity(severity_value: str, values: Iterable[str]) -> str:
    return f"get({array(map(literal, values))}, {severity_value} - ({OTHER.severity}))"
