"""Extraction vocabulary: finding categories, their patterns and their search groups.

Patterns are Python regular expressions. Matching is case-insensitive and leftmost-first, and an
alternation uses the first alternative that matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Category:
    """A type of finding and the pattern that matches it.

    Attributes:
        name: Base name of the output columns, as in ``imp_<name>_matches``.
        pattern: The regular expression. Empty matches are ignored.
        whole_note: Search the full text, skipping the phrase co-occurrence and negation checks.
        unless_before: A match cannot start where this pattern follows on the same line.
        noise: Matches that contain this case-sensitive pattern are dropped.
        tuned: An equivalent of ``pattern`` optimized for a backtracking engine, used where the
            original would be slow on long tokens. ``\\G`` matches where the search resumes.
        whole_tokens: Never truncate the token before a match, because it is part of the output.
    """

    name: str
    pattern: str
    whole_note: bool = False
    unless_before: str | None = None
    noise: str | None = None
    tuned: str | None = None
    whole_tokens: bool = False

    def __post_init__(self) -> None:
        try:
            re.compile(self.pattern)
        except (re.error, OverflowError) as error:
            raise ValueError(
                f"{self.name} is not a valid regular expression: {self.pattern} ({error})"
            ) from error

    def without_rescans(self) -> Category:
        """Return a copy optimized to scan long runs of digits, letters or whitespace only once.

        The pattern must be safe for `make_possessive`, and must consume any leading run in full:
        if no match starts at the beginning of the run, then none starts within it.
        """
        possessive_pattern = make_possessive(self.pattern).replace(
            "|[a-z]", r"|(?:\G|(?<![a-z])|(?![a-z]))[a-z]"
        )
        return replace(
            self, tuned=rf"(?:\G|(?!(?<=\d)\d|(?<=\s)\s))(?:{possessive_pattern})"
        )


@dataclass(frozen=True)
class Group:
    """Categories that must all match in the same phrase and that share one flag.

    Attributes:
        name: Base name of the flag column, as in ``<name>_flag``.
        categories: The member categories. Only the first determines the flag.
        flag_values: The flag for a match in the impression only, the report only, and both.
        requires: A group that must match in either text for this one to be reported.
    """

    name: str
    categories: tuple[Category, ...]
    flag_values: tuple[str, str, str]
    requires: Group | None = None

    @property
    def lead(self) -> Category:
        """The category that determines the flag."""
        return self.categories[0]

    @property
    def gate(self) -> list[Category]:
        """The categories that must match in the same phrase."""
        return [category for category in self.categories if not category.whole_note]


def flag_values(code: str) -> tuple[str, str, str]:
    """Return the standard flag values for a code: ``S`` gives ``IS``, ``RS`` and ``IS_RS``."""
    return f"I{code}", f"R{code}", f"I{code}_R{code}"


def get_categories(groups: Iterable[Group]) -> list[Category]:
    """Return the categories of all the groups, in order."""
    return [category for group in groups for category in group.categories]


def make_possessive(pattern: str) -> str:
    """Make digit, letter and whitespace quantifiers possessive to prevent backtracking.

    Matches are unchanged if what follows a run can never start with a character of the same class.
    """
    return re.sub(r"(\\[ds]|\[a-z\])[*+]", r"\g<0>+", pattern)


# Word stems that identify a lung-related report.
LUNG_STEMS = ("lung", "pulmonary", "pneumon", "bronch", "alveo", "pleura", "respir")

# A full stop ends a phrase only when followed by whitespace, so decimals are not split.
PHRASE_END = r"\.\s+"

# Words that negate the match immediately after them.
NEGATORS = ("no", "not", "without", "denies")

# Literal escape sequences and punctuation to strip before parsing a word or score.
PUNCTUATION = r"\\[rnvt]|[;':#$%&@*=+.,?!\\\]^_]"

# Spelled-out numbers that may appear in an interval, in ascending order.
NUMBER_WORDS = tuple(
    """one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty""".split()
)

# Patterns for a Lung-RADS score, in full and abbreviated form.
RADS_STATEMENTS = (
    r"lung(-|\s*)rads?\s*(\[20\d\d\])?(\(v\d\.?\d?\))?[:-]?\s*(assessment|score\s*(of)?)?:?\s*"
    r"(\d+\s*\w*|(category|recommendation):?\s*(category)?\s*\d\w*|modifier:?\s+\S+(\s*\w+)?)",
    r"lr\s*\d\w?:\s*(probably|negative|incomplete|significant"
    r"|suspicious(\s*with\s*additional\s*features)?|very)",
)

# The ten built-in categories.
SIZE = Category(
    "size",
    r"small|sub-?centimeter|tiny|volume|diameter"
    r"|(\d+(\.\d*)?\s*([mc]m)?\s*x\s*){0,2}\d+(\.\d*)?\s*[mc]m"
    r"|[a-z]*\d*\s*-\s*\d*\s*[mc]m|\d+-?\s*range|\d+\s+to\s+\d+ [mc]m",
    # A size before an imaging plane is usually the slice thickness.
    unless_before="axial|medial|sagittal",
).without_rescans()
TERM = Category(
    "term",
    r"(pulmonary\s+|lung\s+|\b)nodules?|\bmass(es)?\b|lesions?|opacit(y|ies)|\bggo\b|neoplasms?",
)
RECOMMENDATION = Category("rec", r"recommend(ed|ation)?")
TASK = Category(
    "rec_task",
    r"ct\s+chest|chest\s+ct|ct\s?of\s?the\s?chest|pet(/|\s+)ct|\b(pet|ct|mr|repeat)\b|\b(cts|mri)"
    r"|biopsy|(pulmonary\s+)?consultation|(tumor|nodule)\s+board|bronchoscopy"
    r"|direct\s+visualization|examination",
)
FOLLOWUP = Category("fu", r"follow(-|\s*)up|f[/-]u|\bfu\b")
FOLLOWUP_TIME = Category(
    "fu_time",
    r"\d+\s*months\s*to\s*a\s*year"
    rf"|(\d+\s*(or|and|to|-)\s*\d+|\d+\s*-?|({'|'.join(NUMBER_WORDS)})-?)\s*(week|month|year)s?"
    r"|annual",
).without_rescans()
DESCRIPTOR = Category(
    "desc",
    r"calcified|calcifications?|(sub|partly)\s*-?solid|ground\s*-?glass|spiculat(ed|ion)"
    r"|solid\b(?<!-solid)",
)
PROGRESSION = Category(
    "prog",
    r"enlarg(ed|ing|ement)|increased?|\b(new|evolution|conspicuous)\b|progression|suspicious"
    r"|bigger|doubling\s*-?\s*time|prominent|meta-?static|worrisome",
).without_rescans()
LOCATION = Category(
    "loc",
    r"\w+-?\s*\w+-?\s*lobe",
    # Matches only from a word start or the end of a match, and avoids trying every word split.
    tuned=r"((?<!\w)|(?<=lobe))(\w+\b-?\s*\w+|\w\w+)-?\s*lobe",
)
RADS = Category(
    "rad",
    "|".join(RADS_STATEMENTS),
    whole_note=True,
    noise=r"N/A|None|(?i:not\s*applicable)|(?<!\[)20\d\d",
).without_rescans()

SIZE_TERM_GROUP = Group("size_term", (SIZE, TERM), flag_values("S"))
RECOMMENDATION_GROUP = Group("rec", (RECOMMENDATION,), flag_values("R"))
TASK_GROUP = Group(
    "rec_task", (TASK,), flag_values("RT"), requires=RECOMMENDATION_GROUP
)
FOLLOWUP_GROUP = Group("fu", (FOLLOWUP,), flag_values("F"))
FOLLOWUP_TIME_GROUP = Group(
    "fu_time", (FOLLOWUP_TIME,), flag_values("FT"), requires=FOLLOWUP_GROUP
)
DESCRIPTOR_GROUP = Group("desc", (DESCRIPTOR,), flag_values("D"))
PROGRESSION_GROUP = Group("prog", (PROGRESSION,), flag_values("P"))
LOCATION_GROUP = Group("loc", (LOCATION,), flag_values("L"))
RADS_GROUP = Group("rad", (RADS,), flag_values("LR"))

# Groups used by the main extraction, in output column order.
GROUPS = (
    SIZE_TERM_GROUP,
    RECOMMENDATION_GROUP,
    TASK_GROUP,
    FOLLOWUP_GROUP,
    FOLLOWUP_TIME_GROUP,
    DESCRIPTOR_GROUP,
    PROGRESSION_GROUP,
    LOCATION_GROUP,
    RADS_GROUP,
)
CATEGORIES = tuple(get_categories(GROUPS))

# Nodule terms, with or without a size in the same phrase.
MENTION = Category("mention", TERM.pattern, whole_tokens=True)
MENTION_GROUP = Group("mention", (MENTION,), flag_values("M"))
