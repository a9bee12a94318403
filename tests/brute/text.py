"""Reference implementation of the matching rules for a single text."""

from __future__ import annotations

import re
from decimal import Decimal
from functools import cache
from typing import NamedTuple

# Regex patterns for the ten categories, in their simplest form.
NUMBER_WORDS_PATTERN = (
    "one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|fifteen"
    "|sixteen|seventeen|eighteen|nineteen|twenty"
)
SIZE_PATTERN = (
    r"small|sub-?centimeter|tiny|volume|diameter"
    r"|(\d+\.?\d*\s*([mc]m)?\s*x\s*){0,2}\d+\.?\d*\s*[mc]m"
    r"|[a-z]*\d*\s*-\s*\d*\s*[mc]m|\d+-?\s*range|\d+\s+to\s+\d+ [mc]m"
)
PATTERNS = {
    "size": rf"(?![^\n]*(axial|medial|sagittal))({SIZE_PATTERN})",
    "term": r"(pulmonary\s+|lung\s+|\b)nodules?|\bmass(es)?\b|lesions?|opacit(y|ies)|\bggo\b"
    r"|neoplasms?",
    "rec": r"recommend(ed|ation)?",
    "rec_task": r"ct\s+chest|chest\s+ct|ct\s?of\s?the\s?chest|pet(/|\s+)ct|\b(pet|ct|mr|repeat)\b"
    r"|\b(cts|mri)|biopsy|(pulmonary\s+)?consultation|(tumor|nodule)\s+board|bronchoscopy"
    r"|direct\s+visualization|examination",
    "fu": r"follow(-|\s*)up|f[/-]u|\bfu\b",
    "fu_time": r"\d+\s*months\s*to\s*a\s*year"
    rf"|(\d+\s*(or|and|to|-)\s*\d+|\d+\s*-?|({NUMBER_WORDS_PATTERN})-?)\s*(week|month|year)s?|annual",
    "desc": r"calcified|calcifications?|(sub|partly)\s*-?solid|ground\s*-?glass|spiculat(ed|ion)"
    r"|(?<!-)solid\b",
    "prog": r"enlarg(ed|ing|ement)|increased?|\b(new|evolution|conspicuous)\b|progression"
    r"|suspicious|bigger|doubling\s*-?\s*time|prominent|meta-?static|worrisome",
    "loc": r"\w+-?\s*\w+-?\s*lobe",
    "rad": r"lung(-|\s*)rads?\s*(\[20\d\d\])?(\(v\d\.?\d?\))?[:-]?\s*(assessment|score\s*(of)?)?"
    r":?\s*(\d+\s*\w*|(category|recommendation):?\s*(category)?\s*\d\w*|modifier:?\s+\S+(\s*\w+)?)"
    r"|lr\s*\d\w?:\s*(probably|negative|incomplete|significant"
    r"|suspicious(\s*with\s*additional\s*features)?|very)",
}

# (severity, name, pattern) for each Lung-RADS category, in order of match precedence.
RADS_CLASSES = [
    (1, "0: INCOMPLETE", r"\b(0|(?i:incomplete))\b"),
    (2, "1: NEGATIVE", r"\b(1|(?i:negative))\b"),
    (3, "2: BENIGN APPEARANCE OR BEHAVIOR", r"(?i)\b2\b|(?<!probably\s)\bbenign\b"),
    (4, "3: PROBABLY BENIGN", r"(?i)\b(3|probably\s*benign)\b"),
    (
        0,
        "S: SIGNIFICANT INCIDENTAL FINDING",
        r"\b(S|(?i:significant incidental finding))\b",
    ),
    (
        5,
        "4A: SUSPICIOUS",
        r"\b4A\b|(?i:(?<!very\s)\bsuspicious\b(?!\W+with additional features\b))",
    ),
    (6, "4B: SUSPICIOUS", r"\b(4B|(?i:very\s*suspicious))\b"),
    (
        7,
        "4X: SUSPICIOUS WITH ADDITIONAL FEATURES",
        r"\b4X\b|(?i:suspicious with additional features)",
    ),
]


class Phrase(NamedTuple):
    no: int
    begin: int
    text: str


class Span(NamedTuple):
    text: str
    begin: int
    end: int
    phrase: Phrase

    @property
    def before(self) -> str:
        return self.phrase.text[: self.begin - self.phrase.begin]


class Score(NamedTuple):
    severity: int | None
    name: str | None
    label: str | None


NO_SCORE = Score(None, None, None)


def search(pattern: str, text: str):
    return re.search(pattern, text, re.IGNORECASE)


@cache
def phrases(text: str | None) -> list[Phrase]:
    if not text:
        return []
    delimiters = list(re.finditer(r"\.\s+", text))
    bounds = zip(
        [0] + [m.end() for m in delimiters],
        [m.start() for m in delimiters] + [len(text)],
    )
    return [
        Phrase(phrase_no, begin, text[begin:end])
        for phrase_no, (begin, end) in enumerate(bounds, start=1)
    ]


@cache
def _find_match_ranges(pattern: str, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text, re.IGNORECASE) if m.group()]


def find(pattern: str, phrase: Phrase) -> list[Span]:
    return [
        Span(phrase.text[begin:end], phrase.begin + begin, phrase.begin + end, phrase)
        for begin, end in _find_match_ranges(pattern, phrase.text)
    ]


def find_in_text(pattern: str, text: str | None) -> list[Span]:
    return find(pattern, Phrase(1, 0, text or ""))


def find_in_phrases(pattern: str, text: str | None, required_patterns=()) -> list[Span]:
    """Return all matches, including negated ones, in phrases that match every required pattern."""
    eligible = (
        p
        for p in phrases(text)
        if all(_find_match_ranges(regex, p.text) for regex in required_patterns)
    )
    return [span for phrase in eligible for span in find(pattern, phrase)]


def cleaned(token: str) -> str:
    return re.sub(r"\\[rnvt]|[;':#$%&@*=+.,?!\\\]^_]", "", token)


def get_last_token(text: str) -> str | None:
    return next(map(cleaned, reversed(text.split())), None)


def find_negation_cue(token: str | None) -> str | None:
    match = search(r"\b(no|not|without|denies)\b", token or "")
    return match and match.group().lower()


def is_negated(span: Span) -> bool:
    return bool(find_negation_cue(get_last_token(span.before)))


def is_noise(statement: str) -> bool:
    return bool(re.search(r"N/A|None|(?i:not\s*applicable)|(?<!\[)20\d\d", statement))


@cache
def candidates(category: str, text: str | None) -> list[Span]:
    """Return the matches for a phrase-level category before negation filtering."""
    size_and_term = [PATTERNS["term"], PATTERNS["size"]]
    # Every location match contains "lobe", so prefiltering on it is only an optimization.
    required_patterns = {"size": size_and_term, "term": size_and_term, "loc": ["lobe"]}
    return find_in_phrases(
        PATTERNS[category], text, required_patterns.get(category, [])
    )


@cache
def spans(category: str, text: str | None) -> list[Span]:
    if category == "rad":
        return [s for s in find_in_text(PATTERNS["rad"], text) if not is_noise(s.text)]
    return [s for s in candidates(category, text) if not is_negated(s)]


def find_first_occurrence_spans(category: str, text: str | None) -> list[Span]:
    if category == "rad":
        return spans(category, text)
    shifted_spans = []
    for s in candidates(category, text):
        if not find_negation_cue(
            get_last_token(s.phrase.text[: s.phrase.text.find(s.text)])
        ):
            shift = text.find(s.phrase.text) - s.phrase.begin
            shifted_spans.append(s._replace(begin=s.begin + shift, end=s.end + shift))
    return shifted_spans


def mentions(text: str | None) -> list[Span]:
    return [s for s in find_in_phrases(PATTERNS["term"], text) if not is_negated(s)]


def score(statement: str) -> Score:
    for severity, name, pattern in RADS_CLASSES:
        if re.search(pattern, cleaned(statement)):
            return Score(severity, name.split(":")[0], f"LUNGRADS {name}")
    return Score(-1, "OTHER", "OTHER")


def worst_score(text: str | None) -> Score:
    return max((score(s.text) for s in spans("rad", text)), default=NO_SCORE)


def extract_measurements(text: str | None) -> list[tuple[Span, list[float]]]:
    measurements = []
    for s in spans("size", text):
        numbers = list(re.finditer(r"[0-9]+(\.[0-9]+)?", s.text))
        if (
            numbers
            and search(r"[mc]m\Z", s.text)
            and not re.match("[A-Za-z0-9²³]", text[s.end :])
        ):
            units = (
                search("[mc]m", s.text[n.end() :]).group().lower() for n in numbers
            )
            values_mm = (
                Decimal(n.group()) * {"mm": 1, "cm": 10}[u]
                for n, u in zip(numbers, units)
            )
            measurements.append((s, [float(value) for value in values_mm]))
    return measurements


def interval_days(interval: str) -> int | None:
    interval = interval.lower()
    if interval == "annual" or ("month" in interval and "year" in interval):
        return 365
    amount, unit = re.match(r"(?s)(.*)(week|month|year)", interval).groups()
    numbers = [int(digits) for digits in re.findall("[0-9]+", amount)]
    number_words = NUMBER_WORDS_PATTERN.split("|")
    numbers += [
        number_words.index(w) + 1
        for w in re.findall("[a-z]+", amount)
        if w in number_words
    ]
    return (
        max(numbers) * {"week": 7, "month": 30, "year": 365}[unit] if numbers else None
    )


def normalize_wording(text: str) -> str:
    return " ".join(re.sub("[0-9]+", "#", text.lower()).split())
