"""SQL expressions for lung keyword detection, phrase splitting and text cleaning."""

from __future__ import annotations

from notespan.functions.regex import holds, regex, replace_all
from notespan.functions.sql import literal
from notespan.vocabulary import LUNG_STEMS, PHRASE_END, PUNCTUATION

# The JVM tries every alternative at every position; a two-character lookahead skips most of them.
_LUNG_PREFIX = "".join(f"[{''.join(stem[i] for stem in LUNG_STEMS)}]" for i in (0, 1))
_LUNG_PATTERN = f"(?i)(?={_LUNG_PREFIX})(?:{'|'.join(LUNG_STEMS)})"


def is_lung_related(text: str) -> str:
    """Check whether the text contains a lung-related stem, ignoring ASCII case; false for null."""
    return f"coalesce(regexp_like({text}, {literal(_LUNG_PATTERN)}), false)"


def phrases(text: str) -> str:
    """The phrases as ``array<string>``, empty ones included; null for a null text."""
    return f"split({text}, {regex(PHRASE_END, any_case=False)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    has_content = holds(text, r"\S")
    return f"NOT coalesce({has_content}, false)"


def without_punctuation(text: str) -> str:
    """Remove punctuation and literal escape sequences, keeping hyphens and parentheses."""
    return replace_all(text, PUNCTUATION, "")


def normalize_wording(text: str) -> str:
    """Lowercase text, mask numbers and normalize whitespace: ``5.5 MM`` becomes ``#.# mm``."""
    masked = replace_all(f"lower({text})", "[0-9]+", "#")
    single_spaced = replace_all(masked, r"\s+", " ")
    return f"trim({single_spaced})"
