"""Wrappers for Spark's regular expression functions that follow Python ``re`` semantics."""

from __future__ import annotations

import re

from notespan.functions.sql import literal

# The JVM's Unicode classes differ from Python's: it treats a combining accent as a word character,
# but not "³". Lookbehinds count UTF-16 code units, so allow up to two per character.
_WORD = r"[\p{L}\p{N}_]"
_AFTER_WORD = f"(?<={_WORD}{{1,2}})"
_NOT_AFTER_WORD = f"(?<!{_WORD}{{1,2}})"
_PYTHON_CLASSES = {
    r"\w": _WORD,
    r"\W": r"[^\p{L}\p{N}_]",
    r"\s": r"[\s\x1c-\x1f]",
    r"\S": r"[^\s\x1c-\x1f]",
    r"\b": f"(?:(?={_WORD}){_NOT_AFTER_WORD}|(?!{_WORD}){_AFTER_WORD})",
}


def regex(pattern: str, *, any_case: bool = True) -> str:
    """Convert a pattern to a SQL literal, with Unicode classes and only ``\\n`` ending a line."""
    translated = re.sub(
        r"\\.", lambda escape: _PYTHON_CLASSES.get(escape[0], escape[0]), pattern
    )
    return literal(("(?idU)" if any_case else "(?dU)") + translated)


def whole_words(*words: str) -> str:
    """Build a whole-word pattern for any of the words. The expensive boundary checks run last."""
    alternation = "|".join(words)
    return rf"(?={alternation})\b(?:{alternation})\b"


def holds(text: str, pattern: str, *, any_case: bool = True) -> str:
    """Check whether the pattern matches anywhere in the text."""
    return f"regexp_like({text}, {regex(pattern, any_case=any_case)})"


def all_matches(text: str, pattern: str, group: int = 0) -> str:
    """Extract every match, or the given capture group of each."""
    return f"regexp_extract_all({text}, {regex(pattern)}, {group})"


def first_match(text: str, pattern: str, group: int = 0) -> str:
    """Extract the first match, or its given capture group; null if there is no match."""
    return f"get({all_matches(text, pattern, group)}, 0)"


def replace_all(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of a case-sensitive pattern in the text."""
    return f"regexp_replace({text}, {regex(pattern, any_case=False)}, {literal(replacement)})"
