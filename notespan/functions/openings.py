"""Regex prefix guards that let the JVM skip alternatives that cannot match at a position.

The JVM tries every alternative at every position of a text. The patterns built here are equivalent
to their inputs, whether case-sensitive or not, but check the leading characters with a lookahead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax
from string import ascii_lowercase

_ASCII = "".join(map(chr, range(128)))
_CLASSES = {syntax.CATEGORY_SPACE: r"\s", syntax.CATEGORY_NOT_WORD: r"\W"}
_UNKNOWN = (None, None)

# An escape, a character class or any other character.
_ATOM = re.compile(r"(?s)\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|.")


def with_prefix_guard(pattern: str) -> str:
    """Guard the pattern so it is tried only where the next three characters could start a match."""
    classes = "".join(map(_character_class, _pattern_prefix_charsets(pattern, 3)))
    return f"(?=(?-i){classes})(?:{pattern})" if classes else f"(?:{pattern})"


def split_alternatives(pattern: str) -> list[str]:
    """Split the pattern on every top-level ``|``."""
    alternatives, depth = [""], 0
    for atom in _ATOM.findall(pattern):
        depth += (atom == "(") - (atom == ")")
        if atom == "|" and not depth:
            alternatives.append("")
        else:
            alternatives[-1] += atom
    return alternatives


def alternation_by_first_letter(choices: Iterable[str]) -> str:
    """Build an ordered, case-sensitive alternation of the choices that branches on first letter."""
    first_chars = {
        choice: (_pattern_prefix_charsets(choice, 1) or [set(_ASCII)])[0]
        for choice in choices
    }
    guarded = {
        choice: choice if choice[0].isalpha() else with_prefix_guard(choice)
        for choice in first_chars
    }
    groups = {letter: {letter} for letter in ascii_lowercase}
    groups["[^a-z]"] = set(_ASCII) - set(ascii_lowercase)
    branches = {
        lookahead: "|".join(
            guarded[choice] for choice in first_chars if first_chars[choice] & charset
        )
        for lookahead, charset in groups.items()
    }
    return "|".join(
        f"(?={lookahead})(?:{branch})"
        for lookahead, branch in branches.items()
        if branch
    )


def _character_class(characters: set[str]) -> str:
    """Build a character class that matches the characters in either case.

    All non-ASCII characters are included, since a few of them are case variants of ASCII letters.
    """
    both_cases = sorted(characters | set(map(str.swapcase, characters)))
    escaped = "".join(c if c.isalnum() else rf"\x{ord(c):02x}" for c in both_cases)
    return rf"[{escaped}\x80-\x{{10ffff}}]"


def _pattern_prefix_charsets(pattern: str, length: int) -> list[set[str]]:
    """Return the possible ASCII characters at each leading position of a match, as far as known."""
    return _parsed_prefix_charsets(
        list(syntax.parse(pattern.replace(r"\z", r"\Z"))), length
    )


def _parsed_prefix_charsets(nodes: list[tuple], length: int) -> list[set[str]]:
    if not nodes or not length:
        return []
    (opcode, value), *rest = nodes
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        branches = [[]]
    elif opcode is syntax.SUBPATTERN:
        branches = [value[-1]]
    elif opcode is syntax.BRANCH:
        branches = value[-1]
    elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, body = value
        branches = [
            body if max_count == 1 else [*body, _UNKNOWN],
            *[[]] * (min_count == 0),
        ]
    else:
        characters = _node_charset(opcode, value)
        return (
            [characters, *_parsed_prefix_charsets(rest, length - 1)]
            if characters
            else []
        )
    prefixes = (
        _parsed_prefix_charsets([*branch, *rest], length) for branch in branches
    )
    return [set().union(*charsets) for charsets in zip(*prefixes)]


def _node_charset(opcode, value) -> set[str] | None:
    if opcode is syntax.LITERAL and value < len(_ASCII):
        return {chr(value)}
    if opcode is syntax.RANGE and value[1] < len(_ASCII):
        return set(_ASCII[value[0] : value[1] + 1])
    if opcode is syntax.CATEGORY and value in _CLASSES:
        return set(re.findall(_CLASSES[value], _ASCII))
    if opcode is syntax.IN and all(
        charsets := [_node_charset(*node) for node in value]
    ):
        return set().union(*charsets)
    return None
