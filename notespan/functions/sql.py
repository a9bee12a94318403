"""Small helpers for composing Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote text as a string literal, safe from escape handling and ``${...}`` substitution."""
    parts = [
        "chr(39)" if p == "'" else f"r'{p}'" for p in re.split(r"('|\$(?=\{))", text)
    ]
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once.

    Spark does not eliminate common subexpressions inside lambdas, so each use would recompute it.
    """
    return f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {body})"


def struct(**fields: str) -> str:
    """Build a named struct from the given field expressions."""
    fields_sql = ", ".join(
        f"{literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({fields_sql})"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return f"({' AND '.join(conditions) or 'true'})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over the given strings; false if there are none."""
    choices_sql = ", ".join(map(literal, choices))
    return f"{value} IN ({choices_sql})" if choices_sql else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"
