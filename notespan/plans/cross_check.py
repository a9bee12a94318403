"""Equivalent DuckDB queries for validating the Spark jobs against a second engine.

``sql/<job>.sql`` references the input tables by name. It may also reference the shared CTEs in
``sql/shared`` and use ``${category}`` as a placeholder for a built-in category's pattern.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

from notespan.vocabulary import CATEGORIES, PUNCTUATION


def get_duckdb_queries() -> dict[str, str]:
    """Return a self-contained query for each job that has a SQL file, keyed by job name."""
    shared_ctes = _load_sql_files("sql/shared")
    patterns = {category.name: category.pattern for category in CATEGORIES}
    patterns["punctuation"] = PUNCTUATION.replace("'", "''")

    def resolve_ctes(statement: str) -> list[str]:
        direct_deps = [
            name for name in shared_ctes if re.search(rf"\b{name}\b", statement)
        ]
        return list(
            dict.fromkeys(
                n
                for name in direct_deps
                for n in (*resolve_ctes(shared_ctes[name]), name)
            )
        )

    def render_query(statement: str) -> str:
        ctes = ",\n".join(
            f"{n} AS MATERIALIZED (\n{shared_ctes[n]})" for n in resolve_ctes(statement)
        )
        query = f"WITH {ctes}\n{statement}" if ctes else statement
        return Template(query).safe_substitute(patterns)

    return {
        job: render_query(statement)
        for job, statement in _load_sql_files("sql").items()
    }


def _load_sql_files(folder: str) -> dict[str, str]:
    entries = sorted(
        (files(__package__) / folder).iterdir(), key=lambda file: file.name
    )
    return {
        f.name.removesuffix(".sql"): f.read_text("utf-8")
        for f in entries
        if f.is_file()
    }
