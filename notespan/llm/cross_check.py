"""DuckDB reference queries for validating selected jobs against a second engine."""

from __future__ import annotations

from importlib.resources import files


def get_duckdb_query(job_name: str) -> str:
    """Return the reference query for a job in `notespan.llm.jobs`. It reads input tables by name."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")
