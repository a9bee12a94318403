"""Ingest spooled JSON files into a findings table and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from notespan.columns import REPORT_KEY
from notespan.operators.extraction import extract_findings
from notespan.operators.ranking import latest_per_key
from notespan.sources.inbox import parse_reports, validate_lines
from notespan.sources.store import VersionedTable


def ingest(
    lines: DataFrame, findings: VersionedTable, quarantine: VersionedTable
) -> None:
    """Overwrite ``findings`` with results from valid lines and ``quarantine`` with invalid lines.

    Only the latest valid line for each report is used. Malformed lines never fail the job.

    Args:
        lines: line_id, file_name and payload, as returned by `notespan.sources.inbox.read_spool`.
    """
    validated_df = validate_lines(lines)
    quarantine.replace(
        validated_df.where("verdict != 'ok'").select(*lines.columns, "verdict")
    )
    latest_df = latest_per_key(
        validated_df.where("verdict = 'ok'"), REPORT_KEY, ["line_id"]
    )
    findings.replace(extract_findings(parse_reports(latest_df)))
