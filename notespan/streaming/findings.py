"""Maintain findings tables from a stream of reports or report changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from notespan.loading.merge import merge_changes
from notespan.operators.extraction import extract_findings
from notespan.sources.store import IncrementalTable, KeyedTable
from notespan.streaming.core import write_stream


def append_findings(
    reports: DataFrame, table: IncrementalTable, every: str | None = None
) -> StreamingQuery:
    """Append the findings of each incoming report, using the same extraction as the batch job."""
    return write_stream(extract_findings(reports), table, every=every)


def upsert_findings(
    changes: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of the change feed into a `notespan.loading.merge.findings_table`."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_changes(batch_df, table, batch_id)

    return write_stream(changes, table, merge_batch, every=every)
