"""Replay a stored table as a stream, for example to backfill a new job.

Spark's file source reads whole files, so batch sizes would depend on the table's file layout. To
avoid that, a single write stages the columns a job needs as size-limited files in the directory of
the job's output table. Staging requires a shuffle only if the job needs ordered input.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from notespan.session import default_settings
from notespan.sources.files import HadoopFolder
from notespan.sources.scratch import LOW_FOOTPRINT_SPARK_CONF
from notespan.sources.store import IncrementalTable
from notespan.sources.tables import SCHEMAS, estimated_bytes, file_count
from notespan.streaming.core import MAX_BATCH_BYTES, read_stream

_MIN_BATCHES = 3

# Bounds on the target file size. Files are made smaller when cores would otherwise be idle.
_LEAST_FILE_BYTES = 256 << 10
_MOST_FILE_BYTES = 128 << 20

_LAYOUT_FILE = "layout.json"


class StoredInput(NamedTuple):
    """An input table's name and path, the columns to stream, and the columns to order by."""

    name: str
    path: str
    columns: Sequence[str] = ("*",)
    order: Sequence[str] = ()


def replay_stored_inputs(
    table: IncrementalTable,
    inputs: Sequence[StoredInput],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay stored tables to a job in several batches each, resuming after its last batch.

    The inputs must not change between runs. For a directory that receives files, use `read_stream`.

    Args:
        table: The job's output table.
        start_query: Starts the job, given one stream per input and the trigger interval ``every``.
    """
    replays = [
        _ReplaySource(table.spark, source, f"{table.path}/feed/{source.name}")
        for source in inputs
    ]
    while True:
        query = start_query(*(replay.stream for replay in replays), every=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not sum(replay.release() for replay in replays):
            return


class _ReplaySource:
    """A staging copy of a table, created on the first run and committed by its layout file.

    The stream watches the ``arrived`` subdirectory. Ordered batches are moved there from
    ``waiting`` one at a time, because file timestamps on object stores are unreliable for ordering.
    """

    def __init__(self, spark: SparkSession, source: StoredInput, path: str) -> None:
        feed_dir = HadoopFolder(spark, path)
        fingerprint = _compute_fingerprint(spark, source.path)
        if not feed_dir.exists(_LAYOUT_FILE):
            copy_id = uuid.uuid4().hex
            files_per_batch = _write_staging_copy(
                _read_source(spark, source),
                source,
                HadoopFolder(spark, f"{path}/{copy_id}"),
            )
            layout = {
                "copy": copy_id,
                "batch_files": files_per_batch,
                "source": fingerprint,
            }
            feed_dir.publish_text(_LAYOUT_FILE, json.dumps(layout))
        layout = json.loads(feed_dir.read_text(_LAYOUT_FILE))
        if layout["source"] != fingerprint:
            raise ValueError(
                f"{source.path} has changed since this stream began to read it."
            )

        self._copy = HadoopFolder(spark, f"{path}/{layout['copy']}")
        if not self._copy.exists("arrived"):
            self.release()
        input_dir = f"{self._copy.path}/arrived"
        files_per_batch = layout["batch_files"]
        stream = read_stream(
            spark, input_dir, source.name, max_batch_files=files_per_batch
        )
        self.stream = stream.select(*source.columns)

    def release(self) -> bool:
        """Move the next pending batch into ``arrived`` and return whether there was one."""
        pending_batches = self._copy.names("waiting")
        if pending_batches:
            self._copy.move(
                f"waiting/{pending_batches[0]}", f"arrived/{pending_batches[0]}"
            )
        return bool(pending_batches)


def _read_source(spark: SparkSession, source: StoredInput) -> DataFrame:
    """Read all rows under a path, whether or not its subdirectories are partitions."""
    candidate_dfs = (
        spark.read.schema(SCHEMAS[source.name]).parquet(
            source.path, recursiveFileLookup=recursive
        )
        for recursive in (False, True)
    )
    return max(candidate_dfs, key=file_count)


def _write_staging_copy(
    df: DataFrame, source: StoredInput, staging_dir: HadoopFolder
) -> int | None:
    """Write the staging copy. Return files per batch, or None if batches are released in order."""
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_batches = max(_MIN_BATCHES, math.ceil(size_bytes / MAX_BATCH_BYTES))
    batch_bytes = size_bytes // num_batches
    files_per_batch = max(
        2,
        min(num_cores, batch_bytes // _LEAST_FILE_BYTES),
        math.ceil(batch_bytes / _MOST_FILE_BYTES),
    )
    df, row_count = df.select(*source.columns), df.count()

    if not source.order or not row_count:
        rows_per_file = max(1, row_count // (num_batches * files_per_batch))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir.path}/arrived"
        )
        return math.ceil(len(staging_dir.names("arrived")) / num_batches)

    partitioned_df = df.repartitionByRange(num_batches * files_per_batch, *source.order)
    batch_expr = f"lpad(spark_partition_id() div {files_per_batch}, 9, '0') AS batch"
    with default_settings(df.sparkSession, LOW_FOOTPRINT_SPARK_CONF):
        partitioned_df.selectExpr("*", batch_expr).write.partitionBy("batch").parquet(
            f"{staging_dir.path}/waiting"
        )
    return None


def _compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names and sizes of a table's files without opening them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest_expr = "sum(CAST(xxhash64(_metadata.file_name, length) AS decimal(28)))"
    return str(files_df.selectExpr(digest_expr).first()[0])
