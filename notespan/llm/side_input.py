"""Side inputs: tables of any size that every task reads in full, such as a set of queries.

A join would shuffle the corpus, and broadcasts are limited in size, so the table is written once to
shared scratch space. It is broadcast if it fits the threshold; otherwise tasks stream its files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notespan.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20


class SideInput:
    """An iterable of a table's record batches for use in tasks. Every pass yields the same batches.

    Args:
        row_bytes: Expression for the in-memory size of a row, in bytes.
        batch_rows: Maximum number of rows per batch.
    """

    def __init__(self, df: DataFrame, row_bytes: Column, batch_rows: int) -> None:
        materialized_df = materialize(df)
        self._batch_rows = batch_rows
        self._broadcast = None
        self._files = []
        if (materialized_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
            table = materialized_df.toArrow().combine_chunks()
            self._broadcast = df.sparkSession.sparkContext.broadcast(table)
        else:
            self._files = sorted(materialized_df.inputFiles())

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self._broadcast:
            yield from filter(len, self._broadcast.value.to_batches(self._batch_rows))
        for uri in self._files:
            with open_file(uri) as stream:
                reader = pq.ParquetFile(stream, buffer_size=1 << 20)
                yield from reader.iter_batches(self._batch_rows, use_threads=False)


def open_file(uri: str) -> pa.NativeFile:
    """Open a Spark file URI on any file system that PyArrow supports."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)
