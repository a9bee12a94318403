"""Shared streaming utilities: file source, exactly-once sink and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, struct
from pyspark.sql.streaming import StreamingQuery

from notespan.session import default_settings
from notespan.sources.store import IncrementalTable
from notespan.sources.tables import SCHEMAS

# Maximum input per micro-batch, which also limits the work lost when a query is interrupted.
MAX_BATCH_BYTES = 256 << 30

# Reports may arrive arbitrarily late, so a watermark cannot bound the state. RocksDB keeps it
# off-heap. Values already set on the session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    max_batch_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an input table's schema.

    Each micro-batch is limited by ``max_batch_files`` if given, otherwise by ``max_batch_bytes``.
    """
    file_limit = {"maxFilesPerTrigger": max_batch_files}
    limit_options = (
        file_limit if max_batch_files else {"maxBytesPerTrigger": max_batch_bytes}
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(recursiveFileLookup=True, **limit_options)
        .parquet(input_dir)
    )


def write_stream(
    df: DataFrame,
    table: IncrementalTable,
    process_batch: Callable[[DataFrame, int], object] | None = None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start writing a stream to a table, by default appending each batch's new and updated rows.

    The checkpoint is stored in the table's directory and the table records its last batch, so a
    restart neither loses nor duplicates rows.

    Args:
        every: A trigger interval such as ``1 minute``. If omitted, the query processes the
            available data and stops, which suits a scheduled job.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch or table.append)
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the settings can be restored afterwards.
    with default_settings(df.sparkSession, _STATE_STORE_CONF):
        return writer.start()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, only in the micro-batch where the key first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task. Partial aggregation
    combines duplicates before the shuffle. A key is new while its first and last batch times match.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            expr("min(_batch_time) = max(_batch_time) AS is_new"),
            F.min(struct(*value_columns)).alias("row"),
        )
        .where("is_new")
        .select(*keys, "row.*")
    )
