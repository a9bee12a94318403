"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from notespan.session import default_settings
from notespan.sources.files import HadoopFolder

# For a step's final write: delete shuffle files immediately instead of at a later garbage
# collection, and cap the size of Arrow batches, which are held both off-heap and in Python.
LOW_FOOTPRINT_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, removed when the application ends.

    Raises:
        RuntimeError: On a cluster that names no such folder.
    """
    return _create_folder(spark, label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage of a reused result, survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read_back(df, _create_folder(df.sparkSession, "step"))


def materialize_split(
    df: DataFrame, flag_column: str
) -> tuple[DataFrame | None, DataFrame | None]:
    """Materialize and return the (true, false) partitions of a flag; an empty partition is None."""
    spark = df.sparkSession
    folder = HadoopFolder(spark, f"{create_scratch_folder(spark, 'step')}/rows")
    df.write.partitionBy(flag_column).parquet(folder.path)

    def read_partition(value: str) -> DataFrame | None:
        if not folder.exists(f"{flag_column}={value}"):
            return None
        partition_df = spark.read.schema(df.schema).parquet(
            f"{folder.path}/{flag_column}={value}"
        )
        return partition_df.withColumn(flag_column, expr(value))

    return read_partition("true"), read_partition("false")


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, HadoopFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame and keep it until it is released or the workspace exits."""
        folder = _create_folder(df.sparkSession, "step")
        table = _write_and_read_back(df, folder, partition_by)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed downstream."""
        for table in tables:
            self._folders.pop(table).discard()


def _create_folder(spark: SparkSession, label: str) -> HadoopFolder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    folder = HadoopFolder(
        spark, f"{base_dir.rstrip('/')}/notespan-{label}-{uuid.uuid4().hex}"
    )
    folder.create_for_session()
    return folder


def _write_and_read_back(
    df: DataFrame, folder: HadoopFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder.path}/rows"
    with default_settings(spark, LOW_FOOTPRINT_SPARK_CONF):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
