"""Corpus table loading, and helpers and conventions shared by all operators.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators pass other
columns through, overwriting only those that share a name with an output column.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, regexp_count

from notespan.llm.words import iter_text_chunks
from notespan.sources.tables import repartition_if_needed, table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, repartitioning if needed to use all cores."""
    return repartition_if_needed(spark.read.parquet(table_path(data_dir, name)))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def text_function(work: Callable[..., pa.Array], result_type: str, portion_bytes: int):
    """Create an Arrow UDF that calls ``work`` on size-bounded chunks, never splitting a text.

    The UDF's first argument is the text column; any others are sliced at the same row boundaries.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0], portion_bytes)
        return pa.concat_arrays(
            [work(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for a filter on its result.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` so that operators comparing documents can use it as a key.

    Keeps the row with the lexicographically greatest text for each id, and all rows with a null id.
    The text column is only read and shuffled here if there are duplicate ids.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if not docs_with_id.groupBy("doc_id").count().where("count > 1").count():
        return docs
    max_by_text = expr("max_by(doc, struct(doc.text, xxhash64(string(doc)))) AS doc")
    deduplicated = (
        docs_with_id.select(F.struct("*").alias("doc"))
        .groupBy("doc.doc_id")
        .agg(max_by_text)
    )
    return deduplicated.select("doc.*").union(docs.where("doc_id IS NULL"))
