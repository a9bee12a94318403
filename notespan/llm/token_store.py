"""Store token ids in a Parquet list column, laid out for column pruning and predicate pushdown.

A store has two directories. ``tokens`` holds one file per shard, sorted by ``doc_id`` within and
across files. ``shards`` records each shard's start offset in the global token stream. Row groups
and pages have configured sizes, and Parquet's page index records each page's id and offset range.
Metadata queries therefore skip the token id column, and document or token range queries read only
a few pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, spark_partition_id, struct

from notespan.llm import arrays
from notespan.llm.encoding import Encoder
from notespan.llm.words import iter_text_chunks
from notespan.operators.joins import lookup
from notespan.session import default_settings
from notespan.sources.scratch import LOW_FOOTPRINT_SPARK_CONF

_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, next_offset bigint, token_ids array<int>"

_CHUNK_BYTES = 512 << 10

# Keep Arrow batches small to leave task memory for the encoder's word cache.
_SPARK_SETTINGS = LOW_FOOTPRINT_SPARK_CONF | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m"
}


@dataclass(frozen=True)
class StorageLayout:
    """Sizing and encoding options for the Parquet files.

    Attributes:
        encoding: ``dictionary`` suits natural-language token ids; ``delta`` suits closely spaced ids.
        shard_bytes: Upper bound on the average bytes of input text per file.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = 256 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored under ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each row's full text, append ``eos_id``, and create the store.

        Null text is treated as empty and produces only the EOS token. Rows with duplicate
        ``doc_id`` values are all written, in a deterministic order; null ids sort first. Other
        columns are dropped, and empty input produces an empty store.

        Args:
            tokenizer: Contents of a tokenizer file, as returned by `load_tokenizer`.
        """
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS tie"
        )
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        cores = self.spark.sparkContext.defaultParallelism
        shard_count = cores * math.ceil(text_bytes / layout.shard_bytes / cores)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_shard(batches, tokenizer, eos_id)

        sorted_df = texts.repartitionByRange(shard_count, "doc_id", "tie")
        sorted_df = sorted_df.sortWithinPartitions("doc_id", "tie").drop("tie")
        encoded_df = sorted_df.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
            "shard", spark_partition_id()
        )
        with default_settings(self.spark, _SPARK_SETTINGS):
            encoded_df.write.options(**layout.writer_options()).parquet(
                f"{self.path}/tokens"
            )

        shards = self._tokens().groupBy("shard")
        shards = shards.agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        shards.withColumn("shard_start", shard_start).write.parquet(
            f"{self.path}/shards"
        )

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

        Column projections and filters on ``doc_id`` are pushed down to the Parquet scan.
        """
        return self._placed(self._tokens())

    def read_range(self, begin: int, end: int) -> DataFrame:
        """Read the tokens at global offsets ``[begin, end)``, with one row per document.

        ``start`` and ``token_ids`` are clipped to the range.
        """
        overlapping_shards = self._shards().where(
            f"shard_start < {end} AND shard_start + tokens > {begin}"
        )
        shard_position = struct("shard", "shard_start")
        first, last = overlapping_shards.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        predicate = "false"
        if first and begin < end:
            predicate = f"""shard BETWEEN {first.shard} AND {last.shard}
                AND (shard > {first.shard} OR next_offset > {begin - first.shard_start})
                AND (shard < {last.shard} OR offset < {end - last.shard_start})"""
        in_range_df = self._placed(self._tokens().where(predicate)).selectExpr(
            "*",
            f"greatest({begin} - start, 0) AS skip",
            f"least({end} - start, n_tokens) AS stop",
        )
        return in_range_df.selectExpr(
            "doc_id",
            "start + skip AS start",
            "slice(token_ids, int(skip + 1), int(stop - skip)) AS token_ids",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
            f"{self.path}/tokens"
        )

    def _shards(self) -> DataFrame:
        schema = "shard int, documents bigint, tokens bigint, shard_start bigint"
        return self.spark.read.schema(schema).parquet(f"{self.path}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shards = self._shards()
        doc_counts = shards.select("shard", "documents")
        joined_df = lookup(
            tokens, shards, "shard", spread_by="offset", key_counts=doc_counts
        )
        return joined_df.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
        )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: str, eos_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, next_offset = Encoder(tokenizer), 0
    for doc_ids, texts in (batch.columns for batch in batches):
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            encoded = encoder.encode(texts[chunk])
            bounds = encoded.offsets.to_numpy()
            token_counts = np.diff(bounds).astype(np.int64) + 1
            offsets = next_offset + arrays.sizes_to_offsets(token_counts)
            next_offset = offsets[-1]
            tokens_with_eos = np.insert(encoded.values.to_numpy(), bounds[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "offset": offsets[:-1],
                    "n_tokens": token_counts,
                    "next_offset": offsets[1:],
                    "token_ids": arrays.to_list_array(tokens_with_eos, token_counts),
                }
            )
