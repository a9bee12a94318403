"""Jobs that run the operators on a data directory's tables and report one row per item."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from notespan.llm import chat, lexical
from notespan.llm.captures import build_capture_index
from notespan.llm.corpus import read
from notespan.llm.decontamination import find_contamination
from notespan.llm.encoding import load_tokenizer
from notespan.llm.jaccard import find_near_duplicate_groups
from notespan.llm.language import train_language_model
from notespan.llm.lines import drop_repeated_lines
from notespan.llm.mixing import assign_cyclic_weights, plan_mix
from notespan.llm.neighbours import find_nearest_neighbours
from notespan.llm.substrings import remove_repeats
from notespan.llm.token_store import TokenStore
from notespan.llm.toxicity import ToxicityModel, train_toxicity
from notespan.llm.warc import write_archives
from notespan.llm.whitening import fit_whitening
from notespan.sources.scratch import materialize, create_scratch_folder

# Hold out a deterministic quarter of the documents from training for model evaluation.
HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

# False negatives cost more than false positives, so the threshold is below 0.5.
TOXICITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2.0

END_OF_DOCUMENT_ID = 2

# The pages table has no crawl timestamp.
UNKNOWN_CRAWL_TIME = "1970-01-01T00:00:00Z"


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored conversations as training texts, with loss spans and attachments."""
    messages = chat.to_text_messages(read(spark, data_dir, "conversations"))
    return chat.assemble_conversations(chat.render_turns(messages, load_tokenizer()))


def conversation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `chat_audit` on the stored conversations."""
    return chat_audit(read(spark, data_dir, "conversations"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and fingerprint the formatted text of each."""
    rendered = chat.render_turns(chat.to_text_messages(turns), load_tokenizer())
    # Digests need each conversation in one partition; repartition first to share a single shuffle.
    return chat.summarize_conversations(
        chat.assemble_conversations(rendered.repartition("conv_id"))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the holdout set."""
    labels = read(spark, data_dir, "labels").where(f"NOT {HOLDOUT_PREDICATE}")
    return train_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scored = toxicity_model(spark, data_dir).score(read(spark, data_dir, "documents"))
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def warc_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives and return the capture index built from them."""
    path = output_dir or f"{create_scratch_folder(spark, 'crawl')}/archives"
    write_archives(read(spark, data_dir, "pages"), path, UNKNOWN_CRAWL_TIME)
    captures = build_capture_index(spark, path)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; report each document's word counts and cleaned-text digest."""
    normalized = regexp_replace(
        coalesce("clean_text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix budgeted at 1.5 times the corpus size."""
    docs = read(spark, data_dir, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_PASSES
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "targets[0] AS target",
        "size * copies[0] AS taken",
    )


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token ids and return the stored metadata for each."""
    return stored_tokens(read(spark, data_dir, "documents"), output_dir)


def stored_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Create a token store and read back each row's location, length and checksum."""

    @arrow_udf("bigint")
    def crc32(token_ids: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids
        ]
        return pa.array(checksums, pa.int64())

    spark = docs.sparkSession
    store = TokenStore(spark, output_dir or create_scratch_folder(spark, "tokens"))
    store.write(docs, load_tokenizer(), END_OF_DOCUMENT_ID)
    return materialize(
        store.read().withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents outside the holdout set."""
    docs = read(spark, data_dir, "documents")
    predictions = train_language_model(docs.where(f"NOT {HOLDOUT_PREDICATE}")).identify(
        docs
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first eight whitened coordinates, with validation metrics.

    ``deviation`` grows quadratically with the row count, and is null if it overflows 64 bits.
    """
    embeddings = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings, components=8, scale=1024, offset=100_000)
    whitened = materialize(model.apply(embeddings).drop("embedding"))
    explained = array(*map(lit, model.explained.tolist())).cast("array<double>")
    return whitened.selectExpr(
        "*", "posexplode(whitened) AS (place, coordinate)"
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("coordinate").alias("whitened"),
        explained[col("place")].alias("explained"),
        lit(model.identity_error(whitened)).alias("identity_error"),
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return lexical.search(
        docs, benchmark, k=10, scoring=lexical.BM25(k1_tenths=8, b_percent=90)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping the last occurrence.

    Reports each document's line counts and cleaned-text digest.
    """
    cleaned = drop_repeated_lines(read(spark, data_dir, "documents"), keep="last")
    return cleaned.selectExpr(
        "doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(clean_text, ''), 256) AS kept_sha256",
    )
