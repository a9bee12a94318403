"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null text is treated as empty. Empty texts pass through
the first three stages and are dropped during mixing, since they contribute no words. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from notespan.llm import corpus, jobs
from notespan.llm.decontamination import remove_contamination
from notespan.llm.jaccard import drop_near_duplicates
from notespan.llm.mixing import assign_cyclic_weights, mix_sources
from notespan.sources.scratch import Workspace, materialize

# Config key for the token output directory. If unset, the files are deleted on application exit.
OUTPUT_SETTING = "spark.notespan.tokens.dir"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored independently on its full text, so duplicate rows get the same result.
    Empty input produces an empty DataFrame.
    """
    scored = jobs.toxicity_model(spark, sf_dir).score(_pack_row(docs))
    return scored.where(col("score") < jobs.TOXICITY_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Rows with a null ID are all kept. Among rows sharing an ID, only the one whose text sorts last
    can be kept. Long texts are compared on all shingles. Empty input produces an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each text and drop fully contaminated rows.

    Removal repeats until no passage remains, regardless of text length. Duplicate rows get the
    same result. Empty input produces an empty DataFrame.
    """
    decontaminated = remove_contamination(
        _pack_row(docs), corpus.read(spark, sf_dir, "benchmark")
    )
    cleaned_row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField("n_chars", length)
    row = when(col("n_hit") > 0, cleaned_row).otherwise(col("row"))
    return (
        decontaminated.where("n_hit = 0 OR n_hit < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source reaches its target share of words.

    Texts are never truncated, and duplicate rows are counted separately. Empty input produces an
    empty DataFrame.
    """
    weights = assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, jobs.MIX_BUDGET, jobs.MAX_PASSES)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token IDs and return its position, length and checksum in the output files.

    Each text becomes one sequence regardless of length, and duplicate rows are all written. Empty
    input produces an empty token store.
    """
    return jobs.stored_tokens(docs, spark.conf.get(OUTPUT_SETTING, None))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = corpus.read(spark, sf_dir, "documents")
    intermediates = []
    with Workspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*intermediates)
            intermediates = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_row(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that operator output columns cannot overwrite its fields."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
