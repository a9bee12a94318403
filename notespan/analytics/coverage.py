"""Pattern coverage metrics: which report wording the extraction patterns match and miss."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, trunc

from notespan.analytics.facts import SEVERITY, map_note_types
from notespan.analytics.outcomes import SCREENING
from notespan.columns import NOTE_TYPES, TEXTS
from notespan.functions import rads
from notespan.functions.rules import is_noise
from notespan.functions.sql import any_of, array, case_when, let, literal, struct
from notespan.functions.text import phrases, without_punctuation, normalize_wording
from notespan.operators.current import Fact, current_facts
from notespan.operators.ranking import with_rank
from notespan.operators.spans import (
    NOTE_TEXT,
    dependent_spans,
    raw_matches_column,
    notes,
    spans,
    with_columns_evaluated_once,
    with_raw_matches,
)
from notespan.sources.scratch import materialize
from notespan.vocabulary import (
    DESCRIPTOR,
    GROUPS,
    LOCATION,
    MENTION,
    MENTION_GROUP,
    PROGRESSION,
    RADS,
    SIZE,
    TERM,
    Category,
)

# Matches any Lung-RADS mention, with or without a parsable score.
_RADS_NAME = Category("rads_name", r"lung\W?rads?(?![a-z])", whole_note=True)
_EXAMPLE_CHARS = 30

# Partial sketches are first merged into this many groups, so no single task merges them all.
_SKETCH_GROUPS = 256


def rank_matched_terms(reports: DataFrame) -> DataFrame:
    """Rank each pattern's normalized matches in current lung reports by frequency."""
    category_structs = []
    for group in GROUPS:
        for category in group.categories:
            texts = (
                f"{dependent_spans(n, category, group)}.match_text" for n in NOTE_TYPES
            )
            matched_texts = f"concat({', '.join(texts)})"
            category_structs.append(
                struct(category=literal(category.name), texts=matched_texts)
            )
    counts = (
        current_facts(reports, Fact("matches", array(category_structs), GROUPS))
        .selectExpr("report_sid", "inline(matches)")
        .selectExpr("report_sid", "category", "explode(texts) AS match_text")
        .groupBy("category", expr(f"{normalize_wording('match_text')} AS wording"))
        .agg(
            expr("count(*) AS match_count"),
            expr("count(DISTINCT report_sid) AS report_count"),
        )
    )
    return with_rank(materialize(counts), ["category"], "match_count", "wording_rank")


def find_uncovered_words(reports: DataFrame) -> DataFrame:
    """Find unmatched words that precede nodule terms, as candidates for extending the patterns."""
    tokens = map_note_types(lambda note: f"{spans(note, MENTION)}.token_before")
    facility_counts = (
        current_facts(reports, Fact("tokens", f"concat({tokens})", (MENTION_GROUP,)))
        .selectExpr("report_sid", "facility_id", "explode(tokens) AS token")
        .withColumn("word", expr(f"lower({without_punctuation('token')})"))
        .where(r"regexp_like(word, r'^[a-z][a-z-]{2,}\z')")
        .groupBy("word", "facility_id")
        .agg(
            expr("count(*) AS mentions"), expr("count(DISTINCT report_sid) AS reports")
        )
    )
    word_counts = facility_counts.groupBy("word").agg(
        expr("sum(mentions) AS mention_count"),
        expr("sum(reports) AS report_count"),
        expr("count(facility_id) AS facility_count"),
    )
    categories = (SIZE, TERM, DESCRIPTOR, PROGRESSION, LOCATION)
    is_covered = any_of(
        f"size({raw_matches_column('word')}.{category.name}) > 0"
        for category in categories
    )
    word_coverage = with_columns_evaluated_once(
        with_raw_matches(word_counts, categories, {"word": "word"}),
        {"covered": is_covered},
    )
    return word_coverage.where("NOT covered").select(*word_counts.columns)


def summarize_rads_mentions(reports: DataFrame) -> DataFrame:
    """Count Lung-RADS mentions by facility and extraction outcome, with the first example of each.

    Outcomes are ``read`` (category parsed), ``unclassified``, ``noise`` (dropped) and ``missed``.
    """
    outcome = case_when(
        [
            ("statement IS NULL", "'missed'"),
            (is_noise("statement", RADS), "'noise'"),
            (f"{rads.severity('statement')} = {rads.OTHER.severity}", "'unclassified'"),
        ],
        "'read'",
    )

    def build_mentions_expr(note: str) -> str:
        matches_at_offset = f"filter({raw_matches_column(note)}.{RADS.name}, raw -> raw.begin_pos = name.begin_pos)"
        mention = struct(
            outcome=let(
                "statement", f"get({matches_at_offset}.match_text, 0)", outcome
            ),
            note_type=literal(note),
            begin_pos="name.begin_pos",
            example=f"substr({TEXTS[note]}, name.begin_pos + 1, {_EXAMPLE_CHARS})",
        )
        return f"transform({raw_matches_column(note)}.{_RADS_NAME.name}, name -> {mention})"

    rads_mentions = Fact(
        "mentions",
        f"concat({map_note_types(build_mentions_expr)})",
        raw=(RADS, _RADS_NAME),
    )
    return (
        current_facts(reports, rads_mentions)
        .selectExpr("report_sid", "facility_id", "inline(mentions)")
        .groupBy("facility_id", "outcome")
        .agg(
            expr("count(*) AS mention_count"),
            expr("count(DISTINCT report_sid) AS report_count"),
            expr("min_by(example, (report_sid, note_type, begin_pos)) AS example"),
        )
    )


def detect_rads_capture_drift(
    reports: DataFrame,
    exams: DataFrame,
    baseline_months: int = 6,
    min_baseline_reports: int = 5,
) -> DataFrame:
    """Detect drops in the Lung-RADS capture rate of screening reports by facility and month.

    A month is flagged if its capture rate is below half the trailing baseline, which typically
    indicates a report template change.
    """
    screenings = (
        exams.where(col("procedure_code") == SCREENING).select("exam_sid").distinct()
    )
    # Pre-aggregate by exam to reduce join skew from hot exam keys.
    exam_counts = (
        current_facts(reports, SEVERITY)
        .where("facility_id IS NOT NULL AND exam_date IS NOT NULL")
        .groupBy(
            "exam_sid", "facility_id", trunc("exam_date", "month").alias("exam_month")
        )
        .agg(expr("count(*) AS reports"), expr("count_if(severity >= 1) AS scored"))
    )
    baseline_window = (
        Window.partitionBy("facility_id")
        .orderBy(expr("12 * year(exam_month) + month(exam_month)"))
        .rangeBetween(-baseline_months, -1)
    )
    has_drifted = f"""base_reports >= {min_baseline_reports} AND 2 * CAST(captured AS decimal(19))
        * base_reports < CAST(base_captured AS decimal(19)) * report_count"""
    return (
        exam_counts.join(screenings, "exam_sid")
        .groupBy("facility_id", "exam_month")
        .agg(expr("sum(reports) AS report_count"), expr("sum(scored) AS captured"))
        .withColumns(
            {
                "base_reports": coalesce(
                    F.sum("report_count").over(baseline_window), lit(0)
                ),
                "base_captured": coalesce(
                    F.sum("captured").over(baseline_window), lit(0)
                ),
            }
        )
        .withColumn("drifted", expr(has_drifted))
    )


def find_boilerplate_phrases(reports: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find boilerplate sentences that make up at least ``min_share`` of those mentioning a nodule.

    Most sentences are unique, so exact counts would shuffle much of the text. Fixed-size
    frequent-items sketches are merged instead. The error is at most a quarter of ``min_share``,
    so no sentence below half that share is returned.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    term_matches = with_raw_matches(notes(reports, keep=()), [TERM], NOTE_TEXT)
    phrase_numbers = f"array_distinct({raw_matches_column('note')}.term.phrase_no)"
    nodule_phrases = let(
        "phrases",
        phrases("text"),
        f"transform({phrase_numbers}, n -> element_at(phrases, n))",
    )
    return (
        term_matches.selectExpr(
            f"explode(IF(size({phrase_numbers}) > 0, {nodule_phrases}, NULL)) AS phrase"
        )
        .selectExpr(
            f"btrim({normalize_wording('phrase')}, ' .') AS wording",
            f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group",
        )
        .groupBy("sketch_group")
        .agg(
            expr(f"approx_top_k_accumulate(wording, {max_items_tracked}) AS sketch"),
            expr("count(*) n"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(n) total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(f"count >= {0.75 * min_share} * total")
        .selectExpr("item AS wording", "count AS count_estimate")
    )
