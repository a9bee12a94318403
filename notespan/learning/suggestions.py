"""Suggest new terms for the extraction patterns based on distributional similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from notespan.functions.regex import holds
from notespan.functions.sql import any_of, array, literal, struct
from notespan.functions.text import phrases
from notespan.operators.joins import lookup
from notespan.operators.ranking import top_n_per_group
from notespan.operators.spans import raw_matches_column, notes, with_raw_matches
from notespan.sources.scratch import materialize
from notespan.vocabulary import CATEGORIES

_MAX_WORDS = 3

# Shrinkage: a score supported by this many contexts is halved; with many more it barely changes.
_HALF_CONFIDENCE_CONTEXTS = 8

# N-grams scoring below this fraction of a category's top score are considered unrelated to it.
_SHARE_OF_BEST = 1 / 3


def suggest_vocabulary(
    reports: DataFrame,
    per_category: int = 25,
    min_contexts: int = 2,
    min_score: float = 0.1,
) -> DataFrame:
    """Return, per category, the unmatched n-grams whose contexts best resemble its matches'.

    A context (the ``frame`` column) is the word before and the word after an n-gram. ``score`` is
    the fraction of a context's other occurrences that match the category, averaged over the
    n-gram's occurrences: "a ... nodule" mostly surrounds descriptors, so other n-grams found there
    are likely descriptors too. Sentences are deduplicated so that templates do not dominate.

    Args:
        min_contexts: Minimum number of contexts a suggestion must share with the category.
            Sentence boundaries carry little signal, so only two-sided contexts count.
        min_score: N-grams scoring below this are dropped as chance co-occurrences. Those that
            already match a pattern or only extend a shorter suggestion are also excluded.
    """
    ngram_counts = materialize(_count_ngram_contexts(_get_distinct_sentences(reports)))
    match_flags = materialize(
        _with_match_flags(ngram_counts.select("wording").distinct())
    )
    ngram_counts = lookup(
        ngram_counts, match_flags, "wording", "inner", spread_by="frame"
    )
    category_names = [category.name for category in CATEGORIES]
    match_counts_expr = array(
        f"sum(IF(is_match[{i}], count, 0))" for i in range(len(category_names))
    )
    context_counts = materialize(
        ngram_counts.groupBy("frame")
        .agg(
            expr("sum(count) AS frame_uses"), expr(f"{match_counts_expr} AS match_uses")
        )
        .where("array_max(match_uses) > 0")
    )
    scores_expr = array(
        struct(
            category=literal(name),
            score=f"sum(count * match_uses[{i}] / (frame_uses - count + 1)) / (sum(count) + 1)",
            shared_frames=f"count_if(two_sided AND match_uses[{i}] > 0)",
        )
        for i, name in enumerate(category_names)
    )
    candidates = (
        lookup(
            ngram_counts.where("NOT holds_match"),
            context_counts,
            "frame",
            spread_by="wording",
        )
        .groupBy("wording")
        .agg(expr("sum(count) AS sentence_count"), expr(f"{scores_expr} AS evidence"))
        .selectExpr("wording", "sentence_count", "inline(evidence)")
        .where(f"shared_frames >= {min_contexts}")
        .withColumn(
            "score", expr(f"score / (1 + {_HALF_CONFIDENCE_CONTEXTS} / shared_frames)")
        )
        .where(col("score") >= min_score)
    )
    order_by = [desc(F.round("score", 9)), "wording"]
    ranked = top_n_per_group(
        _drop_redundant_ngrams(candidates), ["category"], order_by, per_category, "rank"
    )
    threshold = _SHARE_OF_BEST * F.max("score").over(Window.partitionBy("category"))
    suggestions = ranked.withColumn("bar", threshold).where("score >= bar")
    return suggestions.select(
        "category", "rank", "wording", "score", "shared_frames", "sentence_count"
    )


def _drop_redundant_ngrams(candidates: DataFrame) -> DataFrame:
    """Drop n-grams that contain a shorter candidate for the same category."""
    candidates = materialize(candidates)
    slices = (
        (start, n)
        for n in range(1, _MAX_WORDS)
        for start in range(1, _MAX_WORDS - n + 2)
    )
    parts_expr = array(
        f"array_join(slice(split(wording, ' '), {start}, {n}), ' ')"
        for start, n in slices
    )
    keys = candidates.select("category", "wording")
    sub_ngrams = keys.selectExpr("*", f"explode({parts_expr}) AS part").where(
        "part != wording"
    )
    redundant = sub_ngrams.join(
        keys.toDF("category", "part"), ["category", "part"], "left_semi"
    )
    return candidates.join(redundant, ["category", "wording"], "left_anti")


def _get_distinct_sentences(reports: DataFrame) -> DataFrame:
    normalized = r"regexp_replace(lower(text), r'[0-9]+(\.[0-9]+)?', '0')"
    sentences = notes(reports, keep=()).selectExpr(
        f"explode({phrases(normalized)}) AS sentence"
    )
    return sentences.distinct()


def _count_ngram_contexts(sentences: DataFrame) -> DataFrame:
    """Count occurrences of each n-gram per context. Only contexts may contain punctuation."""
    words = r"regexp_extract_all(sentence, r'\\[rn]|[\p{L}0]+(?:[-/][\p{L}0]+){0,3}|[,:;()]', 0)"
    occurrence = struct(
        wording="array_join(slice(words, first, n), ' ')",
        frame="xxhash64(get(words, first - 2), ' ', get(words, first + n - 1))",
        two_sided="first > 1 AND first + n <= size(words)",
    )
    max_length = f"least({_MAX_WORDS}, size(words) - first + 1)"
    return (
        sentences.selectExpr(f"{words} AS words")
        .selectExpr("words", "posexplode_outer(words) AS (position, word)")
        .selectExpr("words", "position + 1 AS first")
        .selectExpr("*", f"explode(sequence(1, {max_length})) AS n")
        .selectExpr(f"{occurrence} AS use")
        .where(f"NOT {holds('use.wording', r'[,:;()\\]')}")
        .groupBy("use.wording", "use.frame", "use.two_sided")
        .count()
    )


def _with_match_flags(ngrams: DataFrame) -> DataFrame:
    """Flag whether each n-gram contains any match and, per category, whether it is a full match."""
    match_cols = [
        f"{raw_matches_column('wording')}.{category.name}" for category in CATEGORIES
    ]
    return with_raw_matches(ngrams, CATEGORIES, {"wording": "wording"}).selectExpr(
        "wording",
        f"{any_of(f'size({spans}) > 0' for spans in match_cols)} AS holds_match",
        f"{array(f'array_contains({spans}.match_text, wording)' for spans in match_cols)} AS is_match",
    )
