"""Diagnostics showing which data the extraction rules filter out, retain or modify."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, expr

from notespan.columns import NOTE_TYPES, ROW_IDS, TEXTS
from notespan.functions import rules
from notespan.functions.regex import all_matches, first_match, holds, whole_words
from notespan.functions.sql import all_of, array, literal, struct
from notespan.functions.text import phrases, without_punctuation
from notespan.operators.extraction import (
    group_columns,
    has_findings,
    is_lung_report,
    extract_lung_findings,
)
from notespan.operators.ranking import with_share
from notespan.operators.spans import (
    NOTE_TEXT,
    dependent_spans,
    has_spans,
    raw_matches_column,
    notes,
    explode_spans,
    spans,
    with_columns_evaluated_once,
    with_raw_matches,
    with_spans,
)
from notespan.vocabulary import (
    CATEGORIES,
    DESCRIPTOR_GROUP,
    GROUPS,
    MENTION,
    MENTION_GROUP,
    NEGATORS,
    PROGRESSION_GROUP,
    SIZE,
    TERM,
    Category,
    Group,
    get_categories,
)

# Words that terminate the scope of a negation.
_NEGATION_TERMINATORS = ("but", "however")


def detect_term_negations(reports: DataFrame) -> DataFrame:
    """Return every nodule term, measured or not, with its preceding token and a negation flag."""
    raw_matches = with_raw_matches(notes(reports), [MENTION], NOTE_TEXT)
    return raw_matches.selectExpr(
        *ROW_IDS, "note_type", f"inline({raw_matches_column('note')}.mention)"
    ).selectExpr(
        *ROW_IDS,
        "note_type",
        "phrase_no",
        "match_text",
        "begin_pos",
        "end_pos",
        f"{without_punctuation('token_before')} AS prev_token",
        f"{rules.has_negation('token_before')} AS negated",
    )


def count_gate_outcomes(reports: DataFrame) -> DataFrame:
    """Count phrases by outcome of the filter that requires both a size and a nodule term.

    ``guarded`` phrases fail only because an imaging plane follows the size. Phrases are counted
    within each row, so only totals are shuffled.
    """
    categories = [SIZE, TERM, Category("any_size", SIZE.pattern)]
    raw_matches = with_raw_matches(notes(reports), categories, NOTE_TEXT)
    size, term, any_size = (
        f"{raw_matches_column('note')}.{c.name}.phrase_no" for c in categories
    )
    totals = raw_matches.groupBy("note_type").agg(
        expr(f"sum(size({phrases('text')})) AS total"),
        expr(f"sum(size(array_distinct({size}))) AS with_size"),
        expr(f"sum(size(array_distinct({term}))) AS with_term"),
        expr(f"sum(size(array_intersect({size}, {term}))) AS passed"),
        expr(f"sum(size(array_intersect({any_size}, {term}))) AS passed_unguarded"),
    )
    unpivot_expr = """stack(5,
        'both', passed,
        'guarded', passed_unguarded - passed,
        'term_only', with_term - passed_unguarded,
        'size_only', with_size - passed,
        'neither', total - with_term - with_size + passed) AS (outcome, phrase_count)"""
    return (
        totals.selectExpr("note_type", "total", unpivot_expr)
        .where("phrase_count > 0")
        .selectExpr(
            "note_type", "outcome", "phrase_count", "phrase_count / total AS share"
        )
    )


def count_negations(reports: DataFrame) -> DataFrame:
    """Count matches before negation filtering by category, note type and cue (or ``none``)."""
    group_by_category = {
        c: group for group in GROUPS for c in group.categories if not c.whole_note
    }
    matches = explode_spans(
        with_raw_matches(reports, list(group_by_category), gated=GROUPS),
        list(group_by_category),
        keep=(),
        lists=lambda note, category: rules.gated_spans(
            raw_matches_column(note), category, group_by_category[category]
        ),
    )
    cue = expr(f"coalesce({rules.negation_cue('token_before')}, 'none') AS cue")
    return matches.groupBy("category", "note_type", cue).agg(
        count("*").alias("match_count")
    )


def find_distant_negations(reports: DataFrame, max_distance: int = 5) -> DataFrame:
    """Find descriptor and progression matches retained despite a nearby preceding negation cue.

    In "No new or enlarging nodules" the single-token check keeps ``enlarging``, at distance 3 from
    ``no``. An intervening ``but`` or ``however`` terminates the negation scope.
    """
    groups = [DESCRIPTOR_GROUP, PROGRESSION_GROUP]
    preceding_text = "substr(element_at(phrases, hit.phrase_no), 1, hit.phrase_pos)"
    reversed_context = first_match(
        f"reverse({preceding_text})", rf"^(?:\s*+\S++){{0,{max_distance}}}"
    )

    def build_context_expr(group: Group) -> str:
        match = struct(
            category=literal(group.lead.name),
            match_text="hit.match_text",
            begin_pos="hit.begin_pos",
            lead_in=f"reverse({reversed_context})",
        )
        retained_spans = rules.counted_spans(
            raw_matches_column("note"), group.lead, group
        )
        return f"transform({retained_spans}, hit -> {match})"

    tokens = all_matches("lead_in", r"\S+")
    tokens_nearest_first = (
        f"transform(reverse({tokens}), t -> {without_punctuation('t')})"
    )
    matches = (
        with_raw_matches(notes(reports), get_categories(groups), NOTE_TEXT)
        .withColumn("phrases", expr(phrases("text")))
        .selectExpr(
            *ROW_IDS,
            "note_type",
            f"inline(concat({', '.join(map(build_context_expr, groups))}))",
        )
        .where(rules.has_negation("lead_in"))
        .withColumn("tokens", expr(tokens_nearest_first))
    )
    cue_or_terminator_mask = f"transform(tokens, t -> {holds('t', whole_words(*NEGATORS, *_NEGATION_TERMINATORS))})"
    token = "get(tokens, distance - 1)"
    return (
        with_columns_evaluated_once(
            matches,
            {"distance": f"int(array_position({cue_or_terminator_mask}, true))"},
        )
        .where(
            f"distance > 0 AND NOT {holds(token, whole_words(*_NEGATION_TERMINATORS))}"
        )
        .withColumn("cue", expr(rules.negation_cue(token)))
        .select(
            *ROW_IDS,
            "note_type",
            "category",
            "match_text",
            "begin_pos",
            "cue",
            "distance",
        )
    )


def compare_extraction_modes(reports: DataFrame) -> DataFrame:
    """Compare match counts, text and offsets between the two extraction modes, per category."""
    coded_spans = with_spans(reports.where(is_lung_report()), GROUPS, first_copy=True)
    coded_cols = (
        f"{spans(n, c)} AS coded_{n}_{c.name}" for n in NOTE_TYPES for c in CATEGORIES
    )
    combined_spans = with_spans(
        coded_spans.selectExpr(*TEXTS.values(), *coded_cols), GROUPS
    )

    def build_comparison(category: Category, group: Group) -> str:
        pairs = [
            (f"coded_{note}_{category.name}", dependent_spans(note, category, group))
            for note in NOTE_TYPES
        ]
        return struct(
            category=literal(category.name),
            coded=" + ".join(f"size({old})" for old, _ in pairs),
            documented=" + ".join(f"size({new})" for _, new in pairs),
            same_matches=all_of(
                f"{old}.match_text = {new}.match_text" for old, new in pairs
            ),
            same_offsets=all_of(
                f"{old}.begin_pos = {new}.begin_pos" for old, new in pairs
            ),
        )

    comparisons = array(
        build_comparison(c, group) for group in GROUPS for c in group.categories
    )
    # A row of zeros for each category keeps it in the result even if there are no reports.
    default_rows = array(
        f"struct({literal(c.name)}, 0, 0, true, true)" for c in CATEGORIES
    )
    return (
        combined_spans.selectExpr(f"inline({comparisons})")
        .union(reports.sparkSession.sql(f"SELECT inline({default_rows})"))
        .groupBy("category")
        .agg(
            expr("sum(coded) AS coded_matches"),
            expr("sum(documented) AS documented_matches"),
            expr("count_if(NOT same_matches) AS rows_with_other_matches"),
            expr(
                "count_if(same_matches AND NOT same_offsets) AS rows_with_other_offsets"
            ),
        )
    )


def count_flag_combinations(reports: DataFrame) -> DataFrame:
    """Count lung reports by flag combination, with ``0`` indicating no match.

    The share is computed over the aggregated rows, whose count is bounded by the flags' cardinality.
    """
    flag_cols = [
        name
        for group in GROUPS
        for name in group_columns(group)
        if name.endswith("_flag")
    ]
    return (
        extract_lung_findings(reports)
        .groupBy(concat_ws("_", *flag_cols).alias("signature"))
        .agg(count("*").alias("row_count"))
        .transform(with_share, "row_count")
    )


def summarize_unmatched_reports(reports: DataFrame) -> DataFrame:
    """Return the lung reports dropped by the extraction, with their nodule mention counts."""
    # Pre-filter on descriptors: most lung reports have one and need no further matching.
    with_descriptors = with_spans(reports.where(is_lung_report()), [DESCRIPTOR_GROUP])
    candidates = with_descriptors.where(
        f"NOT {has_spans(DESCRIPTOR_GROUP.lead)}"
    ).select(*reports.columns)
    mention_count_expr = " + ".join(
        f"size({note}_{MENTION.name}_matches)" for note in NOTE_TYPES
    )
    return (
        extract_lung_findings(candidates, groups=(*GROUPS, MENTION_GROUP))
        .where(f"NOT {has_findings()}")
        .selectExpr(*ROW_IDS, "facility_id", f"{mention_count_expr} AS term_mentions")
    )
