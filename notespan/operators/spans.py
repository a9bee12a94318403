"""Add span array columns to reports and explode them into one row per span.

All transformations are row-wise: they need no shuffle and work on both batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.columns import NOTE_TYPES, ROW_IDS, TEXTS
from notespan.functions.locate import make_locator_udf
from notespan.functions.rules import counted_spans
from notespan.functions.sql import any_of, array, identifier, literal, struct
from notespan.functions.text import phrases
from notespan.vocabulary import PHRASE_END, Category, Group, get_categories

# The ``texts`` argument of `with_raw_matches` for the single text column that `notes` returns.
NOTE_TEXT = {"note": "text"}


def raw_matches_column(note_type: str) -> str:
    """Return the name of the column that `with_raw_matches` adds for a note type."""
    return f"_{note_type}_located"


def spans(note_type: str, category: Category) -> str:
    """Return the SQL identifier of the `with_spans` column for a note type and category."""
    return identifier(_spans_column(note_type, category))


def span_count(category: Category) -> str:
    """Build SQL that counts a category's spans across both texts. Requires `with_spans`."""
    return f"({' + '.join(f'size({spans(note_type, category)})' for note_type in NOTE_TYPES)})"


def has_spans(*categories: Category) -> str:
    """Build SQL that checks either text for a span of any given category. Requires `with_spans`."""
    return any_of(f"{span_count(category)} > 0" for category in categories)


def with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. A
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.selectExpr("*", f"inline(array({struct(**column_exprs)}))")


def with_raw_matches(
    reports: DataFrame,
    categories: Sequence[Category],
    texts: Mapping[str, str] = TEXTS,
    *,
    gated: Sequence[Group] = (),
    first_copy: bool = False,
) -> DataFrame:
    """Add the raw matches of all categories in one pass over each text; see `make_locator_udf`."""
    names = [category.name.lower() for category in categories]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Category names must be unique: {', '.join(duplicates)}")
    locator_udf = make_locator_udf(categories, gated, first_copy=first_copy)
    return reports.withColumns(
        {
            raw_matches_column(note_type): locator_udf(
                expr(f"make_valid_utf8({identifier(column)})")
            )
            for note_type, column in texts.items()
        }
    )


def with_spans(
    reports: DataFrame,
    groups: Sequence[Group],
    texts: Mapping[str, str] = TEXTS,
    *,
    first_copy: bool = False,
) -> DataFrame:
    """Add the valid spans per note type and category. `Group.requires` is not applied here."""
    matches_df = with_raw_matches(
        reports, get_categories(groups), texts, gated=groups, first_copy=first_copy
    )
    return with_valid_spans(matches_df, groups)


def with_valid_spans(matches_df: DataFrame, groups: Sequence[Group]) -> DataFrame:
    """Add spans that pass their gate and are not negated or noise. Requires `with_raw_matches`."""
    span_exprs = {
        _spans_column(note_type, category): counted_spans(
            raw_matches_column(note_type), category, group
        )
        for note_type in NOTE_TYPES
        for group in groups
        for category in group.categories
    }
    return with_columns_evaluated_once(matches_df, span_exprs)


def with_dependent_spans(
    reports: DataFrame, groups: Sequence[Group], texts: Mapping[str, str] = TEXTS
) -> DataFrame:
    """Apply `with_spans`, then empty a group's arrays if a group it requires has no match."""
    dependent_columns = {
        _spans_column(note_type, category): expr(
            dependent_spans(note_type, category, group)
        )
        for group in groups
        if group.requires
        for category in group.categories
        for note_type in NOTE_TYPES
    }
    return with_spans(reports, resolve_group_dependencies(groups), texts).withColumns(
        dependent_columns
    )


def resolve_group_dependencies(groups: Iterable[Group]) -> list[Group]:
    """Return the groups and their transitive dependencies, deduplicated."""
    return list(
        dict.fromkeys(g for group in groups for g in (group, *_get_dependencies(group)))
    )


def dependent_spans(note_type: str, category: Category, group: Group) -> str:
    """Build SQL for a span array with `Group.requires` applied. Requires `with_spans`."""
    spans_expr = spans(note_type, category)
    for dependency in _get_dependencies(group):
        spans_expr = f"IF({has_spans(dependency.lead)}, {spans_expr}, array())"
    return spans_expr


def explode_spans(
    df: DataFrame,
    categories: Sequence[Category],
    keep: Sequence[str] = ROW_IDS,
    lists: Callable[[str, Category], str] = spans,
) -> DataFrame:
    """Explode span arrays into rows of ``keep``, note_type, category, match_no and span fields."""
    labelled_spans = array(
        struct(
            note_type=literal(note_type),
            category=literal(c.name),
            spans=lists(note_type, c),
        )
        for note_type in NOTE_TYPES
        for c in categories
    )
    base_columns = [*keep, "note_type", "category"]
    return (
        df.selectExpr(*keep, f"inline({labelled_spans})")
        .selectExpr(*base_columns, "posexplode(spans) AS (position, span)")
        .selectExpr(*base_columns, "position + 1 AS match_no", "span.*")
    )


def extract_group_spans(reports: DataFrame, group: Group) -> DataFrame:
    """Return one row per match of a group, without filtering to lung reports."""
    spans_df = explode_spans(with_spans(reports, [group]), group.categories)
    return spans_df.select(
        *ROW_IDS, "note_type", "category", "match_text", "begin_pos", "end_pos"
    )


def notes(reports: DataFrame, keep: Sequence[str] = ROW_IDS) -> DataFrame:
    """Unpivot reports into one row per non-empty text, with ``keep``, note_type and text."""
    notes_array = array(
        struct(note_type=literal(note_type), text=column)
        for note_type, column in TEXTS.items()
    )
    return reports.selectExpr(*keep, f"inline({notes_array})").where("text != ''")


def split_phrases(reports: DataFrame) -> DataFrame:
    """Split both texts into one row per phrase with its number and offsets, keeping empty ones."""
    delimiters = Category("stops", PHRASE_END, whole_note=True)
    phrases_with_offsets = f"""zip_with({phrases("text")}, concat(array(0), {raw_matches_column("note")}.stops.end_pos),
        (words, begin_pos) -> {struct(text="words", begin_pos="begin_pos")})"""
    return (
        with_raw_matches(notes(reports), [delimiters], NOTE_TEXT)
        .selectExpr(
            *ROW_IDS,
            "note_type",
            f"posexplode({phrases_with_offsets}) AS (position, phrase)",
        )
        .selectExpr(
            *ROW_IDS,
            "note_type",
            "position + 1 AS phrase_no",
            "phrase.begin_pos",
            "phrase.begin_pos + length(phrase.text) AS end_pos",
            "phrase.text AS phrase_text",
        )
    )


def _spans_column(note_type: str, category: Category) -> str:
    return f"_{note_type}_{category.name}_spans"


def _get_dependencies(group: Group) -> list[Group]:
    return (
        [group.requires, *_get_dependencies(group.requires)] if group.requires else []
    )
