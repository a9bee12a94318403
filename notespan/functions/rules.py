"""Filter raw spans with the phrase gate, the negation check and the noise filter.

``raw_matches`` is the output of the `notespan.functions.locate.make_locator_udf` UDF for one text.
"""

from __future__ import annotations

from notespan.functions.regex import first_match, holds, whole_words
from notespan.functions.sql import all_of, case_when, identifier, let, literal
from notespan.functions.text import without_punctuation
from notespan.vocabulary import NEGATORS, PUNCTUATION, Category, Group

_NEGATOR = whole_words(*NEGATORS)

# Matches the letters of a negation cue in a raw token: a cheap prefilter that rejects most tokens.
_NEGATOR_LETTERS = "|".join(f"(?-i:{PUNCTUATION})*+".join(word) for word in NEGATORS)


def has_negation(token: str) -> str:
    """Check whether a token contains a negation cue after removing punctuation; false for null."""
    conditions = holds(token, _NEGATOR_LETTERS), holds(
        without_punctuation(token), _NEGATOR
    )
    return f"coalesce({all_of(conditions)}, false)"


def negation_cue(token: str) -> str:
    """Return the first negation cue in a token, lowercased; null if there is none."""
    cue = first_match(without_punctuation(token), _NEGATOR)
    return f"IF({holds(token, _NEGATOR_LETTERS)}, lower({cue}), NULL)"


def is_noise(match_text: str, category: Category) -> str:
    """Check whether a match is one of the category's known false positives."""
    return (
        holds(match_text, category.noise, any_case=False) if category.noise else "false"
    )


def gated_spans(raw_matches: str, category: Category, group: Group) -> str:
    """Return the category's spans that pass its group's co-occurrence gate, including negated ones."""
    spans = f"{raw_matches}.{identifier(category.name)}"
    if category not in group.gate or len(group.gate) == 1:
        return spans
    # The locator skips most failing phrases, so listing the rest stays cheap in a very long text.
    unmatched_phrases = ", ".join(
        f"array_except({spans}.phrase_no, {raw_matches}.{identifier(other.name)}.phrase_no)"
        for other in group.gate
        if other != category
    )
    passing_spans = (
        f"filter({spans}, span -> NOT array_contains(failing, span.phrase_no))"
    )
    return f"IF(size({spans}) = 0, {spans}, {let('failing', f'concat({unmatched_phrases})', passing_spans)})"


def counted_spans(raw_matches: str, category: Category, group: Group) -> str:
    """Return the category's spans that pass its group's gate and are neither negated nor noise."""
    is_negated = "false" if category.whole_note else has_negation("span.token_before")
    is_excluded = f"{is_negated} OR {is_noise('span.match_text', category)}"
    return f"filter({gated_spans(raw_matches, category, group)}, span -> NOT ({is_excluded}))"


def offset_pairs(spans: str) -> str:
    """Return ``[begin_pos, end_pos]`` for each span."""
    return f"transform({spans}, span -> array(span.begin_pos, span.end_pos))"


def presence_flag(imp_spans: str, rep_spans: str, group: Group) -> str:
    """Return the group's flag for spans in the impression, the body or both; null if in neither."""
    in_imp = f"size({imp_spans}) > 0"
    in_rep = f"size({rep_spans}) > 0"
    imp_only, rep_only, both = map(literal, group.flag_values)
    return case_when(
        [(f"{in_imp} AND {in_rep}", both), (in_imp, imp_only), (in_rep, rep_only)]
    )
