"""Parse nodules and Lung-RADS scores in more detail than the base extraction.

The extraction's patterns are deliberately narrow: they match neither ``RUL`` nor ``LR 4a``, and
treat an adrenal nodule like any other. Nodule tracking and recommendation checks need those
distinctions.
"""

from __future__ import annotations

from collections.abc import Mapping

from notespan.functions.advice_words import ADJACENCY_CUE
from notespan.functions.openings import with_prefix_guard
from notespan.functions.passages import code_units, piece
from notespan.functions.rads import RADS_CLASSES
from notespan.functions.regex import all_matches, first_match, holds, regex, whole_words
from notespan.functions.sql import array, case_when, let, literal, struct
from notespan.functions.text import phrases
from notespan.vocabulary import Category

_NUMBER = r"[0-9]{1,3}(\.[0-9]{1,2})?"
_UNIT = r"([mc]m|(milli|centi)met(er|re)s?)"
_LENGTH = (
    rf"({_NUMBER}\s?{_UNIT}?\s?(x|×|by|to|-)\s?){{0,2}}{_NUMBER}[-\s]{{0,2}}{_UNIT}"
)
_TERM = r"nodul|lesion|mass(es)?\b|opacit|ggo\b|focus|neoplasm"

_MEASUREMENT = Category("measurement", _LENGTH)
_NODULE_TERM = Category("nodule_term", _TERM)
_HEADING = Category("heading", r"(impression|conclusion|addendum)s?\s?:")

# Categories that must be located in a text before calling `mentions`.
CLINICAL_CATEGORIES = (_MEASUREMENT, _NODULE_TERM, _HEADING)

_RIGHT, _LEFT = "(right|rt)", "(left|lt)"
_UPPER = "(upper|ap(ex|ical))"
_LOWER = r"(lower|(lung\s+)?bas(e|al|ilar))"


def _build_lobe_pattern(side: str, level: str, *aliases: str) -> str:
    lobe_suffix = r"(\W*lobe)?"
    return whole_words(
        *aliases,
        rf"{side}\W*{level}{lobe_suffix}",
        rf"{level}{lobe_suffix}\s+o[nf]\s+the\s+{side}",
    )


# Patterns for each lobe and texture. The first match takes precedence.
_LOBES = {
    "RUL": _build_lobe_pattern(_RIGHT, _UPPER, "rul"),
    "RML": whole_words("rml", r"middle\W*lobe"),
    "RLL": _build_lobe_pattern(_RIGHT, _LOWER, "rll"),
    "LUL": _build_lobe_pattern(_LEFT, _UPPER, "lul", "lingular?"),
    "LLL": _build_lobe_pattern(_LEFT, _LOWER, "lll"),
}
_TEXTURES = {
    "subsolid": r"(part(ly)?|sub|semi)\W*solid",
    "ground_glass": r"ground\W*glass|gg[on]\b|non\W*solid",
    "solid": r"solid\b|soft\W*tissue|no[nt]\W*calcified",
    "calcified": "calcified",
}

_ANY_LOBE = "|".join(_LOBES.values())

# Patterns for findings in other organs and for negated nodules.
_ORGAN = r"renal|kidney|hepat|liver|sple[en]|thyroid|pancrea|breast|osseous|brain|node\b|aort|stone"
_QUALIFIER = (
    r"([0-9.]+\s*[mc]m|new|other|suspicious|discrete|solid|enlarging|or|lung|pulmonary)"
)
_NEGATED_NODULE = whole_words(rf"no\s+({_QUALIFIER}\s+){{0,5}}(nodule|lesion|mass)e?s?")
_NO_LUNG_NODULE = f"{_ORGAN}|{_NEGATED_NODULE}"

# An organ that is only mentioned as adjacent to a nodule.
_ADJACENT_ORGAN = rf"{ADJACENCY_CUE}\s+(\w+\s+){{0,3}}({_ORGAN})"

# Possible subjects of a measurement.
_SUBJECT = rf"{_NEGATED_NODULE}|({_ORGAN})\w*+(\s+({_TERM}))?|{_TERM}"

# Calcification only indicates a benign nodule if it is complete and the margins are smooth.
_SUSPICIOUS_FEATURE = (
    r"(part(ial)?ly|eccentric(ally)?|focally)\W*calcified|(?<!no[nt]\W)(?<!non)spicul"
)

# Cues that a nodule is stable.
STABLE = (
    r"\b(stable|unchanged|similar|as\s+before"
    r"|(not?|without)\s+(interval\s+)?(enlarg|increas|bigger|progress|evolution))"
)
_NEW_NODULE_CUE = (
    r"new\b(?<!\wnew)(?<!\bno\snew)|not\s+(present|seen)\s+(before|previously)"
)
_ADDITIONAL_NODULE_CUE = whole_words(
    r"second(?!\s+reading)", "third", "another", "additional", "separate"
)

# A word that introduces a size from a prior study.
_PRIOR_SIZE_CUE = "(previously|from|was)"
_PRIOR_STUDY = (
    r"(outside|prior|previous|earlier|old)\s+(images|films|stud(y|ies)|scans?|ct)"
)
_PRIOR_STUDY_FINDING = rf"{_PRIOR_STUDY}\s+(\w+\s+){{0,2}}show"

# A description ends with its sentence or, in unpunctuated dictation, at the next heading.
_SEGMENT_BOUNDARY = r"\.\s|(?:lungs|airways|pleura|mediastinum|heart|abdomen|bones|elsewhere|impression):"

# The part of the text between two measurements in a sentence that belongs to the first.
_FIRST_CLAUSE = (
    r"(?s)^(.*(\sand\s|;)|.*,|(?=.*(measur\w+|\s(of|is|at|spans)|:)\s*$)|.*)"
)

# Above this size in bytes, encoding a text once is cheaper than scanning to each measurement.
_LONG_TEXT_THRESHOLD = 8192


def mentions(text: str, spans: str, note_type: str) -> str:
    """Return one struct per lung nodule measurement, with attributes parsed from its clause.

    The fields are ``id``, ``note_type``, ``phrase_no``, ``end_pos``, ``lobe``, ``texture``,
    ``size_mm``, a hash of the ``wording``, and the flags ``is_new``, ``is_other`` ("a second"),
    ``is_stable``, ``is_benign`` (fully calcified), ``in_summary`` and ``in_addendum``.

    Clauses are never truncated. If a clause names several lobes or possible subjects, the one
    nearest to the measurement is used.

    Args:
        spans: The result of locating `CLINICAL_CATEGORIES` in the text.
    """
    current_sizes = f"""filter({spans}.{_MEASUREMENT.name},
        m -> m.char_after NOT IN ('2', '3', '²', '³')
        AND {holds("m.token_before", f"^[(]?{_PRIOR_SIZE_CUE}$")} IS NOT TRUE)"""
    preceding_headings = (
        f"filter({spans}.{_HEADING.name}, h -> h.end_pos <= m.begin_pos)"
    )
    heading_initial = (
        f"lower(left(try_element_at({preceding_headings}, -1).match_text, 1))"
    )
    mention_struct = struct(
        id=f"concat_ws(':', report_sid, {literal(note_type)}, m.end_pos)",
        note_type=literal(note_type),
        phrase_no="m.phrase_no",
        end_pos="m.end_pos",
        lobe="lobe",
        texture="texture",
        size_mm=_largest_mm("m.match_text"),
        wording="xxhash64(trim(substring_index(clause, ':', -1)), lobe)",
        is_new=_contains_pattern("clause", _NEW_NODULE_CUE),
        is_other=_contains_pattern("clause", _ADDITIONAL_NODULE_CUE),
        is_stable=_contains_pattern("clause", STABLE),
        is_benign=f"texture <=> 'calcified' AND NOT {_contains_pattern('clause', _SUSPICIOUS_FEATURE)}",
        in_summary=(
            "true"
            if note_type == "imp"
            else f"coalesce({heading_initial} != 'a', false)"
        ),
        in_addendum=f"{heading_initial} <=> 'a'",
    )
    has_exclusion_cue = _contains_pattern(
        _remove_matches("clause", _ADJACENT_ORGAN), _NO_LUNG_NODULE
    )
    is_nodule = holds(_nearest_match(_SUBJECT, ignoring=_ADJACENT_ORGAN), f"^({_TERM})")
    is_negated = _contains_pattern("words.lead", rf"\bno\s+({_QUALIFIER}\s+){{0,5}}\z")
    is_lung_nodule = f"""NOT {_contains_pattern("clause", _PRIOR_STUDY_FINDING)} AND IF({has_exclusion_cue},
        lobe IS NOT NULL AND {is_nodule} AND NOT {is_negated},
        lobe IS NOT NULL OR {_contains_pattern("clause", _TERM)})"""
    with_texture = let(
        "texture", _first_matching_label(_TEXTURES, "clause"), mention_struct
    )
    lobe = let(
        "named", _nearest_match(_ANY_LOBE), _first_matching_label(_LOBES, "named")
    )
    mention_expr = let("lobe", lobe, f"IF({is_lung_nodule}, {with_texture}, NULL)")
    mention_expr = let(
        "clause", "concat(words.lead, m.match_text, words.tail)", mention_expr
    )
    is_near_term = (
        "array_contains(termed, m.phrase_no) OR array_contains(termed, m.phrase_no - 1)"
    )
    with_context = let("words", _measurement_clause(text), mention_expr)
    candidates = f"transform(sizes, (m, i) -> IF({is_near_term}, {with_context}, NULL))"
    candidates = let("termed", f"{spans}.{_NODULE_TERM.name}.phrase_no", candidates)
    is_long = f"octet_length({text}) > {_LONG_TEXT_THRESHOLD} AND is_valid_utf8({text})"
    candidates = let("units", f"IF({is_long}, {code_units(text)}, NULL)", candidates)
    return let(
        "sizes", current_sizes, f"filter({candidates}, found -> found IS NOT NULL)"
    )


def ambiguous_lobes(text: str) -> str:
    """Return the lobes with a nodule that `mentions` cannot reliably resolve.

    These are the lobes named in a sentence with no measurements, or fewer measurements than lobes.
    """
    size_count, lobe_count = (
        f"regexp_count(sentence, {regex(cue)})" for cue in (_LENGTH, _ANY_LOBE)
    )
    is_asserted = holds(
        _remove_matches("sentence", rf"{_NEGATED_NODULE}|({_ORGAN})\w*+\s+({_TERM})"),
        _TERM,
    )
    is_ambiguous = (
        f"{holds('sentence', _TERM)} AND {is_asserted} AND {size_count} < {lobe_count}"
    )
    lobe_labels = (
        f"IF({holds('vague', cue)}, {literal(lobe)}, NULL)"
        for lobe, cue in _LOBES.items()
    )
    sentences = f"array_join(filter({phrases(text)}, sentence -> {is_ambiguous}), '. ')"
    return let("vague", rf"replace({sentences}, r'\r\n', ' ')", array(lobe_labels))


def without_comparisons(text: str) -> str:
    """Remove measurements quoted from prior studies."""
    prior_pattern = rf"{_PRIOR_STUDY_FINDING}(?s:.*?)(?=\.\s|\z)|{whole_words(_PRIOR_SIZE_CUE)}\s++{_LENGTH}"
    return _remove_matches(text, prior_pattern)


def without_rads_versions(text: str) -> str:
    """Remove version numbers and legends that could be mistaken for a Lung-RADS score."""
    version_pattern = r"(?<=rads)\s*+(\xae|v?(1\.[01]|20\d\d)\b)"
    cleaned_text = _remove_matches(
        text, rf"{version_pattern}|(?=lr)(\blr\s*+\d\w?:[a-z\s]++;\s*+){{2,9}}lr"
    )
    # Few texts contain either, so prefilter with a faster pattern that starts with a literal.
    may_need_cleaning = holds(text, r"r(?:ads\s*+(?:\xae|v?(?:1\.|20))|(?<=lr)\s*+\d)")
    return f"IF({may_need_cleaning}, {cleaned_text}, make_valid_utf8({text}))"


def loosely_stated_severity(text: str) -> str:
    """Return the highest severity in formats the extraction misses, such as "LR2" or "RADS 4a"."""
    scores = all_matches(
        text, r"(?:lr(?<!\wlr)|rads?\W{0,3}(?:category)?)\s?([0-3]|4[abx])s?\b", 1
    )
    severities = ", ".join(
        f"'{rads_class.name}', {rads_class.severity}" for rads_class in RADS_CLASSES
    )
    return f"array_max(transform({scores}, score -> map({severities})[upper(score)]))"


def _measurement_clause(text: str) -> str:
    """Return the clause text before (``lead``) and after (``tail``) measurement ``m``.

    Only valid inside `mentions`, where ``m`` is bound to ``sizes[i]``.
    """

    def slice_text(begin: str, end: str) -> str:
        substring_expr = (
            f"make_valid_utf8(substring({text}, {begin} + 1, {end} - {begin}))"
        )
        return rf"replace(IF(units IS NULL, {substring_expr}, {piece('units', begin, end)}), r'\r\n', ' ')"

    gap = struct(
        before=slice_text("coalesce(get(sizes, i - 1).end_pos, 0)", "m.begin_pos"),
        after=slice_text(
            "m.end_pos", f"coalesce(get(sizes, i + 1).begin_pos, length({text}))"
        ),
    )
    adjacent_segments = struct(
        before=_take_segments("gap.before", -1), after=_take_segments("gap.after", 1)
    )
    lead = f"""IF(i > 0 AND near.before = gap.before,
        {_remove_matches("near.before", _FIRST_CLAUSE)}, near.before)"""
    tail = f"""IF(i + 1 < size(sizes) AND near.after = gap.after,
        {first_match("near.after", _FIRST_CLAUSE)},
        IF(endswith(near.after, '.'), {_remove_matches("near.after", r"\.\z")}, near.after))"""
    # A clause like "It measures 5 mm" refers to the previous sentence, so include that too.
    clause = "concat(own.lead, m.match_text, own.tail)"
    refers_to_previous = f"""near.before != gap.before AND {holds(clause, r"^\s*+(it\s|[0-9])")}
        AND NOT {_contains_pattern(clause, _TERM)}"""
    full_lead = (
        f"IF({refers_to_previous}, {_take_segments('gap.before', -2)}, own.lead)"
    )
    context = let(
        "own", struct(lead=lead, tail=tail), struct(lead=full_lead, tail="own.tail")
    )
    return let("gap", gap, let("near", adjacent_segments, context))


def _take_segments(text: str, count: int) -> str:
    """Return the first ``count`` segments, or the last if negative, joined by periods.

    Only that many sentences are searched for segment boundaries. Using ``split`` would also
    recompile its pattern on every call.
    """
    sentences = f"substring_index({text}, '. ', {count})"
    delimited = f"regexp_replace({sentences}, {regex(with_prefix_guard(_SEGMENT_BOUNDARY))}, '. ')"
    return f"substring_index({delimited}, '. ', {count})"


def _nearest_match(pattern: str, ignoring: str | None = None) -> str:
    """Return the clause's match nearest the measurement, if any. Only valid inside `mentions`."""
    lead, tail = (
        _remove_matches(side, ignoring) if ignoring else side
        for side in ("words.lead", "words.tail")
    )
    pattern = with_prefix_guard(pattern)
    matches = struct(
        before=f"try_element_at({all_matches(lead, pattern)}, -1)",
        after=f"regexp_substr({tail}, {regex(pattern)})",
    )
    distance = f"length(element_at(split({lead}, {regex(pattern)}), -1))"
    is_before = f"""found.after IS NULL
        OR found.before IS NOT NULL AND {distance} < regexp_instr({tail}, {regex(pattern)})"""
    return let("found", matches, f"IF({is_before}, found.before, found.after)")


def _largest_mm(length: str) -> str:
    dimension_pattern = r"(?s)([0-9]+(?:\.[0-9]+)?)(?=.*?([mc]))"
    return f"""array_max(zip_with({all_matches(length, dimension_pattern, 1)}, {all_matches(length, dimension_pattern, 2)},
        (number, unit) -> double(concat(number, IF(unit IN ('c', 'C'), 'e1', '')))))"""


def _first_matching_label(patterns: Mapping[str, str], text: str) -> str:
    return case_when(
        (_contains_pattern(text, pattern), literal(label))
        for label, pattern in patterns.items()
    )


def _contains_pattern(text: str, pattern: str) -> str:
    return holds(text, with_prefix_guard(pattern))


def _remove_matches(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, {regex(with_prefix_guard(pattern))}, '')"
