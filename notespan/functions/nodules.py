"""Build measured nodule records from size, location and descriptor spans."""

from __future__ import annotations

from notespan.functions.regex import all_matches, first_match, holds
from notespan.functions.sql import case_when, let, literal, struct

# Captures a number and, by lookahead, the first letter of its unit.
_VALUE = r"(?s)([0-9]+(?:\.[0-9]+)?)(?=.*?([mc])m)"
_LENGTH = r"(?s)[0-9].*[mc]m\z"

# A character that, directly after a length unit, makes it a volume, an area or another unit.
_UNIT_SUFFIX = "[A-Za-z0-9²³]"

_LOBE = r"(?=right|left)(.)(?:ight|eft)\W*(?=upper|middle|lower)(.)"

# Descriptor pattern for each texture, in order of precedence.
_TEXTURES = {
    "subsolid": "^(sub|partly)",
    "ground_glass": "^ground",
    "solid": r"^solid\z",
}

# Exclusive upper bound of each size band, in millimetres.
_SIZE_BANDS = {"under_6": 6, "6_to_8": 8, "8_to_15": 15}

# SQL variable holding the nodule's phrase number, available in the ``extra_fields`` of `nodules`.
THIS_PHRASE = "this_phrase"


def measurements(size_spans: str) -> str:
    """Return the size spans that are lengths, with their values in millimetres as ``values_mm``."""
    length_spans = f"""filter({size_spans}, stated -> {holds("stated.match_text", _LENGTH)}
        AND NOT {holds("stated.char_after", _UNIT_SUFFIX, any_case=False)})"""
    measurement = struct(
        match_text="stated.match_text",
        begin_pos="stated.begin_pos",
        phrase_no="stated.phrase_no",
        values_mm=_values_mm("stated.match_text"),
    )
    return f"transform({length_spans}, stated -> {measurement})"


def nodules(measured: str, term_spans: str, **extra_fields: str) -> str:
    """Return one struct per phrase with both a nodule term and a measurement, in text order.

    The fields are ``phrase_no``, ``size_mm`` (the largest value) and the ``extra_fields``, whose
    expressions select their spans with `in_phrase`.
    """
    max_size = f"array_max(flatten({in_phrase('measured', 'values_mm')}))"
    record = struct(phrase_no=THIS_PHRASE, size_mm=max_size, **extra_fields)
    nodule_phrases = f"array_intersect(measured.phrase_no, {term_spans}.phrase_no)"
    return let(
        "measured", measured, f"transform({nodule_phrases}, {THIS_PHRASE} -> {record})"
    )


def in_phrase(spans: str, field: str = "match_text") -> str:
    """Select a field from the spans in the nodule's phrase, for the ``extra_fields`` of `nodules`."""
    return f"filter({spans}, near -> near.phrase_no = {THIS_PHRASE}).{field}"


def largest_nodule(nodule_list: str) -> str:
    """Return the largest nodule, taking the first on ties; null if there are none."""
    position = "int(array_position(found.size_mm, array_max(found.size_mm)))"
    return let("found", nodule_list, f"get(found, {position} - 1)")


def lobe(locations: str) -> str:
    """Return the first lobe in the location matches, such as ``RUL``, or ``unknown``."""
    side, level = (
        first_match(f"array_join({locations}, '_')", _LOBE, group) for group in (1, 2)
    )
    return (
        f"coalesce(translate(concat({side}, {level}, 'L'), 'rlum', 'RLUM'), 'unknown')"
    )


def texture(descriptors: str) -> str:
    """Classify the descriptor matches as ``subsolid``, ``ground_glass``, ``solid`` or ``unknown``."""
    cases = [
        (_any_matches("described", pattern), literal(name))
        for name, pattern in _TEXTURES.items()
    ]
    return let("described", descriptors, case_when(cases, "'unknown'"))


def is_spiculated(descriptors: str) -> str:
    """Check whether any descriptor match indicates spiculation."""
    return _any_matches(descriptors, "^spicul")


def size_band(size_mm: str) -> str:
    """Return the band for a size. Lower bounds are inclusive."""
    bands = [
        (f"{size_mm} < {bound}", literal(name)) for name, bound in _SIZE_BANDS.items()
    ]
    return case_when(bands, "'from_15'")


def _values_mm(match_text: str) -> str:
    # Convert centimetres by appending an exponent before the cast, so 0.6 becomes exactly 6.
    return f"""zip_with({all_matches(match_text, _VALUE, 1)}, {all_matches(match_text, _VALUE, 2)},
        (number, unit) -> double(concat(number, IF(unit IN ('c', 'C'), 'e1', ''))))"""


def _any_matches(texts: str, pattern: str) -> str:
    return f"exists({texts}, word -> {holds('word', pattern)})"
