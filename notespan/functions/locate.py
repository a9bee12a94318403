"""Find regular expression matches with their offsets, the only step with no Spark built-in.

The UDF only locates matches; they are filtered by the Spark expressions in
`notespan.functions.rules`. The search is vectorized: one regex replace wraps every match in
sentinels, splitting on the sentinels yields alternating gaps and matches, and their cumulative
lengths give the offsets.

Patterns follow Python ``re`` semantics. Arrow's engine is about 50x faster and gives the same
results on nearly all text, so ``re`` is only a fallback for phrases where the two could differ.
"""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from notespan.vocabulary import NEGATORS, PHRASE_END, PUNCTUATION, Category, Group

# Serialize this module with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPAN_TYPE = StructType(
    [
        StructField("match_text", StringType()),
        StructField("begin_pos", IntegerType()),
        StructField("end_pos", IntegerType()),
        StructField("phrase_no", IntegerType()),
        StructField("phrase_pos", IntegerType()),
        StructField("token_before", StringType()),
        StructField("char_after", StringType()),
    ]
)

_SPANS_ARROW_TYPE = pa.list_(to_arrow_type(SPAN_TYPE))

_SENTINEL = "\x01"

# Bytes of text to search at a time. A search uses about 10x its input size in memory.
_SLICE_BYTES = 4 << 20

# Text that both engines classify identically: no non-ASCII letters or digits, no unusual whitespace.
PLAIN_TEXT = r"^[\t\n\r -~\pP\pS]*$"

# Syntax that both engines accept but interpret differently.
_AMBIGUOUS_SYNTAX = re.compile(r"\$|\\B|\{,|\[:\^?[a-z]+:\]")

# Finds the negative lookarounds in a pattern, capturing each body as group 1.
_ESCAPE_OR_CLASS = r"\\. | \[ \^? \]? (?: \\. | [^\]\\] )* \]"
_NEGATIVE_LOOKAROUND = re.compile(
    rf"""
    {_ESCAPE_OR_CLASS}          # passed over, as its parentheses open no group
    | \( \? <? !
        ( (?: {_ESCAPE_OR_CLASS} | [^()[\\] | \( [^()[\\]* \) )+ )
      \) (?! [*+?{{] )          # not if it is repeated
    """,
    re.VERBOSE,
)

_LETTERS = re.compile("[a-z]*", re.IGNORECASE)

# Up to this length, the cost of copying a token for each match inside it is negligible.
_SHORT_TOKEN = 256

_PUNCTUATION = re.compile(PUNCTUATION)
_COMPLETE_NEGATOR = re.compile(rf"\b({'|'.join(NEGATORS)})\W", re.IGNORECASE)
_PARTIAL_WORD = re.compile(rf"\w{{0,{max(map(len, NEGATORS)) + 1}}}")


class _SearchPatterns(NamedTuple):
    """One category's search patterns for both regex engines.

    Attributes:
        exact: The pattern for ``re``.
        fast: The pattern for Arrow, if any. Valid on plain text that does not match ``veto``.
        barred: Matches the ranges of a text in which no match may start.
        resumed: The pattern to try at the offset where a search resumes, if ``exact`` could miss
            a match there.
        whole_tokens: Never shorten the token preceding a match.
    """

    exact: re.Pattern
    fast: str | None
    barred: re.Pattern | None = None
    veto: str = ""
    whole_note: bool = False
    resumed: re.Pattern | None = None
    whole_tokens: bool = False


class _Substrings(NamedTuple):
    """Parallel arrays of substring text, source index, 1-based ordinal in the source, and offset."""

    text: pa.Array
    source: np.ndarray
    number: np.ndarray
    begin: np.ndarray


def make_locator_udf(
    categories: Sequence[Category],
    gated: Sequence[Group] = (),
    *,
    first_copy: bool = False,
):
    """Build a UDF that finds every non-empty match, before gate, negation and noise filtering.

    The UDF returns a struct with one non-null array of `SPAN_TYPE` per category, in text order.
    ``begin_pos`` and ``end_pos`` are 0-based, end-exclusive code point offsets in the text.
    ``phrase_no`` is 1-based, and ``phrase_pos`` is the offset within the phrase.
    ``token_before`` is the phrase's last whitespace-delimited token before the match, if any, and
    ``char_after`` is the character following the match. For a whole-note category the text is a
    single phrase and both are null. A very long token containing earlier matches is shortened in a
    way that preserves its negation cue, unless the category sets `Category.whole_tokens`.

    Args:
        gated: Groups whose gate will be applied to the result. Phrases that cannot pass it
            are skipped.
        first_copy: Use the offset of a phrase's first occurrence in the text, and take the token
            preceding the first occurrence of the matched text in the phrase, even inside a word.
    """
    searches = {category.name: _compile_search(category) for category in categories}
    gate_members = {
        c.name: tuple(other.name for other in g.gate) for g in gated for c in g.gate
    }
    search_groups = dict.fromkeys(gate_members.get(name, (name,)) for name in searches)

    def search_slice(texts: pa.Array) -> pa.Array:
        batch, spans = _Batch(texts, first_copy), {}
        for names in search_groups:
            spans.update(zip(names, batch.spans([searches[name] for name in names])))
        return pa.StructArray.from_arrays(
            [spans[name] for name in searches], list(searches)
        )

    def locate(texts: pa.Array) -> pa.Array:
        return _search_in_slices(search_slice, texts)

    return_type = StructType(
        [StructField(name, ArrayType(SPAN_TYPE)) for name in searches]
    )
    return arrow_udf(locate, return_type)


def make_group_locator_udf(
    groups: Sequence[Group], tags: pa.Array, field_names: Sequence[str]
):
    """Build a UDF like `make_locator_udf` for any number of gated groups and text columns.

    The UDF returns a list with one element per group that has a match in the row. Each element
    lists the group's categories as structs of the category's ``tag`` and its spans in each column.

    Args:
        tags: One value per category across all groups, in order.
        field_names: The output field name for each text column's spans.
    """
    searches = [
        [_compile_search(category) for category in group.categories] for group in groups
    ]
    group_type = pa.list_(
        pa.struct({"tag": tags.type, **dict.fromkeys(field_names, _SPANS_ARROW_TYPE)})
    )

    def search_slice(*columns: pa.Array) -> pa.Array:
        batches = [_Batch(texts) for texts in columns]
        tag_offset = 0
        results = [pa.array([], group_type)]
        result_rows = [np.empty(0, int)]
        for group in searches:
            spans = [pa.concat_arrays(batch.spans(group)) for batch in batches]
            counts = sum(lists.value_lengths().to_numpy() for lists in spans)
            rows = np.flatnonzero(counts.reshape(len(group), -1).sum(axis=0))
            if len(rows):
                parent_idx, category_idx = np.divmod(
                    np.arange(len(rows) * len(group)), len(group)
                )
                category_spans = (
                    lists.take(category_idx * len(columns[0]) + rows[parent_idx])
                    for lists in spans
                )
                fields = [tags.take(tag_offset + category_idx), *category_spans]
                structs = pa.StructArray.from_arrays(fields, ["tag", *field_names])
                results.append(_group_into_lists(structs, parent_idx, len(rows)))
                result_rows.append(rows)
            tag_offset += len(group)
        rows = np.concatenate(result_rows)
        row_order = np.argsort(rows, kind="stable")
        return _group_into_lists(
            pa.concat_arrays(results).take(row_order), rows[row_order], len(columns[0])
        )

    def locate(*columns: pa.Array) -> pa.Array:
        return _search_in_slices(search_slice, *columns)

    return arrow_udf(locate, from_arrow_type(pa.list_(group_type)))


def _search_in_slices(
    search_fn: Callable[..., pa.Array], *columns: pa.Array
) -> pa.Array:
    """Search a batch in slices of whole rows so working memory does not grow with batch size."""
    row_bytes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // _SLICE_BYTES)) + 1
    bounds = pairwise([0, *starts.tolist(), len(row_bytes)])
    result = pa.concat_arrays(
        [search_fn(*(texts[start:end] for texts in columns)) for start, end in bounds]
    )
    # Release memory explicitly: Arrow's allocator retains freed memory, and workers outlive tasks.
    pa.default_memory_pool().release_unused()
    return result


class _Batch:
    """A batch of texts whose phrase splits are cached across searches."""

    def __init__(self, texts: pa.Array, first_copy: bool = False) -> None:
        self._texts = texts.cast(pa.string()).fill_null("")
        self._first_copy = first_copy
        self._nothing = _group_into_lists(
            pa.array([], _SPANS_ARROW_TYPE.value_type), np.empty(0, int), len(texts)
        )
        self._splits = {}

    def spans(self, searches: Sequence[_SearchPatterns]) -> list[pa.ListArray]:
        """Return each search's spans per text, skipping phrases that any phrase search rules out."""
        candidate_masks = []
        for search in searches:
            _, encoded, is_plain = self._split(search.whole_note)
            candidate_masks.append(_may_match(encoded.dictionary, is_plain, search))
        gate_mask = np.all(
            [
                mask
                for mask, search in zip(candidate_masks, searches)
                if not search.whole_note
            ],
            0,
        )
        gated_masks = (
            mask if search.whole_note else gate_mask
            for mask, search in zip(candidate_masks, searches)
        )
        return list(map(self._search, searches, gated_masks))

    def _search(
        self, search: _SearchPatterns, is_candidate: np.ndarray
    ) -> pa.ListArray:
        if not is_candidate.any():
            return self._nothing
        phrases, encoded, is_plain = self._split(search.whole_note)
        matches = _matches(
            encoded.dictionary, is_candidate, is_plain, search, self._first_copy
        )
        return _regroup_by_text(
            matches.take(encoded.indices), phrases, len(self._texts)
        )

    def _split(
        self, whole_note: bool
    ) -> tuple[_Substrings, pa.DictionaryArray, np.ndarray]:
        if whole_note not in self._splits:
            phrases = (
                _texts_as_substrings(self._texts)
                if whole_note
                else _split_phrases(self._texts, self._first_copy)
            )
            # Reports repeat a lot of boilerplate, so search each distinct phrase once per batch.
            encoded = phrases.text.dictionary_encode()
            self._splits[whole_note] = (
                phrases,
                encoded,
                _contains_pattern(encoded.dictionary, PLAIN_TEXT),
            )
        return self._splits[whole_note]


def _compile_search(category: Category) -> _SearchPatterns:
    """Compile a category's patterns for both engines.

    Arrow does not support lookarounds, but a negative one is safe to drop where its body is absent.
    """
    arrow_pattern = _NEGATIVE_LOOKAROUND.sub(
        lambda match: "(?:)" if match[1] else match[0], category.pattern
    )
    fallback_trigger = "|".join(
        filter(
            None,
            [category.unless_before, *_NEGATIVE_LOOKAROUND.findall(category.pattern)],
        )
    )
    try:
        _contains_pattern(pa.array([""]), fallback_trigger)
        # The engines advance differently after an empty match.
        may_be_empty = _contains_pattern(
            pa.array(["a"]), f"^(?:{arrow_pattern})a"
        ).item()
        arrow_compatible = not may_be_empty and not _AMBIGUOUS_SYNTAX.search(
            arrow_pattern + fallback_trigger
        )
    except pa.ArrowInvalid:
        arrow_compatible = False
    re_pattern = re.compile(category.pattern, re.IGNORECASE)
    resume_pattern = None
    if category.tuned:
        variants = (
            category.tuned.replace(r"\G", replacement) for replacement in ("(?!)", "")
        )
        re_pattern, resume_pattern = (
            re.compile(variant, re.IGNORECASE) for variant in variants
        )
    exclusion_pattern = category.unless_before and re.compile(
        f"(?im)^.*(?={category.unless_before})."
    )
    arrow_pattern = arrow_pattern if arrow_compatible else None
    return _SearchPatterns(
        re_pattern,
        arrow_pattern,
        exclusion_pattern,
        fallback_trigger,
        category.whole_note,
        resume_pattern,
        category.whole_tokens,
    )


def _texts_as_substrings(texts: pa.Array) -> _Substrings:
    rows = np.arange(len(texts))
    return _Substrings(texts, rows, np.ones_like(rows), np.zeros_like(rows))


def _split_phrases(texts: pa.Array, first_copy: bool) -> _Substrings:
    delimiters = _SearchPatterns(re.compile(PHRASE_END), PHRASE_END)
    phrases = _split_on_matches(
        texts, _contains_pattern(texts, PLAIN_TEXT), delimiters, gaps=True
    )
    if not first_copy:
        return phrases
    first_offsets = map(
        str.find,
        _to_object_array(texts)[phrases.source],
        _to_object_array(phrases.text),
    )
    return phrases._replace(begin=np.fromiter(first_offsets, np.int64))


def _may_match(
    phrases: pa.Array, is_plain: np.ndarray, search: _SearchPatterns
) -> np.ndarray:
    return (
        _contains_pattern(phrases, f"(?i){search.fast}") | ~is_plain
        if search.fast
        else np.ones_like(is_plain)
    )


def _matches(
    phrases: pa.Array,
    is_candidate: np.ndarray,
    is_plain: np.ndarray,
    search: _SearchPatterns,
    first_copy: bool,
) -> pa.ListArray:
    """Return each phrase's matches with their text, offset, preceding token and next character."""
    texts = phrases.filter(is_candidate)
    use_arrow = is_plain[is_candidate] & bool(search.fast)
    if search.fast and search.veto:
        use_arrow &= ~_contains_pattern(texts, f"(?ims){search.veto}")
    if search.resumed:
        # Arrow would rescan a long word to its end after each match inside it.
        is_long = pc.binary_length(texts).to_numpy() > _SHORT_TOKEN
        use_arrow[is_long] &= ~_contains_pattern(
            texts.filter(is_long), f"[A-Za-z]{{{_SHORT_TOKEN}}}"
        )
    substrings = _split_on_matches(texts, use_arrow, search)

    tokens_before = chars_after = [None] * len(substrings.text)
    if not search.whole_note:
        source_texts = _to_object_array(texts)[substrings.source]
        starts = substrings.begin
        if first_copy:
            starts = np.fromiter(
                map(cache(str.find), source_texts, _to_object_array(substrings.text)),
                np.int64,
            )
        ends = (substrings.begin + pc.utf8_length(substrings.text).to_numpy()).tolist()
        tokens_before = _get_preceding_tokens(
            source_texts, substrings.source, starts, search.whole_tokens
        )
        chars_after = [text[end : end + 1] for text, end in zip(source_texts, ends)]
    fields = [
        substrings.text,
        substrings.begin,
        pa.array(tokens_before, pa.string()),
        pa.array(chars_after, pa.string()),
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["text", "position", "before", "after"]
    )
    return _group_into_lists(
        matches, np.flatnonzero(is_candidate)[substrings.source], len(phrases)
    )


def _get_preceding_tokens(
    phrases: np.ndarray, sources: np.ndarray, starts: np.ndarray, whole_tokens: bool
) -> list[str | None]:
    """Return the token preceding each start offset, scanning each long phrase only once."""
    has_long_prefix = starts > _SHORT_TOKEN
    short_prefixes = zip(phrases, (starts * ~has_long_prefix).tolist())
    tokens = [
        (phrase[:start].rsplit(None, 1) or [None])[-1]
        for phrase, start in short_prefixes
    ]

    long_indices = np.flatnonzero(has_long_prefix)
    source = None
    pos = 0
    tail = ""
    for i in long_indices[np.lexsort((starts[long_indices], sources[long_indices]))]:
        if sources[i] != source:
            source, pos, tail = sources[i], 0, ""
        elif len(tail) > _SHORT_TOKEN and not whole_tokens:
            tail = _shorten_token(tail)
        tail = tail + phrases[i][pos : starts[i]]
        pos = starts[i]
        if words := tail.rsplit(None, 1):
            tokens[i], tail = words[-1], words[-1] + " " * tail[-1].isspace()
    return tokens


def _shorten_token(token: str) -> str:
    """Shorten a token, preserving its first negation cue regardless of what is appended later."""
    cleaned = _PUNCTUATION.sub("", token)
    negator = _COMPLETE_NEGATOR.search(cleaned)
    last_word = _PARTIAL_WORD.match(cleaned[::-1])[0][::-1]
    # Keep a trailing backslash (it may start a literal escape sequence) or space (it ends the token).
    return f"{negator[1] if negator else ''}-{last_word}{token[-1] * token.endswith(('\\', ' '))}"


def _regroup_by_text(
    phrase_matches: pa.ListArray, phrases: _Substrings, texts: int
) -> pa.ListArray:
    """Regroup per-phrase matches by source text and compute text-relative offsets."""
    text, position, tokens_before, chars_after = phrase_matches.flatten().flatten()
    phrase_idx = phrase_matches.value_parent_indices().to_numpy()
    begin = phrases.begin[phrase_idx] + position.to_numpy()
    int_fields = (
        begin,
        begin + pc.utf8_length(text).to_numpy(),
        phrases.number[phrase_idx],
        position,
    )
    fields = [
        text,
        *(pc.cast(field, pa.int32()) for field in int_fields),
        tokens_before,
        chars_after,
    ]
    spans = pa.StructArray.from_arrays(fields, SPAN_TYPE.names)
    return _group_into_lists(spans, phrases.source[phrase_idx], texts)


def _split_on_matches(
    texts: pa.Array, use_arrow: np.ndarray, search: _SearchPatterns, gaps: bool = False
) -> _Substrings:
    """Return the non-empty matches in the texts, or the gaps around them if ``gaps`` is set.

    Texts selected by ``use_arrow`` are split with Arrow, and the rest with ``re``.
    """
    fallback_splits = [
        _cut_one(text, search) for text in texts.filter(~use_arrow).to_pylist()
    ]
    splits = pa.array(fallback_splits, pa.list_(pa.string()))
    if use_arrow.any():
        replacement = rf"{_SENTINEL}\0{_SENTINEL}"
        delimited = pc.replace_substring_regex(
            texts.filter(use_arrow), f"(?i){search.fast}", replacement
        )
        input_order = (
            np.where(
                use_arrow, len(splits) + np.cumsum(use_arrow), np.cumsum(~use_arrow)
            )
            - 1
        )
        splits = pa.concat_arrays(
            [splits, pc.split_pattern(delimited, _SENTINEL)]
        ).take(input_order)

    segments = splits.flatten()
    source = splits.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(segments).to_numpy()
    first_idx = splits.offsets.to_numpy()[source]
    ordinal, is_match = np.divmod(np.arange(len(segments)) - first_idx, 2)
    begin = np.cumsum(lengths) - lengths
    selected = np.flatnonzero(1 - is_match if gaps else is_match * lengths)
    return _Substrings(
        segments.take(selected),
        source[selected],
        ordinal[selected] + 1,
        (begin - begin[first_idx])[selected],
    )


def _cut_one(text: str, search: _SearchPatterns) -> list[str]:
    """Split one text into alternating gaps and matches using ``re``."""
    use_finditer = not search.barred and not search.resumed
    matches = (
        search.exact.finditer(text) if use_finditer else _search_stepwise(text, search)
    )
    boundaries = [
        0,
        *(offset for match in matches for offset in match.span()),
        len(text),
    ]
    return [text[begin:end] for begin, end in zip(boundaries, boundaries[1:])]


def _search_stepwise(text: str, search: _SearchPatterns) -> Iterator[re.Match]:
    exclusions = search.barred.finditer(text) if search.barred else ()
    excluded_until = {
        offset: exclusion.end()
        for exclusion in exclusions
        for offset in range(*exclusion.span())
    }
    pos = failed_until = 0
    while pos < len(text):
        match = None
        if (
            search.resumed
            and pos >= failed_until
            and not (match := search.resumed.match(text, pos))
        ):
            # A pattern that consumes a whole run of letters and fails will fail anywhere in that run.
            failed_until = _LETTERS.match(text, pos).end()
        if not (match := match or search.exact.search(text, pos)):
            return
        if match.start() not in excluded_until:
            yield match
        pos = excluded_until.get(match.start(), max(match.end(), match.start() + 1))


def _contains_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _to_object_array(texts: pa.Array) -> np.ndarray:
    return texts.to_numpy(zero_copy_only=False)


def _group_into_lists(
    values: pa.Array, sorted_parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(sorted_parent_indices, minlength=num_lists))]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
