"""Encode a text column as token ids, with a cache so each distinct word is tokenized only once."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from notespan.llm import arrays
from notespan.llm.words import CASE_SENSITIVE, Words, concat_text_bytes, decode_texts

_DEFAULT_TOKENIZER = "word_bpe_49k.json"

# With one tokenizer call per word, a third of the time would be call overhead. Words are encoded in
# batches instead, each followed by this delimiter.
_DIVIDER, _WORDS_PER_RUN = "~", 100

_SLOT_BITS = 23

_WHITESPACE_PROBE = " It's  3.5\tmiles,\r\n\nor\vso\f(naïve) "

# A plain word is Latin, Greek or Cyrillic letters with an optional trailing period or comma. Its fast
# path uses a translation table to skip normalization and pre-tokenization (over half of the runtime).
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PLAIN_ENDINGS = ".,"
_PLAIN_PROBES = ("Tokenized,", "xqzjk.", "camelCASE", "a")


def load_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the word BPE tokenizer in ``$TOKENIZER_DIR``.

    The contents are shipped to the tasks, so the file only needs to exist on the driver.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    ).read_text("utf-8")


class Encoder:
    """Caching encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    Words are cached if a probe text shows that the tokenizer drops whitespace and never merges
    across it. Otherwise, texts are tokenized whole. Nulls are treated as empty strings.

    Args:
        tokenizer_json: The contents of a tokenizer file.
        remembered_words: Cache size limit in words. Exceeding it clears the cache to bound memory.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 2_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._divider = self._ids_of(_DIVIDER)
        per_word_ids = [
            token_id
            for word in _WHITESPACE_PROBE.split()
            for token_id in self._ids_of(word)
        ]
        self._splits_at_spaces = len(
            self._divider
        ) == 1 and per_word_ids == self._ids_of(_WHITESPACE_PROBE)
        self._model = self._tokenizer.model
        letters = _find_plain_letters(self._tokenizer)
        punctuation = {char: f" {char}" for char in _PLAIN_ENDINGS}
        self._plain_word = f"^[{''.join(letters)}]+[{_PLAIN_ENDINGS}]?$"
        self._spellings = str.maketrans(letters | punctuation | {"\n": "\n"})
        self._takes_plain = bool(letters) and (
            self._plain_ids(pa.array(_PLAIN_PROBES)).to_pylist()
            == list(map(self._ids_of, _PLAIN_PROBES))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._splits_at_spaces:
            return arrays.to_list_array(
                *_flatten_ids(map(self._ids_of, decode_texts(texts)))
            )
        if self._words.count > self._remembered_words:
            self._forget()

        words = Words(texts, CASE_SENSITIVE)
        values = words.values()
        slots = (words.hashes() >> (64 - _SLOT_BITS)).view(np.int64)
        # Hash slots can collide, so confirm each cache hit by comparing the word's bytes.
        cache_indices = self._slots.take(slots)
        cached_words = arrays.to_binary_array(*self._words.content()).take(
            cache_indices
        )
        misses = (
            pc.indices_nonzero(pc.not_equal(cached_words, values))
            .to_numpy()
            .view(np.int64)
        )

        new_words = values.take(misses).dictionary_encode()
        self._slots[slots[misses]] = cache_indices[misses] = self._learn(
            new_words.dictionary
        )[new_words.indices]

        token_ids, offsets = self._ids.content()
        starts = offsets.take(cache_indices)
        sizes = offsets[1:].take(cache_indices) - starts
        tokens_per_text = np.diff(arrays.sizes_to_offsets(sizes).take(words.bounds))
        return arrays.to_list_array(
            token_ids.take(arrays.concat_ranges(starts, sizes)), tokens_per_text
        )

    def _forget(self) -> None:
        self._words, self._ids = _SequenceBuffer(np.uint8), _SequenceBuffer(np.int32)
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache distinct words, and return their cache indices."""
        is_plain = np.zeros(len(words), bool)
        if self._takes_plain:
            is_plain[:] = pc.match_substring_regex(
                words.view(pa.large_string()), self._plain_word
            )
        order = np.argsort(~is_plain, kind="stable")
        n_plain = is_plain.sum()
        cache_indices = self._words.count + np.argsort(order)
        words = words.take(order)
        word_bytes, offsets = concat_text_bytes(words)
        self._words.add(np.frombuffer(word_bytes, np.uint8), np.diff(offsets))

        if n_plain:
            token_ids = self._plain_ids(words[:n_plain])
            self._ids.add(
                token_ids.values.to_numpy(), token_ids.value_lengths().to_numpy()
            )
        for batch in itertools.batched(decode_texts(words[n_plain:]), _WORDS_PER_RUN):
            self._ids.add(*self._run(batch))
        return cache_indices

    def _plain_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode one or more plain words, tokenizing each distinct word or punctuation mark once."""
        normalized = (
            concat_text_bytes(words, b"\n")[0].decode().translate(self._spellings)
        )
        pieces = pc.split_pattern(normalized.splitlines(), " ")
        dict_encoded = pieces.values.dictionary_encode()
        tokenized_pieces = map(
            self._model.tokenize, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids_by_piece = arrays.to_list_array(
            *_flatten_ids([token.id for token in tokens] for tokens in tokenized_pieces)
        )
        token_ids = ids_by_piece.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(pieces.offsets), token_ids.values
        )

    def _run(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = np.array(self._ids_of(f" {_DIVIDER} ".join([*words, ""])), np.int32)
        delimiter_positions = np.flatnonzero(token_ids == self._divider[0])
        if len(delimiter_positions) != len(words):
            return _flatten_ids(map(self._ids_of, words))
        return (
            token_ids[token_ids != self._divider[0]],
            np.diff(delimiter_positions, prepend=-1) - 1,
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _find_plain_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter eligible for the fast path to its normalized form.

    A letter is eligible if it does not split a word and normalizes the same way at either end of it.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    # Calling the model directly would miss added tokens inside a plain word.
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if pre_tokenizer is None or not all(
        token.strip(_LETTERS + _PLAIN_ENDINGS) for token in added_tokens
    ):
        return {}
    letters = {}
    for letter in _LETTERS:
        probe = f"{letter}a{letter}"
        normalized = probe if normalizer is None else normalizer.normalize_str(probe)
        pieces = [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        if len(pieces) == 1 and (match := re.fullmatch(r"(\S+)a\1", pieces[0])):
            letters[letter] = match[1]
    return letters


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the length of each input list."""
    token_ids, sizes = [], []
    for id_list in id_lists:
        token_ids += id_list
        sizes.append(len(id_list))
    return np.array(token_ids, np.int32), np.array(sizes, np.int64)


class _SequenceBuffer:
    """Stores sequences in one contiguous buffer that grows by doubling. Sequence 0 is empty."""

    def __init__(self, dtype: type) -> None:
        self._values = np.zeros(0, dtype)
        self._bounds = np.zeros(2, np.int64)
        self.count = 1

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        write_offset = self._bounds[self.count]
        self._values = self._put(self._values, write_offset, values)
        self._bounds = self._put(
            self._bounds, self.count + 1, write_offset + np.cumsum(sizes)
        )
        self.count += len(sizes)

    def content(self) -> tuple[np.ndarray, np.ndarray]:
        return self._values, self._bounds[: self.count + 1]

    @staticmethod
    def _put(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
        if offset + len(values) > len(buffer):
            existing = buffer[:offset]
            buffer = np.empty(2 * (offset + len(values)), buffer.dtype)
            buffer[:offset] = existing
        buffer[offset : offset + len(values)] = values
        return buffer
