"""Tests for the token store: parity with the tokenizer, file layout, and selective reads."""

from __future__ import annotations

import os
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from notespan.llm import jobs
from notespan.llm.encoding import Encoder, load_tokenizer
from notespan.llm.token_store import StorageLayout, TokenStore
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_words, read_rows

FRAGMENTS = [
    "the",
    "It's",
    *".,A ",
    "\n",
    " ",
    "~",
    "e",
    "́",
    "ΟΣ",
    "İ",
    "42",
    "<|endoftext|>",
]


def build_reference_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer_json = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer_json, remembered_words=100)
    reference_encode = build_reference_encoder(tokenizer_json)
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
    ).map("".join)

    @given(st.lists(st.none() | text_strategy, min_size=1))
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_non_ascii_words_skip_normalization_and_pre_tokenization(monkeypatch):
    text = "Größe, naïve. AÑO Łódź, ΟΔΟΣ οδός. Привет, größe"
    encoder = Encoder(load_tokenizer())
    monkeypatch.setattr(encoder, "_ids_of", pytest.fail)
    assert encoder.encode(pa.array([text])).to_pylist() == [
        build_reference_encoder(load_tokenizer())(text)
    ]


@pytest.mark.parametrize(
    "kind", ["as it is", "cased", "no accents", "by script", "added word"]
)
def test_encoder_matches_tokenizer_across_unicode_characters(kind):
    tokenizer = Tokenizer.from_str(load_tokenizer())
    if kind in ("cased", "no accents"):
        tokenizer.normalizer = normalizers.BertNormalizer(
            lowercase=kind == "no accents"
        )
    elif kind == "by script":
        steps = [
            pre_tokenizers.Split(Regex(r"\p{Greek}+"), "isolated"),
            *tokenizer.pre_tokenizer,
        ]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    elif kind == "added word":
        tokenizer.add_tokens(["café"])
    rng = random.Random(12)
    characters = list(map(chr, range(0x600)))
    words = [
        f"{c} {c}, e{c}. {c}{c}X {''.join(rng.choices(characters, k=3))}"
        for c in characters
    ]
    # The last text is synthetic and deliberately invalid UTF-8.
    texts = [
        *map(str.encode, words),
        "Cafés, é,. , é.é".encode(),
        b"",
        None,
        b"caf\xc3 \xc1\xa1b",
    ]
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(texts).view(pa.string()))
    reference_encode = build_reference_encoder(tokenizer.to_str())
    assert encoded.to_pylist() == [
        reference_encode((t or b"").decode(errors="replace")) for t in texts
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    rng = random.Random(11)
    texts = [
        *(
            " ".join(generate_words(rng, word_count))
            for word_count in [40] * 1500 + [30_000]
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    store = TokenStore(spark, str(tmp_path_factory.mktemp("store")))
    layout = StorageLayout(
        request.param, row_group_bytes=16 << 10, page_bytes=2 << 10, page_rows=8
    )
    store.write(create_df(spark, rows), load_tokenizer(), 2, layout)
    reference_encode = build_reference_encoder(load_tokenizer())
    return (
        store,
        layout,
        [(doc_id, [*reference_encode(text), 2]) for doc_id, text in sorted(rows)],
    )


def test_files_store_tokens_in_order_with_configured_layout(written):
    store, layout, expected = written
    file_names = sorted(
        n for n in os.listdir(f"{store.path}/tokens") if n.endswith(".parquet")
    )
    files = [pq.ParquetFile(f"{store.path}/tokens/{name}") for name in file_names]
    stored = [
        (row["doc_id"], row["token_ids"]) for f in files for row in f.read().to_pylist()
    ]
    assert stored == expected
    assert sum(file.num_row_groups for file in files) > len(files)
    token_column = files[0].metadata.row_group(0).column(4)
    encoding = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        layout.encoding
    ]
    assert (
        encoding in token_column.encodings
        and token_column.has_column_index
        and token_column.has_offset_index
    )


def test_metadata_read_prunes_token_ids_and_pushes_down_filter(written):
    store, _, expected = written
    metadata_df = (
        store.read().where(f"doc_id = {expected[700][0]}").select("start", "n_tokens")
    )
    assert metadata_df.collect() == [
        (sum(len(ids) for _, ids in expected[:700]), len(expected[700][1]))
    ]
    plan = metadata_df._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan and "EqualTo(doc_id" in plan


@pytest.mark.parametrize(
    "begin, end", [(0, 1), (77, 77), (1_000, 250_000), (300_000, 10**12)]
)
def test_read_range_returns_token_stream_slice(written, begin, end):
    store, _, expected = written
    rows = store.read_range(begin, end).orderBy("start").collect()
    stream = [token for _, ids in expected for token in ids]
    assert [token for row in rows for token in row.token_ids] == stream[begin:end]


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [(5, "a b", 0, 0), (5, "a b", 0, 0), (None, None, 0, 0), (1, "c", 0, 0)]
    tokens_df = jobs.stored_tokens(
        create_df(spark, rows, "doc_id int, text string, start int, tie int")
    )
    actual = tokens_df.orderBy("start").select("doc_id", "start", "n_tokens").collect()
    assert actual == [(None, 0, 1), (1, 1, 2), (5, 3, 3), (5, 6, 3)]


def test_empty_corpus_returns_no_rows(spark):
    assert jobs.stored_tokens(create_df(spark, [])).collect() == []


def test_job_matches_sequential_encoding(spark, folder):
    reference_encode = build_reference_encoder(load_tokenizer())
    start = 0
    expected = []
    for row in sorted(read_rows(folder, "documents"), key=lambda row: row["doc_id"]):
        ids = [*reference_encode(row["text"]), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert sorted(jobs.token_output(spark, folder).collect()) == expected
