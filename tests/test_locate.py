"""Test the locator against Python's ``re`` on generated text and pathological inputs.

All texts built by these tests are synthetic.
"""

from __future__ import annotations

import random
import re
import subprocess
import sys
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from notespan import extract_findings, vocabulary
from notespan.analytics.facts import SEVERITY
from notespan.functions import locate as locating
from notespan.functions.clinical import CLINICAL_CATEGORIES
from notespan.functions.locate import PLAIN_TEXT, make_locator_udf
from notespan.functions.rules import negation_cue
from notespan.vocabulary import (
    CATEGORIES,
    FOLLOWUP_TIME,
    LOCATION,
    NEGATORS,
    RADS,
    SIZE,
    Category,
)
from tests.brute import text as rules
from tests.support import create_df, report

FRAGMENTS = [
    *"no new mass nodule lobe left solid sub axial small mm cm x to range year two ct rul".split(),
    *"lung rads LR category modifier 4A 12 0.5 2019 - . , : ( [ _ \\n".split(),
    *[
        " ",
        " ",
        " ",
        ". ",
        "\n",
        "\r\n",
        " ",
        "\x01",
        "\x0b",
        "\x1c",
        "é",
        "³",
        "٣",
        "ſ",
        "×",
        "📌",
    ],
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)

# Regex syntax that the fast engine does not support, interprets differently, or must preserve
# when rewriting a pattern.
UNUSUAL_PATTERNS = [
    r"x*",
    r"x*?",
    r"|new",
    r"\b",
    r"^\w+",
    r"\w+$",
    r"\w\Z",
    r"\B\w",
    r"m{,2}c",
    r"(\w)\1",
    r"\w+(?= )",
    r"(?<!no )new(?! mass|,)",
    r"(?<!^)new",
    r"(?![a-m])\w+",
    r"(?!(?!n))\w+",
    r"[(?!n)]o",
    r"\(?!?no\)?",
    r"(?s)mm.cm",
    r"(?-i:LR)\S+",
    r"(?x) new \s mass",
    r"[^\x00-\x7f]",
    r"\W\s",
]


def expected_spans(pattern, text, whole_note=False, first_copy=False):
    for s in (
        rules.find_in_text(pattern, text)
        if whole_note
        else rules.find_in_phrases(pattern, text)
    ):
        offset = s.begin - s.phrase.begin
        shift = text.find(s.phrase.text) - s.phrase.begin if first_copy else 0
        tokens = s.phrase.text[
            : s.phrase.text.find(s.text) if first_copy else offset
        ].split()
        context = tokens[-1] if tokens else None, s.phrase.text[offset + len(s.text) :][
            :1
        ]
        context = (None, None) if whole_note else context
        yield s.text, s.begin + shift, s.end + shift, s.phrase.no, offset, *context


def locate(categories, batch, **options):
    results = (
        make_locator_udf(categories, **options)
        .func(pa.array(batch, pa.string()))
        .to_pylist()
    )
    return [
        {name: [tuple(s.values()) for s in spans] for name, spans in r.items()}
        for r in results
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(texts, st.booleans())
def test_built_in_categories_match_reference_patterns(batch, first_copy):
    categories = [*CATEGORIES, *CLINICAL_CATEGORIES]
    for text, matches in zip(
        batch, locate(categories, batch, first_copy=first_copy), strict=True
    ):
        for c in categories:
            reference_pattern = rules.PATTERNS.get(c.name, c.pattern)
            assert matches[c.name] == list(
                expected_spans(reference_pattern, text, c.whole_note, first_copy)
            )


@settings(max_examples=150, deadline=None, database=None)
@given(texts, st.booleans())
def test_unusual_patterns_follow_python_regex_semantics(batch, whole_note):
    categories = [
        Category(pattern, pattern, whole_note) for pattern in UNUSUAL_PATTERNS
    ]
    for text, matches in zip(batch, locate(categories, batch), strict=True):
        assert matches == {
            p: list(expected_spans(p, text, whole_note)) for p in UNUSUAL_PATTERNS
        }


def test_size_and_location_fast_paths_match_reference_patterns():
    rng = random.Random(2)
    fragments = ["lobe", "a", "1", " ", "-", ".", "mm", "x", "axial", "\n", "é"]
    batch = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(20_000)
    ]
    for text, matches in zip(batch, locate([SIZE, LOCATION], batch), strict=True):
        assert matches == {
            name: list(expected_spans(rules.PATTERNS[name], text)) for name in matches
        }


@pytest.mark.parametrize(
    "category, fragments",
    [
        (SIZE, "small|range|to|medial|m|c|x|12|.|-| |  "),
        (FOLLOWUP_TIME, "1|23| |  |-|to|a|months|year|ten"),
        (RADS, "lung-rads|lr| |  |:|-|score|of|category|modifier|4|very|[2019]"),
    ],
)
def test_optimized_patterns_match_reference_patterns(category, fragments):
    rng = random.Random(3)
    reference_pattern = rules.PATTERNS[category.name]
    batch = [
        "é" + "".join(rng.choices(fragments.split("|"), k=12)) for _ in range(20_000)
    ]
    for text, matches in zip(batch, locate([category], batch), strict=True):
        assert matches[category.name] == list(
            expected_spans(reference_pattern, text, category.whole_note)
        )


@pytest.mark.parametrize("by_group", [False, True])
def test_large_batch_is_searched_in_bounded_slices(monkeypatch, by_group):
    slice_bytes = []

    class BatchSpy(locating._Batch):
        def __init__(self, texts, *options):
            slice_bytes.append(texts.nbytes)
            super().__init__(texts, *options)

    monkeypatch.setattr(locating, "_Batch", BatchSpy)
    group_udf = locating.make_group_locator_udf(
        [vocabulary.SIZE_TERM_GROUP], pa.array([0, 1]), ["note"]
    )
    search = (group_udf if by_group else make_locator_udf([SIZE])).func
    notes = [None, "", "é 3 mm nodule", f"{'Clear, ' * 1000}. A 4 cm mass"]
    baseline = search(pa.array(notes)).to_pylist()
    assert search(pa.array(notes * 2000)).to_pylist() == baseline * 2000
    assert max(slice_bytes) < 5_000_000 and sum(slice_bytes) > 14_000_000


def test_long_character_runs_do_not_stall_either_regex_engine(spark):
    runs = [
        prefix + char * 100_000
        for prefix in ("Lung-RADS", "doubling", "3")
        for char in " am9"
    ]
    texts = [f"{accent} {run}? Lung-RADS 4A" for accent in ("", "é") for run in runs]
    reports_df = create_df(
        spark, [report(n, f"Lung mass {text}") for n, text in enumerate(texts)]
    )
    start_time = time.perf_counter()
    assert extract_findings(reports_df).where(
        "worst_lungrad LIKE '%4A%'"
    ).count() == len(texts)
    assert reports_df.where(f"{SEVERITY.sql} = 5").count() == len(texts)
    assert time.perf_counter() - start_time < 60


@pytest.mark.parametrize("first_copy", [False, True])
@pytest.mark.parametrize("accent", ["", "é"])
def test_token_with_many_size_matches_is_not_rescanned(accent, first_copy):
    prefix = f"{accent} nodule "
    start_time = time.process_time()
    (matches,) = locate([SIZE], [prefix + "smalla" * 20_000], first_copy=first_copy)
    assert time.process_time() - start_time < 1
    offsets = range(len(prefix), len(prefix) + 120_000, 6)
    assert [span[:3] for span in matches["size"]] == [
        ("small", start, start + 5) for start in offsets
    ]
    assert max(len(span[5]) for span in matches["size"]) < 300


def test_shortened_tokens_yield_same_negation_cues_as_full_tokens(spark, monkeypatch):
    monkeypatch.setattr("notespan.functions.locate._SHORT_TOKEN", 3)
    rng = random.Random(4)
    fragments = [*"nnoot.\\\\--(éN", "with", "out", "denies", "a" * 9, " "]
    batch = ["".join(rng.choices(fragments, k=16)) for _ in range(4000)]
    locator_udf = make_locator_udf(
        [
            Category(name, r"[ot( ]|n(?=n)", whole_tokens=name == "a")
            for name in ("a", "b")
        ]
    )
    matches_df = spark.createDataFrame(pa.table({"text": batch})).select(
        locator_udf("text").alias("found")
    )
    pairs_df = matches_df.selectExpr("inline(arrays_zip(found.a, found.b))")
    cues = (negation_cue(f"{name}.token_before") for name in "ab")
    rows = set(pairs_df.selectExpr("a.token_before != b.token_before", *cues).collect())
    assert all(full_cue == shortened_cue for _, full_cue, shortened_cue in rows)
    assert {cue for differs, cue, _ in rows if differs} == {None, *NEGATORS}


def test_plain_text_character_classes_agree_in_unicode_and_ascii_modes():
    characters = pa.array(
        [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF]
    )
    plain_text = "".join(
        characters.filter(pc.match_substring_regex(characters, PLAIN_TEXT)).to_pylist()
    )
    for char_class in (r"\w", r"\s", r"\d", "(?i)[a-z]"):
        assert re.findall(char_class, plain_text) == re.findall(
            char_class, plain_text, re.ASCII
        )


def test_typical_text_does_not_use_fallback_engine(monkeypatch):
    monkeypatch.delattr("notespan.functions.locate._cut_one")
    text = "New 5 × 4 mm solid mass – left upper lobe.\r\nLung-RADS: 3. Recommend F/U CT in 1 year"
    (matches,) = locate([*CATEGORIES, *CLINICAL_CATEGORIES], [text])
    assert all(matches[category.name] for category in CATEGORIES)


def test_pickled_locator_runs_without_package_installed(tmp_path):
    worker_script = """
import pickle, sys, pyarrow
sys.modules["notespan"] = None
locate = pickle.load(sys.stdin.buffer)
print(locate(pyarrow.array(["é new"]))[0]["prog"][0]["match_text"])
"""
    pickled = cloudpickle.dumps(make_locator_udf(CATEGORIES).func)
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled, cwd=tmp_path
    )
    assert output.strip() == b"new"


def test_sliced_batch_returns_same_spans():
    batch = pa.array(
        ["New. 5 mm mass", None, "é new lobe", "No new"], pa.large_string()
    )
    search = make_locator_udf(CATEGORIES).func
    assert search(batch.slice(2)).to_pylist() == search(batch).to_pylist()[2:]


@pytest.mark.parametrize("accent", ["", "é"])
@pytest.mark.parametrize(
    "filler",
    ["9f" * 50_000, "axial " + "a 5 mm mass and " * 6000, "Clear. " * 100_000],
    ids=len,
)
def test_long_tokens_lines_and_texts_are_fully_searched_within_time_limit(
    accent, filler
):
    text = f"{accent} {filler} then a 7 mm nodule in the left lower lobe"
    start_time = time.process_time()
    (matches,) = locate(CATEGORIES, [text])
    assert time.process_time() - start_time < 10
    assert matches["size"][-1][0] == "7 mm"
    assert matches["loc"][-1][:3] == ("left lower lobe", len(text) - 15, len(text))
