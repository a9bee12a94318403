"""Test prefix-optimized regexes against the original patterns on synthetic text."""

from __future__ import annotations

import random

from notespan.functions.advice_words import LEXICON
from notespan.functions.openings import (
    split_alternatives,
    alternation_by_first_letter,
    with_prefix_guard,
)
from notespan.functions.regex import all_matches, regex, whole_words


def generate_notes_df(spark, fragments: list[str]):
    rng = random.Random(4)
    texts = [("".join(rng.choices(fragments, k=12)),) for _ in range(2000)]
    return spark.createDataFrame(texts, "note string")


def test_prefix_guard_preserves_matches(spark):
    patterns = [
        whole_words("rul", r"(right|rt)\W*(upper|ap(ex|ical))"),
        r"kidney|sple[en]|(?<!no\s)invad\w*",
        r"\.\s|(?:lungs|heart):",
        r"(sub)?solid|[0-9]{1,2} ?mm\z",
        r"×|x*",
    ]
    words = "RUL rt Right upper APEX Kidney ſpleen İnvades no lungs: sub solid 4 mm ×"
    notes_df = generate_notes_df(
        spark, [*words.split(), " ", " ", ".", "\n", "\x1c", "\xa0", "📌"]
    )
    for pattern in patterns:
        matches_df = notes_df.selectExpr(
            *(all_matches("note", p) for p in (pattern, with_prefix_guard(pattern)))
        )
        expected, actual = zip(*matches_df.collect())
        assert actual == expected and any(expected)


def test_alternation_by_first_letter_preserves_precedence(spark):
    assert split_alternatives(r"a(b|c)|[|(]|\|") == ["a(b|c)", "[|(]", r"\|"]
    alternation = "|".join(pattern for _, pattern in LEXICON)
    words = (
        "3 six months ago old pet ct isn't é not be due to esophagus rul follow up nor"
    )
    notes_df = generate_notes_df(
        spark, [f"{word} " for word in words.split()] + ["é", "n't"]
    )
    patterns = (
        regex(p, any_case=False)
        for p in (
            alternation,
            alternation_by_first_letter(split_alternatives(alternation)),
        )
    )
    matches_df = notes_df.selectExpr(
        *(f"regexp_extract_all(note, {pattern}, 0)" for pattern in patterns)
    )
    expected, actual = zip(*matches_df.collect())
    assert actual == expected and any(expected)
