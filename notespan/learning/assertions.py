"""Assertion status classification for nodule mentions, trained on labelled sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame

from notespan.analytics.facts import map_note_types
from notespan.columns import TEXTS
from notespan.functions.sql import let, literal, is_in, struct
from notespan.functions.text import phrases
from notespan.learning.classifier import (
    Classifier,
    is_held_out,
    with_hashed_tokens,
    word_tokens,
)
from notespan.operators.current import Fact, current_facts
from notespan.operators.spans import raw_matches_column
from notespan.vocabulary import MENTION

ASSERTIONS = ("present", "absent", "uncertain", "historical")


def _term_sentences(note: str) -> str:
    sentence = struct(
        origin=literal(note), phrase_no="n", phrase_text="element_at(sentences, n)"
    )
    phrase_numbers = (
        f"array_distinct({raw_matches_column(note)}.{MENTION.name}.phrase_no)"
    )
    return let(
        "sentences",
        phrases(TEXTS[note]),
        f"transform({phrase_numbers}, n -> {sentence})",
    )


_SENTENCES = Fact(
    "sentences", f"concat({map_note_types(_term_sentences)})", raw=(MENTION,)
)


def predict_assertions(labels: DataFrame, reports: DataFrame) -> DataFrame:
    """Classify each sentence that mentions a nodule as present, absent, uncertain or historical.

    Unigram and bigram features catch cases that the single-word negation check misses, such as
    "A mass is not seen". The result contains sentences from current lung reports (``origin`` imp
    or rep) and the labelled holdout sentences for model evaluation (``origin`` held_out).
    """
    valid_labels = labels.where(
        f"phrase_text IS NOT NULL AND {is_in('assertion_label', ASSERTIONS)}"
    )
    labelled = valid_labels.selectExpr(
        "'held_out' AS origin",
        "label_id AS item_id",
        "0 AS phrase_no",
        "assertion_label AS truth",
        "phrase_text",
    )
    train_df = _with_hashed_features(labelled.where(f"NOT {is_held_out('item_id')}"))
    classifier = Classifier(train_df, ASSERTIONS)

    report_sentences = current_facts(reports, _SENTENCES).selectExpr(
        "report_sid AS item_id", "inline(sentences)"
    )
    inference_df = labelled.where(is_held_out("item_id")).unionByName(
        report_sentences, allowMissingColumns=True
    )
    predictions = classifier.predict(_with_hashed_features(inference_df))
    return predictions.select("origin", "item_id", "phrase_no", "truth", "predicted")


def _with_hashed_features(sentences: DataFrame) -> DataFrame:
    return with_hashed_tokens(
        sentences.selectExpr("*", f"{word_tokens('phrase_text')} AS tokens")
    )
