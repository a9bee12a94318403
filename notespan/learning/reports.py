"""Report-level models that predict chart-review labels and Lung-RADS categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from notespan.analytics.facts import FOLLOWUP_INTERVAL, NODULES
from notespan.analytics.outcomes import REVIEW_LABELS, get_latest_review_labels
from notespan.columns import NOTE_TYPES
from notespan.functions import rads
from notespan.functions.nodules import size_band
from notespan.functions.regex import holds
from notespan.functions.sql import let, is_in
from notespan.functions.text import phrases
from notespan.learning.classifier import Classifier, is_held_out, with_hashed_tokens
from notespan.operators.current import Fact, current_facts
from notespan.operators.spans import spans
from notespan.sources.scratch import materialize
from notespan.vocabulary import (
    DESCRIPTOR,
    FOLLOWUP,
    GROUPS,
    MENTION,
    MENTION_GROUP,
    PROGRESSION,
    RADS_GROUP,
    RECOMMENDATION,
    TASK,
    get_categories,
)

CODED_CLASSES = ("1", "2", "3", "4A", "4B", "4X")

# Matches "Lung-RADS" in any spelling, or the word "LR" followed by a digit.
_RADS_MENTION_PATTERN = r"l(ung\W*rad|(?<!\wl)r\s*\d)"

_GROUPS = (*(group for group in GROUPS if group != RADS_GROUP), MENTION_GROUP)


def _finding_tokens() -> str:
    """Build feature tokens from extracted findings: location, matched text, prior word and size."""
    token_arrays = []
    for note_type in NOTE_TYPES:
        presence_tokens = (
            f"IF(size({spans(note_type, c)}) > 0, '{note_type} has {c.name}', NULL)"
            for c in get_categories(_GROUPS)
        )
        spans_sql = ", ".join(
            spans(note_type, c) for c in (MENTION, TASK, DESCRIPTOR, PROGRESSION)
        )
        token_arrays += [
            f"array({', '.join(presence_tokens)})",
            f"transform(concat({spans_sql}), s -> concat('{note_type} says ', lower(s.match_text)))",
        ]
        for category in (MENTION, RECOMMENDATION, FOLLOWUP):
            context_token = f"concat_ws(' ', lower(s.token_before), '{category.name}')"
            token_arrays.append(
                f"transform({spans(note_type, category)}, s -> {context_token})"
            )
    band_token = f"concat(IF(n.lobe = 'unknown', 'unplaced ', 'placed '), {size_band('n.size_mm')})"
    nodule_tokens = """array(band, concat(n.note_type, band), concat(n.texture, band),
        IF(n.spiculated, concat('spiculated', band), NULL),
        IF(n.progressing, concat('progressing', band), NULL))"""
    token_arrays.append(
        f"flatten(transform({NODULES.sql}, n -> {let('band', band_token, nodule_tokens)}))"
    )
    token_arrays.append(
        f"array(concat('due in ', {FOLLOWUP_INTERVAL.sql}.interval_days div 30))"
    )
    return f"array_distinct(array_compact(concat({', '.join(token_arrays)})))"


_TOKENS = Fact("tokens", _finding_tokens(), _GROUPS)


def predict_review_labels(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict the probability of each chart-review label for every current lung report.

    ``truth`` is the reviewed value, if any. Reports marked ``held_out`` are excluded from training.
    """
    examples = materialize(
        with_hashed_tokens(current_facts(reports, _TOKENS))
        .join(get_latest_review_labels(reviews), "report_sid", "left")
        .selectExpr(
            "report_sid",
            "features",
            *REVIEW_LABELS,
            f"{is_held_out('report_sid')} AS held_out",
        )
    )
    predictions = []
    for label in REVIEW_LABELS:
        label_examples = examples.withColumnRenamed(label, "truth")
        scored = Classifier(label_examples.where("NOT held_out")).estimate(
            label_examples
        )
        label_expr = f"'{label}' AS label_name"
        predictions.append(
            scored.selectExpr(
                "report_sid", label_expr, "truth", "held_out", "probability"
            )
        )
    return reduce(DataFrame.union, predictions)


def predict_rads_category(reports: DataFrame) -> DataFrame:
    """Predict a Lung-RADS category for every current lung report from its findings alone.

    The model is trained on the coded categories (``truth``) of reports that are not ``held_out``.
    Sentences that mention a score are redacted first, so it generalizes to reports without one.
    """

    def redact_scores(text: str) -> str:
        filtered_phrases = f"filter({phrases(text)}, phrase -> NOT {holds('phrase', _RADS_MENTION_PATTERN)})"
        return f"IF({holds(text, _RADS_MENTION_PATTERN)}, array_join({filtered_phrases}, '. '), {text})"

    coded_category = Fact(
        "coded", rads.severity_to_class(rads.coded_severity("diag_codes"))
    )
    report_facts = current_facts(reports, _TOKENS, coded_category, redact=redact_scores)
    examples = materialize(
        with_hashed_tokens(report_facts).selectExpr(
            "report_sid",
            f"IF({is_in('coded', CODED_CLASSES)}, coded, NULL) AS truth",
            f"{is_held_out('report_sid')} AS held_out",
            "features",
        )
    )
    classifier = Classifier(examples.where("NOT held_out"), CODED_CLASSES)
    return classifier.predict(examples).select(
        "report_sid", "truth", "held_out", "predicted"
    )
