"""Tests for row-level SQL functions against hand-computed results. All texts are synthetic."""

from __future__ import annotations

import pytest

from notespan.analytics.nodules import extract_measurements, extract_nodule_records
from notespan.functions import advice, rads, text
from notespan.functions.sql import literal
from tests.support import create_df, report, collect_dicts, collect_tuples


def evaluate_expression(spark, expression: str, schema: str, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize(
    "value", ["", "it's", "''", "a\\", "${spark.master}", '"\n\u0001📌']
)
def test_sql_literal_round_trips_special_characters(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_statements_map_to_first_matching_class(spark):
    expected_classes = {
        "Lung-RADS 0": "0",
        "LR 9: INCOMPLETE": "0",
        "Lung-RADS 1": "1",
        "Lung-RADS 3 negative": "1",
        "Lung-RADS 3 benign": "2",
        "probably benign": "3",
        "probably  benign": "2",
        "LUNG-RADS MODIFIER: S": "S",
        "LUNG-RADS MODIFIER: s": "OTHER",
        "Significant incidental finding": "S",
        "Lung-RADS 4A": "4A",
        "LR 4B: SUSPICIOUS": "4A",
        "LR 4B: VERY": "4B",
        "very suspicious": "4B",
        "LR 4X: SUSPICIOUS WITH ADDITIONAL FEATURES": "4X",
        "Lung-RADS 4a": "OTHER",
        "Lung-RADS 4": "OTHER",
        "Lung-RADS:2": "OTHER",
        "Lung-RADS (v1.1) 3": "3",
    }
    actual = evaluate_expression(
        spark, rads.severity_to_class(rads.severity("s")), "s string", expected_classes
    )
    assert dict(zip(expected_classes, actual)) == expected_classes


def test_impression_severity_takes_precedence_over_body(spark):
    cases = [
        (["Lung-RADS 2", "Lung-RADS 4B", "Lung-RADS 0"], [], "LUNGRADS 4B: SUSPICIOUS"),
        (["Lung-RADS modifier S", "Lung-RADS 0"], [], "LUNGRADS 0: INCOMPLETE"),
        (["Lung-RADS 4"], ["Lung-RADS 4X"], "OTHER"),
        ([], ["Lung-RADS 3"], "LUNGRADS 3: PROBABLY BENIGN"),
        ([], [], None),
    ]
    label_expr = rads.severity_to_label(rads.report_severity("a", "b"))
    schema = "a array<string>, b array<string>, expected string"
    assert evaluate_expression(spark, label_expr, schema, cases) == [
        case[-1] for case in cases
    ]


def test_rads_functions_compose_on_any_text_column(spark):
    label_expr = rads.severity_to_label(rads.max_severity(rads.statements("addendum")))
    texts = ["Was Lung-RADS 2. Now LR 3: probably benign. Lung-RADS 2022 4X", None]
    assert evaluate_expression(spark, label_expr, "addendum string", texts) == [
        "LUNGRADS 3: PROBABLY BENIGN",
        None,
    ]


def test_only_exact_variant_codes_are_normalized(spark):
    unmatched_codes = [
        None,
        "",
        "LUNGRADS 4A: SUSPICIOUS NODULE ",
        "lungrads 4a: suspicious nodule",
    ]
    code_lists = [None, unmatched_codes, list(rads.VARIANT_CODES)]
    canonical_labels = [
        c.label for c in rads.RADS_CLASSES if c.name in ("2", "3", "4A", "4B", "4X")
    ]
    normalized = evaluate_expression(
        spark, rads.normalized_codes("c"), "c array<string>", code_lists
    )
    assert normalized == [[], unmatched_codes, canonical_labels]


def test_code_agreement_flag_covers_all_outcomes(spark):
    cases = [
        (None, None, 0),
        (None, [None, "LUNG-RADS 1"], 0),
        (None, [None, "lungrads 1"], 1),
        (5, [None, "LUNGRADS 4A: SUSPICIOUS NODULE"], 2),
        (4, ["Lungrads 3: Probably Benign Nodule"], 2),
        (-1, ["NEEDS ANOTHER VIEW"], 2),
        (5, ["LUNGRADS 4A", None], 3),
        (5, ["CHEST PAIN", None], 4),
        (5, None, 4),
    ]
    flag_expr = rads.agreement("s", rads.normalized_codes("c"))
    assert evaluate_expression(
        spark, flag_expr, "s int, c array<string>, e int", cases
    ) == [c[-1] for c in cases]


def test_parses_follow_up_intervals_to_days(spark):
    expected_days = {
        "3-6 months": 180,
        "Annual": 365,
        "6 months to a year": 365,
        "Seventeen-weeks": 119,
    }
    expected_days |= {
        "seven weeks": 49,
        "5 years": 1825,
        "64 year": None,
        "0 weeks": None,
    }
    expected_days["9" * 400 + " years"] = None
    actual = evaluate_expression(
        spark, advice.shortest_interval("array(s)"), "s string", expected_days
    )
    assert dict(zip(expected_days, actual)) == expected_days


def test_phrase_split_preserves_decimals_and_trailing_empty_strings(spark):
    actual = evaluate_expression(
        spark, text.phrases("s"), "s string", ["A 5.5 mm. B\nC. . ", "End.", None]
    )
    assert actual == [["A 5.5 mm", "B\nC", "", ""], ["End."], None]


def test_measurements_convert_exactly_to_millimetres(spark):
    sizes = [
        "1.2 cm x 8 mm",
        "4-5 mm",
        "sub-3mm",
        "0.6 CM",
        "1.1 x 2.3 cm",
        "120 mm³",
        "5 mmHg",
    ]
    rows = collect_dicts(
        extract_measurements(
            create_df(spark, [report(1, f"Tiny mass of {' or '.join(sizes)}")])
        )
    )
    assert [(row["value_count"], row["min_mm"], row["max_mm"]) for row in rows] == [
        (2, 8, 12),
        (2, 4, 5),
        (1, 3, 3),
        (1, 6, 6),
        (2, 11, 23),
    ]


def test_nodule_attributes_come_from_same_sentence_only(spark):
    body = "Left lower lobe is solid. New spiculated 9 mm subsolid mass, RIGHT-UPPER lobe. 4 mm GGO"
    assert collect_tuples(
        extract_nodule_records(create_df(spark, [report(1, "Lung", body)]))
    ) == [
        (1, "rep", 2, 9.0, "RUL", "subsolid", True, True),
        (1, "rep", 3, 4.0, "unknown", "unknown", False, False),
    ]
