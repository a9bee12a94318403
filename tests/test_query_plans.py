"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from notespan import Mode, extract_findings, extract_long
from notespan.analytics import cohorts, followup, nodules, quality, rads
from notespan.loading import group_tables
from notespan.operators.sequences import with_next_event, with_previous
from notespan.operators.site_groups import extract_site_spans
from notespan.sources import tables
from notespan.sources.scratch import materialize
from notespan.sources.site_patterns import load_site_patterns
from notespan.sources.tables import read_table
from tests.support import create_arrow_table, create_df, report


@pytest.fixture(scope="module")
def reports(spark, sample):
    return read_table(spark, sample.folder, "rad_reports")


def operators(df) -> list[tuple[str, str]]:
    """Return the name and details of each operator in the physical plan."""
    jvm = df.sparkSession._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(
        r"^\(\d+\) (\w+)(.*?)(?=^\(\d+\) |\Z)", plan, re.MULTILINE | re.DOTALL
    )


def get_operator_details(df, name: str) -> list[str]:
    return [details for operator, details in operators(df) if operator == name]


@pytest.mark.parametrize(
    "extract",
    [extract_findings, extract_long, lambda r: extract_findings(r, mode=Mode.AS_CODED)],
)
def test_extraction_uses_one_scan_one_udf_call_per_text_and_no_shuffle(
    reports, extract
):
    findings_df = extract(reports)
    (udf_eval,) = get_operator_details(findings_df, "ArrowEvalPython")
    assert udf_eval.count("locate(") == 2
    assert len(get_operator_details(findings_df, "Scan")) == 1
    assert not get_operator_details(findings_df, "Exchange")


def test_findings_filter_is_pushed_down_to_scan(reports):
    (scan,) = get_operator_details(
        extract_findings(reports).where("facility_id = 7"), "Scan"
    )
    assert "EqualTo(facility_id,7)" in scan


def test_unused_text_columns_are_pruned(reports):
    for df in (
        quality.audit_report_keys(reports),
        rads.normalize_diagnosis_codes(reports),
    ):
        (scan,) = get_operator_details(df, "Scan")
        assert "_text" not in scan


@pytest.mark.parametrize(
    "analysis", [rads.code_concordance, rads.code_confusion, rads.transitions]
)
def test_rads_analyses_use_no_python_udfs(reports, analysis):
    assert not any("Python" in name for name, _ in operators(analysis(reports)))


@pytest.mark.parametrize(
    "analysis",
    [rads.transitions, nodules.growth, nodules.distribution_cube, followup.due_dates],
)
def test_text_columns_are_scanned_once_and_never_shuffled(reports, analysis):
    df = analysis(reports)
    assert len(get_operator_details(df, "Scan")) == 1
    assert not any(
        "_text" in exchange for exchange in get_operator_details(df, "Exchange")
    )


def test_reports_are_partially_deduplicated_before_shuffle(reports):
    limits = get_operator_details(nodules.dominant(reports), "WindowGroupLimit")
    assert any("Partial" in limit for limit in limits)


def test_small_lookup_table_adds_no_shuffle(spark, sample, reports):
    features_df = cohorts.build_feature_table(
        reports, read_table(spark, sample.folder, "patients")
    )
    assert len(get_operator_details(features_df, "Exchange")) == 1


def test_table_is_repartitioned_only_when_it_has_too_few_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "estimated_bytes", lambda _: 100 << 40)
    cores = spark.sparkContext.defaultParallelism
    arrow_table = create_arrow_table(
        "rad_reports", [report(sid) for sid in range(cores)]
    )
    for rows_per_group in (1, cores):
        folder = tmp_path / f"{rows_per_group} per group"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table, folder / "rad_reports.parquet", row_group_size=rows_per_group
        )
        shuffles = get_operator_details(
            tables.read_reports(spark, str(folder)), "Exchange"
        )
        assert bool(shuffles) == (rows_per_group > 1)


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_text_exchanges(df) -> int:
    return sum(
        "report_text" in exchange for exchange in get_operator_details(df, "Exchange")
    )


def test_group_tables_shuffle_report_text_once(
    reports, no_broadcasts, tmp_path, monkeypatch
):
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(count_text_exchanges(df))
        return materialize(df)

    monkeypatch.setattr(group_tables, "materialize", materialize_spy)
    group_tables.write_group_tables(reports, str(tmp_path))
    assert [
        *shuffle_counts,
        count_text_exchanges(group_tables.assemble_findings(reports, str(tmp_path))),
    ] == [0, 1]


def test_sequence_operators_shuffle_payload_at_most_twice(spark, no_broadcasts):
    df = spark.range(99).selectExpr(
        "id % 3 AS key", "id AS day", "id", "string(id) AS payload"
    )
    events_df = df.selectExpr("key", "day", "id AS event")
    for result_df, expected_shuffles in (
        (with_previous(df, ["key"], ["day"], ["id"]), 2),
        (with_next_event(df, events_df, "key", "day", ["id"]), 1),
    ):
        assert (
            sum(
                "payload" in exchange
                for exchange in get_operator_details(result_df, "Exchange")
            )
            == expected_shuffles
        )


def test_plan_size_does_not_grow_with_site_pattern_count(spark):
    def extract_spans(pattern_count):
        rows = [
            {"pattern_id": n, "group_name": f"g{n // 2}", "regex_text": rf"\bw{n}\b"}
            for n in range(pattern_count)
        ]
        groups = load_site_patterns(create_df(spark, rows, "site_patterns"))
        return extract_site_spans(
            create_df(spark, [report(1, "w0 w1. w2. no w5998 w5999")]), groups
        )

    few_patterns_df = extract_spans(2)
    many_patterns_df = extract_spans(6000)
    assert [name for name, _ in operators(many_patterns_df)] == [
        name for name, _ in operators(few_patterns_df)
    ]
    assert len(repr(operators(many_patterns_df))) < 1.1 * len(
        repr(operators(few_patterns_df))
    )
    assert [row.pattern_id for row in many_patterns_df.collect()] == [0, 1, 5999]
