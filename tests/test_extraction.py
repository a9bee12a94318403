"""Tests for the extraction API: columns, modes, flags and custom groups. All texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from notespan import Category, Group, Mode, ReportColumns, add_groups, extract_findings
from notespan.sources.site_patterns import load_site_patterns
from notespan.vocabulary import TASK_GROUP
from tests.support import create_df, report, collect_dicts

SOURCE_SCHEMA = """`ward.name` string, ReportText string, ImpressionText string, my_flag string,
    diagCode_code_lst array<string>, RadiologyNuclearMedicineReportSID string,
    RadiologyRegisteredExamSID string"""


def run_extraction(spark, *reports, **options) -> list[dict]:
    findings_df = extract_findings(create_df(spark, list(reports)), **options)
    return sorted(collect_dicts(findings_df), key=lambda row: row["report_sid"])


def test_extracts_size_and_term_from_each_sentence(spark):
    text = "There is a 6mm nodule. There is also a 5.6mm x 8.9mm mass."
    (row,) = run_extraction(spark, report(1, text, "Lungs"))
    assert row["imp_size_matches"] == ["6mm", "5.6mm x 8.9mm"]
    assert row["imp_size_indices"] == [[11, 14], [39, 52]]
    assert row["imp_term_matches"] == ["nodule", "mass"]
    assert row["imp_term_indices"] == [[15, 21], [53, 57]]
    assert row["rep_size_matches"] == row["rep_size_indices"] == []


def test_detects_source_column_names_and_preserves_extra_columns(spark):
    rows = [
        ("A", "New lung mass", None, "Y", None, "r1", None),
        ("B", "Lung", None, "Y", [], "r2", "e"),
    ]
    findings_df = extract_findings(spark.createDataFrame(rows, SOURCE_SCHEMA))
    assert findings_df.columns[:12] == [
        "RadiologyRegisteredExamSID",
        "RadiologyNuclearMedicineReportSID",
        "ward.name",
        "ReportText",
        "ImpressionText",
        "my_flag",
        "diagCode_code_lst",
        "imp_size_matches",
        "imp_size_indices",
        "rep_size_matches",
        "rep_size_indices",
        "imp_term_matches",
    ]
    assert findings_df.columns[-3:] == [
        "worst_lungrad",
        "lungrad_compare_flag",
        "rad_flag",
    ]
    assert len(findings_df.columns) == 7 + 51
    (row,) = collect_dicts(findings_df)
    assert (row["ward.name"], row["diagCode_code_lst"], row["prog_flag"]) == (
        "A",
        [],
        "RP",
    )


def test_accepts_custom_column_names(spark):
    columns = ReportColumns("a", "b", "span", "full `text`", "code")
    schema = "a int, b int, span string, `full ``text``` string, code array<string>"
    reports_df = spark.createDataFrame(
        [(1, 2, "Lung-RADS 1", "New", ["LUNGRADS 1: NEGATIVE"])], schema
    )
    (row,) = collect_dicts(extract_findings(reports_df, columns=columns))
    assert (row["lungrad_compare_flag"], row["prog_flag"]) == (2, "RP")


@pytest.mark.parametrize(
    "column", ["ReportText", "diagCode_code_lst", "RadiologyRegisteredExamSID"]
)
def test_error_names_missing_required_column(spark, column):
    with pytest.raises(ValueError, match=f"missing required columns: {column}$"):
        extract_findings(spark.createDataFrame([], SOURCE_SCHEMA).drop(column))


def test_rejects_input_with_existing_output_columns(spark):
    with pytest.raises(
        ValueError, match="already has output columns: imp_size_matches"
    ):
        extract_findings(extract_findings(create_df(spark, [])))


def test_invalid_utf8_does_not_fail_job(spark):
    invalid_utf8_text = expr("concat('Lung ', string(X'FF'), ' new')")
    (row,) = (
        extract_findings(
            create_df(spark, [report(1)]).withColumn("report_text", invalid_utf8_text)
        )
        .select("rep_prog_indices")
        .collect()
    )
    assert row.rep_prog_indices == [[7, 10]]


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="newest"):
        extract_findings(create_df(spark, []), mode="newest")


def test_every_group_flags_impression_report_and_both(spark):
    text = "New solid 5 mm lung mass, left lower lobe. Recommend CT follow-up in 1 year. LR 2: very"
    rows = run_extraction(
        spark, report(1, text), report(2, None, text), report(3, text, text)
    )
    flag_codes = {
        "size_term": "S",
        "rec": "R",
        "rec_task": "RT",
        "fu": "F",
        "fu_time": "FT",
    }
    flag_codes |= {"desc": "D", "prog": "P", "loc": "L", "rad": "LR"}
    for group, code in flag_codes.items():
        assert [row[f"{group}_flag"] for row in rows] == [
            f"I{code}",
            f"R{code}",
            f"I{code}_R{code}",
        ]


def test_duplicate_and_null_keys_do_not_duplicate_or_drop_matches(spark):
    duplicate_key_reports = [
        report(1, "New lung mass"),
        report(1, "New lung mass"),
        report(1, "Bigger lung"),
    ]
    rows = run_extraction(
        spark, *duplicate_key_reports, report(2, "Lung enlarged", exam_sid=None)
    )
    assert sorted(r["imp_prog_matches"] for r in rows) == [
        ["Bigger"],
        ["New"],
        ["New"],
        ["enlarged"],
    ]


@pytest.mark.parametrize(
    ("mode", "kept"), [(Mode.DOCUMENTED, [2, 3]), ("as_coded", [1, 2, 3, 4])]
)
def test_filters_reports_according_to_mode(spark, mode, kept):
    reports = [
        report(1, "Lungs clear", urgent_flag="Y"),
        report(2, "Lungs clear", diag_codes=["lungrads 1"]),
        report(3, None, "New PLEURAL fluid"),
        report(4, "No 6mm nodule in lung"),
        report(5, "New 5 mm liver mass"),
        report(6, None, None),
    ]
    assert [
        row["report_sid"] for row in run_extraction(spark, *reports, mode=mode)
    ] == kept


def test_modes_differ_in_prerequisites_offsets_and_negation(spark):
    report_row = report(
        1, "Lung CT in 3 months. Renewed cough, no new mass", "A bigger. bigger. bigger"
    )
    columns = [
        "imp_rec_task_matches",
        "imp_fu_time_matches",
        "imp_prog_matches",
        "rep_prog_indices",
    ]
    (documented,), (as_coded,) = run_extraction(spark, report_row), run_extraction(
        spark, report_row, mode=Mode.AS_CODED
    )
    assert [documented[c] for c in columns] == [
        [],
        [],
        [],
        [[2, 8], [10, 16], [18, 24]],
    ]
    assert [as_coded[c] for c in columns] == [
        ["CT"],
        ["3 months"],
        ["new"],
        [[2, 8]] * 3,
    ]


def test_single_selected_group_still_enforces_prerequisites(spark):
    rows = run_extraction(
        spark,
        report(1, "Lung CT"),
        report(2, "Lung CT", "Recommend"),
        groups=[TASK_GROUP],
    )
    assert [(row["report_sid"], row["rec_task_flag"]) for row in rows] == [(2, "IRT")]
    assert not {"rec_flag", "worst_lungrad"} & rows[0].keys()


def test_custom_group_uses_builtin_cooccurrence_and_negation_rules(spark):
    categories = Category("fluid", "effusion"), Category("side", r"\b(left|right)\b")
    reports = [
        report(1, "Effusion. Left rib", "Right effusion"),
        report(2, "No effusion on the left"),
    ]
    rows = collect_dicts(
        add_groups(
            create_df(spark, reports), [Group("wet", categories, ("i", "r", "both"))]
        )
    )
    assert [
        (r["imp_side_matches"], r["rep_fluid_indices"], r["wet_flag"]) for r in rows
    ] == [
        ([], [[6, 14]], "r"),
        (["left"], [], None),
    ]


def test_category_names_must_be_unique(spark):
    invalid_group = Group(
        "twins", (Category("a", "x"), Category("A", "y")), ("i", "r", "both")
    )
    with pytest.raises(ValueError, match="unique: a"):
        add_groups(create_df(spark, []), [invalid_group])


def test_error_lists_every_invalid_site_pattern(spark):
    rows = [
        {
            "pattern_id": n,
            "group_name": "g",
            "label_name": f"label{n}",
            "regex_text": regex,
        }
        for n, regex in enumerate(["a)(b", "fine", "[z-a]"])
    ]
    error_pattern = r"(?s)label0: pattern_0.*a\)\(b.*label2: pattern_2"
    with pytest.raises(ValueError, match=error_pattern) as exc_info:
        load_site_patterns(create_df(spark, rows, "site_patterns"))
    assert "label1" not in str(exc_info.value)
