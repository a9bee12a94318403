"""Tests for the loading jobs with failures, reruns and invalid input. All texts are synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest

from notespan.loading import merge
from notespan.sources.inbox import validate_lines
from notespan.vocabulary import PROGRESSION_GROUP
from tests.awkward import INBOX_LINE_CASES
from tests.support import assert_same_rows, datetime_at_day, create_df, report


def test_validate_lines_returns_expected_status_for_each_line(spark):
    rows = [
        {"line_id": n, "file_name": "f", "payload": line}
        for n, (line, _) in enumerate(INBOX_LINE_CASES)
    ]
    validated_df = validate_lines(create_df(spark, rows, "report_inbox")).select(
        "payload", "verdict"
    )
    assert_same_rows(validated_df, INBOX_LINE_CASES)


def test_merge_is_atomic_and_writes_only_changed_reports(spark, tmp_path):
    table = merge.findings_table(spark, str(tmp_path))
    merge.load_archive(
        create_df(spark, [report(sid, "New lung mass") for sid in range(5)]), table
    )
    change_feed = [
        ("UPSERT", 1, "Solid lung"),
        ("UPSERT", 2, "Knee"),
        ("DELETE", 3, None),
        ("PING", 4, None),
    ]
    changes = [
        report(
            sid,
            text,
            change_id=sid,
            change_type=change_type,
            changed_at=datetime_at_day(0),
        )
        for change_type, sid, text in change_feed
    ]
    changes = create_df(spark, changes, "report_changes")
    archive_files = set(table.read().inputFiles())

    with pytest.raises(Exception, match="power cut"):
        merge.merge_changes(
            changes.where("report_sid < 3 OR raise_error('power cut')"), table
        )
    assert table.read().count() == 5

    merge.merge_changes(changes, table)
    assert_same_rows(
        table.read().select("report_sid", "desc_flag"),
        [(0, None), (1, "ID"), (4, None)],
    )
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - archive_files).count() == 3
    )
