"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from notespan.cli import JOBS, main
from tests.brute import extraction


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_extract_command_accepts_arbitrary_input_path(spark, awkward, tmp_path):
    reports_path = f"{awkward.folder}/rad_reports.parquet"
    main(["extract", reports_path, "--mode", "as_coded", "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        extraction.lung_report_filter(awkward)
    )


def test_store_option_is_rejected_for_job_without_table(capsys):
    with pytest.raises(SystemExit):
        main(["run", "phrase_split", "anywhere", "--store", "elsewhere"])
    assert "keeps no table" in capsys.readouterr().err
