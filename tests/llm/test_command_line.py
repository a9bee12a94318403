"""Tests for the training-data jobs CLI."""

from __future__ import annotations

import pytest

from notespan.llm.__main__ import main
from notespan.llm.token_store import TokenStore
from tests.llm.support import read_rows


def test_job_writes_output_and_token_store(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    main(
        [
            "token_output",
            data_dir,
            "--output",
            f"{tmp_path}/result",
            "--store",
            f"{tmp_path}/ids",
        ]
    )
    num_docs = len(read_rows(data_dir, "documents"))
    assert spark.read.parquet(f"{tmp_path}/result").count() == num_docs
    assert TokenStore(spark, f"{tmp_path}/ids").read().count() == num_docs


def test_rejects_store_option_for_job_that_writes_no_files(capsys):
    with pytest.raises(SystemExit):
        main(["language_id", "anywhere", "--store", "elsewhere"])
    assert "writes no files" in capsys.readouterr().err
