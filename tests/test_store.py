"""Tests for table storage: write-once file publishing and shared scratch directories."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from notespan.sources.files import HadoopFolder
from notespan.sources.scratch import materialize, create_scratch_folder


def list_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish_text("note", "first é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "first é")


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
