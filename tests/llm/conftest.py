"""Shared fixtures and Hypothesis settings for the training-data operator tests."""

import os

import pytest
from hypothesis import settings

from notespan.llm import side_input

# Disable deadlines: load from Spark makes per-example timings unreliable.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def folder(data_root, request) -> str:
    """The directory containing the realistic corpus tables."""
    return os.path.join(data_root, request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(params=["broadcast", "streamed"])
def any_side_size(request, monkeypatch):
    """Run a test twice: with the side input below and above the broadcast threshold."""
    if request.param == "streamed":
        monkeypatch.setattr(side_input, "BROADCAST_BYTES", 0)
