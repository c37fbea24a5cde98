"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest

from caretables.llm import frames


@pytest.fixture
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def no_broadcasts(
    monkeypatch: pytest.MonkeyPatch, configure: Callable[[str, str], None]
) -> None:
    """Disable broadcast joins to exercise the code paths for large data."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
