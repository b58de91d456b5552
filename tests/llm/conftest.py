"""Fixtures for the corpus operators."""

import pytest

from wattledger.llm import joins


@pytest.fixture
def as_if_large(monkeypatch, setting):
    """Force large-table query plans by disabling broadcast joins and lowering skew thresholds."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 5)
    monkeypatch.setattr(joins, "_ROWS_PER_WINDOW", 5, raising=False)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
