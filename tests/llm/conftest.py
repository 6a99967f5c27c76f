import pytest

from pulsegrid.llm import joins


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Treat every measured table as too large to broadcast and every repeated key as skewed."""
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
