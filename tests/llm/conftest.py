import pytest

from paysieve.llm import rows


@pytest.fixture
def as_if_large(as_if_large, monkeypatch):
    """Extend the parent fixture to also disable broadcasting of lookup tables."""
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", -1)
