from __future__ import annotations

import pytest

from tellerlake.llm import corpus
from tests.support import planning_for_large_tables


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths used for large tables."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    with planning_for_large_tables(spark):
        yield
