from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with columns that could clash."""
    def make(*rows):
        return spark.createDataFrame(
            [(i, t, "x", "y", 1, "z") for i, t in rows],
            "doc_id long, text string, secrets string, score string, start long, node string")
    return make
