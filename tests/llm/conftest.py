"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) rows, with a column whose name an operator also uses."""

    def build(rows):
        return spark.createDataFrame([(i, t, "noise") for i, t in rows], "doc_id long, text string, key string")

    return build
