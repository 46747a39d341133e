from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, bands string, id string"


@pytest.fixture
def documents(spark):
    """Documents from texts, numbered from 0, with columns whose names the operators use themselves."""

    def make(*texts: str | None):
        rows = [(i, t, "en", "s", len(t or ""), "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT).repartition(3)

    return make
