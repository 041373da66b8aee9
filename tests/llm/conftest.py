"""Small corpora that the corpus-operator tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [
            (r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows
        ]
        return spark.createDataFrame(full, DOCUMENT)

    return build
