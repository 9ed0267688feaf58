"""Tables built by the tests, with the columns of a documents table and some odd rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    def make(texts, sources=("a",), first=0):
        rows = [
            (first + i, text, "en", sources[i % len(sources)], None if text is None else len(text))
            for i, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
