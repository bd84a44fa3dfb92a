"""Small made-up documents that every text operator must cope with."""

from __future__ import annotations

import pytest

# All texts are made up for the tests, the personal data in them too.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One two",
    "the cat sat on the mat and the cat sat on the mat again",
    "the cat sat on the mat and the cat sat on the mat again",
    "straße Ünïcode ΑΣ 'tis we're 12.5% \x1c end",
    "write to a.b@example.org or +49 (30) 123-456.78, card 4111 1111 1111 1111, host 10.0.0.255",
    "long " * 30_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, a missing id, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "one", "x", 1), (None, "no id at all", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, found string, score int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
