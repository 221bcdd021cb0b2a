"""Rows that the corpus tests share."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


# Made-up texts for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b\tc", "Zwölf Boxkämpfer jagen Viktor", "日本語 🙂", "x" * 5000, "same text again", "same text again"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeats, a missing id and clashing names."""
    rows = [(i if i else None, t, "kept", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, ids int")
