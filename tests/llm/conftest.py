import os

import pytest

# Python workers import the library from the repository too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

# Odd texts, made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  spaces ", "tab\tline\nfeed\x0bmore\x0c", "é ü 漢字 🙂", "x" * 5000, "▁ marker", "a " * 3000, "<|endoftext|> text"]


@pytest.fixture()
def documents(spark):
    """Builds documents from texts, with ids from 0 and columns whose names clash with results."""

    def build(texts, ids=None):
        rows = [(i, t, "en", 1, 2) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_words int, length int")

    return build


@pytest.fixture()
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
