import os

import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) rows, with columns whose names the
    operators use themselves."""
    def make(rows):
        rows = [(i, text, "en", "made-up", 1, "x", True) for i, text in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, lines int, doc string, kept boolean")

    return make


@pytest.fixture(scope="session")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
