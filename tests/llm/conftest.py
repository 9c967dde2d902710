import os

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table of (doc_id, text, lang, source), with a column that no job knows."""

    def make(rows):
        rows = [(*r, *("en", "web")[len(r) - 2:])[:4] for r in rows]
        return spark.createDataFrame(
            [(*r, "x") for r in rows],
            "doc_id bigint, text string, lang string, source string, found string")

    return make


@pytest.fixture(scope="session")
def piece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
