import os

import pytest

from sectorscope.session import ship_library

WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(start, n):
    """``n`` different made-up words."""
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="session")
def table(spark):
    """Make a documents table from ``(doc_id, text)`` rows; it also carries columns whose names clash."""
    ship_library(spark)

    def make(rows):
        schema = "doc_id long, text string, cut string, runs string, n_chars int"
        return spark.createDataFrame([(i, t, "cut", None, len(t or "")) for i, t in rows], schema)

    return make
