import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows.

    It has a null-holding extra column and others whose names operators might use themselves.
    """
    def build(rows):
        rows = [(r + (None, None))[:4] + (None, "x", 1.5) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                           "size long, word string, score double")
    return build
