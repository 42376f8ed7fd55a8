import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture
def docs(spark):
    """Builds a document table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame([(*r, None, None)[:4] for r in rows], DOCUMENT)
    return build


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
