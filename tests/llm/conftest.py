import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts; the ids are 0, 1, 2, ... unless given."""

    def make(texts, ids=None):
        rows = [(i if ids is None else ids[k], t, "en", "src", 7) for k, (i, t) in enumerate(enumerate(texts))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture(scope="session")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
