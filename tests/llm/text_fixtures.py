import os

import pytest



@pytest.fixture
def texts(spark):
    """Builds a documents table (doc_id, text) with an extra column whose name clashes with inner ones."""

    def build(rows):
        return spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, set_id string")

    return build


@pytest.fixture
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
