import os

import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", "   ", "!?! 123", "a", "É", "the the the", "x" * 30_000, "long " * 6_000]


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents from (doc_id, text) pairs, with columns whose names
    operators use themselves."""
    def make(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.withColumns({"language": F.lit("own"), "n_words": F.lit(-1), "digest": F.lit("own"),
                               "phrases": F.lit("own"), "fingerprint": F.lit("own"), "copy": F.lit("own")})
    return make


@pytest.fixture(scope="session")
def odd_docs(docs):
    """Null, empty, very long and repeated texts; a row without doc_id; repeated rows."""
    rows = list(enumerate(ODD_TEXTS)) + [(100, "the the the"), (100, "the the the"), (None, "no id")]
    return docs(rows)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
