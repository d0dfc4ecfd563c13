"""Rows that the tests of the text operators share."""

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Made up for these tests: markup, odd white space, characters outside the usual range.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a",
    "word",
    "tab\tand\nnew\n\n line \r\n",
    "▁marker ▁▁ inside▁",
    " no-break em  ogham \x1c\x1f separators\x85",
    "Café é ﬁ ① İstanbul ΣΣΣ ẞ",
    "\U0001f600\U0001f468‍\U0001f469 emoji \U00010348",
    "<s> </s> <unk> <|endoftext|><|startoftext|>",
    "\x00 nul \x01\x02\x03",
    "it's we'll I'M don'T 'S",
    "12345 3.14 ١٢ x²",
    "!!! ??? ... #$%",
    "the the the the the the the the the the the the the the the the the the the the",
    "x" * 5000,
    "longer " * 3000,
]

DOCUMENT_SCHEMA = StructType(
    [StructField("doc_id", LongType())] + [StructField(c, StringType()) for c in ("text", "lang", "source")] + [StructField("n_chars", LongType())]
)


@pytest.fixture
def documents(spark):
    """Makes a documents table: from texts (ids count from 0) or (doc_id, text) pairs."""

    def make(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made", None) for i, t in pairs], DOCUMENT_SCHEMA)

    return make


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
