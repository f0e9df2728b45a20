"""Corpus table definitions and the defaults used by the built-in jobs."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.expressions import extract_words
from tableferry.llm.url_filter import ALLOW, BLOCK, UrlRule
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import scan_table

_DOC_ID = Field("doc_id", "bigint")
DOCUMENTS = TableSpec(
    "documents",
    (
        _DOC_ID,
        Field("text"),
        Field("lang"),
        Field("source"),
        Field("n_chars", "bigint"),
    ),
)
LABELS = TableSpec("labels", (_DOC_ID, Field("quality", "int"), Field("toxic", "int")))
PAGES = TableSpec("pages", (Field("page_id", "bigint"), Field("url"), Field("html")))

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return scan_table(spark, data_dir, DOCUMENTS)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def word_count() -> Column:
    """Count the words in ``text``, used as the document size for source mixing."""
    return F.size(extract_words("text")).cast("bigint")


def assign_source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with null last."""
    sources = [row.source for row in docs.select("source").distinct().collect()]
    return dict(
        zip(
            sorted(sources, key=lambda name: (name is None, name)),
            cycle(SOURCE_WEIGHTS),
        )
    )
