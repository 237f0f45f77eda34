"""Rows made up for the tests: odd documents, and brute-force helpers."""

import re

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, "
    "pattern string, text_key string, row string, position string, spans string, repeated string, host string, document string"
)


def rows_of(texts, **columns):
    """Rows of ``SCHEMA`` from (doc_id, text) pairs; the columns after
    ``n_chars`` clash with names that operators use themselves."""
    lang, source = columns.get("lang", "en"), columns.get("source", "a")
    return [(i, t, lang, source, len(t or ""), *["x"] * 10) for i, t in texts]


ODD_TEXTS = [
    (1, "One line here\nanother  line\there\n\n  shared LINE \nend"),
    (2, "One line here another line here shared LINE end"),
    (3, ""),
    (4, None),
    (5, " \t\n "),
    (6, "word " * 30_000),
    (7, "Ünï cödé – text, Straße İstanbul 漢字 𝒳 and\x0bmore\x0cwhite\rspace"),
    (7, "Ünï cödé – text, Straße İstanbul 漢字 𝒳 and\x0bmore\x0cwhite\rspace"),
    (None, "no id on this row"),
    (None, None),
    (8, "1234 5678 +++ ### ... \n\n\n"),
    (9, "tie tie tie tie"),
    (10, "tie tie tie tie"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = rows_of(ODD_TEXTS)
    rows += [(11, "a source that is missing", None, None, None, *[None] * 10)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def make_documents(spark):
    return lambda texts, **columns: spark.createDataFrame(rows_of(texts, **columns), SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
