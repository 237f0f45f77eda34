"""What the corpus operators share: words, document keys and stored results.

A document row is known by its ``doc_id`` and the hash of its text. Rows equal
in both are copies of one document and always get the same result, so repeated
rows and missing ids need no special case in joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.tables import read_parquet_table

#: White space inside texts: the space and the controls from tab to return.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "documents")


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` (missing ids match each other) and ``text_key``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back: later steps
    don't compute them again, and a lost executor costs nothing."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class Handover:
    """Results that follow one another, each made from the one before: stored in
    a folder of this run, of which only the latest result is kept."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._base, self._count = spark, run_folder(spark, job), 0

    def store(self, rows: DataFrame) -> DataFrame:
        folder = f"{self._base}/{self._count}"
        rows.write.parquet(folder)
        if self._count:
            before = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._base}/{self._count - 1}")
            before.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        self._count += 1
        return self._spark.read.schema(rows.schema).parquet(folder)
