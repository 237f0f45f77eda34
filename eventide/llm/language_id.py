"""Language identification: multinomial naive Bayes over character n-grams.

The n-grams (one to four characters, letter case ignored) are hashed into a
fixed number of buckets. Labelled texts give each language's bucket counts, and the
matrix of log-probabilities, buckets by languages, goes to every task. There each
text becomes a sparse row of bucket counts, and batches of rows are multiplied with
the matrix. Neither long texts nor many languages make a batch larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import documents, whole_text

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Characters cut into n-grams at a time, which bounds a task's memory for any text.
CHUNK = 1 << 19
#: Products of counts and log-probabilities held at a time.
PRODUCTS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # buckets x languages


def ngram_buckets(characters: np.ndarray) -> np.ndarray:
    """A row for each position: the buckets of the n-grams of one to four
    characters that begin there."""
    hashed = characters.astype(np.uint32)
    rows = [hashed]
    for n in range(1, 4):
        following = np.zeros_like(hashed)
        following[:-n] = characters[n:]
        rows.append(rows[-1] * np.uint32(0x9E3779B1) + following)
    grams = np.stack(rows, axis=1) * np.uint32(0x85EBCA6B)
    return (grams ^ (grams >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def bucket_counts(text: str) -> np.ndarray:
    """How often the n-grams of the whole text fall into each bucket. Pieces overlap
    by the n-grams that begin in one and end in the next."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    text = f" {text.lower()} "
    for start in range(0, len(text), CHUNK):
        characters = np.frombuffer(text[start : start + CHUNK + 3].encode("utf-32-le", "replace"), dtype=np.uint32)
        counts += np.bincount(ngram_buckets(characters)[:CHUNK].ravel(), minlength=BUCKETS)
    return counts


def training_sample(docs: DataFrame, docs_per_language: int) -> DataFrame:
    """About ``docs_per_language`` labelled texts of each language, or all if it
    has fewer, chosen by the hash of their ids. Only the share to take of each
    language goes to the tasks, so no text is shuffled."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy("lang").agg((docs_per_language / F.count("*")).alias("share"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    return labelled.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").filter(place < F.col("share")).select("lang", "text")


def train(docs: DataFrame, docs_per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Fit to the rows of ``docs`` that have ``lang`` and ``text``, or to a
    sample of about ``docs_per_language`` where a language has more. Without
    such rows the model knows no language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                counts[language] = counts.get(language, 0) + bucket_counts(text)
        for language, total in counts.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": language, "bucket": used, "n": total[used]})

    counted = training_sample(docs, docs_per_language).mapInPandas(count, "lang string, bucket int, n bigint")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang").collect()
    matrix = np.full((BUCKETS, len(rows)), smoothing)
    for column, row in enumerate(rows):
        pairs = np.array(row["counts"], dtype=np.int64)
        matrix[pairs[:, 0], column] += pairs[:, 1]
    return LanguageModel([row["lang"] for row in rows], np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def score_texts(languages: list[str], log_probabilities: np.ndarray, texts: Iterable[str | None]) -> list[tuple[str, float]]:
    """The most likely language of each text and its probability. Neighbouring
    n-grams overlap, so the evidence of the four lengths is averaged, not added."""
    found: list[tuple[str, float]] = []
    waiting: list[int] = []
    buckets: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def score() -> None:
        starts = np.cumsum([0, *map(len, buckets)])[:-1]
        products = log_probabilities[np.concatenate(buckets)] * np.concatenate(counts)[:, None]
        totals = np.add.reduceat(products, starts, axis=0)
        relative = np.exp((totals - totals.max(axis=1, keepdims=True)) / 4)
        for at, row in zip(waiting, relative):
            found[at] = languages[int(row.argmax())], float(row.max() / row.sum())
        for held in (waiting, buckets, counts):
            held.clear()

    for text in texts:
        found.append((UNKNOWN, 0.0))
        if text and languages and any(map(str.isalpha, text)):
            counted = bucket_counts(text)
            used = np.flatnonzero(counted)
            waiting.append(len(found) - 1)
            buckets.append(used)
            counts.append(counted[used].astype(float))
            if sum(map(len, buckets)) * len(languages) >= PRODUCTS:
                score()
    if waiting:
        score()
    return found


def language_of(model: LanguageModel, text: Column) -> Column:
    """``struct<lang_pred, score>`` of a text; ``und`` with score 0 for a
    missing text, one without letters, or a model without languages."""
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast((model.languages, model.log_probabilities))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(score_texts(*shared.value, texts), columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document row."""
    predicted = docs.select("doc_id", language_of(model, whole_text()).alias("found"))
    return predicted.select("doc_id", "found.lang_pred", "found.score")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
