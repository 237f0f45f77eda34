"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps. All but
the last return the columns of ``documents``; the last returns the places of the
documents in sequences. :func:`run` writes each stage's result to the shared
work folder, reads it back for the next, and then drops the one before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language_id, packing, repeated_lines, simhash, source_mix
from eventide.llm.texts import Handover, documents, same_document, stored, text_key, whole_text


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: those without letters, and
    those that no learned language explains clearly better than the others.
    Where no document has a label to learn from, all with letters stay."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(whole_text().rlike(r"\p{L}"))
    found = language_id.language_of(model, whole_text())
    kept = docs.select(F.struct("*").alias("document"), whole_text("text").alias("text")).withColumn("found", found)
    return kept.filter((F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") >= 0.5)).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten documents or more; a missing text stays missing."""
    kept = repeated_lines.without_repeated_lines(docs, whole_text())
    text = F.when(F.col("document.text").isNotNull(), F.col("kept_text"))
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return kept.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays;
    one without an id only if no other has one. Of repeated rows one stays."""
    found = simhash.near_duplicates(docs, shingle_words=3, distance=3)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select("first.doc_id", "first.text_key")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", text_key(whole_text()).alias("text_key"))
    kept = rows.join(first.hint("shuffle_hash"), same_document(rows, first), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_key"]).select("document.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.
    Documents stay whole: the one that meets a quota in part is taken if at
    least half of it is due."""
    mix = source_mix.Mix()
    rows = source_mix.mix_rows(docs, F.array("source"), mix)
    plan = source_mix.plan_mix(stored(rows.select("pattern", "size", "at"), "source_mix"), mix)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return plan.taken(rows).select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_to_target_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, results = documents(spark, sf_dir), Handover(spark, "corpus_pipeline")
    for _, stage in STAGES:
        docs = results.store(stage(spark, docs, sf_dir))
    return docs
