"""Quality rules per document and per host.

A document is unfit by itself when it is short or repeats itself. Further rules
say little about one document but much about a host: words pulled apart into
letters, texts full of symbols, lines that come again. Failures are counted per
host and rule. Each rate is shrunk towards that of all hosts by a beta prior
fitted to them (a host with few documents says little), and the documents of a
host that mostly fails any one rule are dropped with it.

A missing text is an empty one. Repeated rows are judged, and count for their
host, each by itself. Texts of any length are measured whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import WORD, documents, stored, whole_text


@dataclass(frozen=True)
class Rules:
    min_words: int = 50
    #: Most words, in percent, that may lie in repeated three-word windows.
    max_repeat_percent: int = 50
    #: Fewest characters a word has on average. There is no upper limit, since
    #: some scripts put no spaces between words.
    min_word_length: int = 2
    #: Most symbols, in percent of the characters in words.
    max_symbol_percent: int = 10
    #: Most lines, in percent of those with words, that repeat an earlier one.
    max_dup_line_percent: int = 30
    #: Share of documents failing a rule, after shrinking, beyond which a host is dropped.
    max_host_failures: float = 0.5

    def failures(self) -> dict[str, Column]:
        """By rule, whether a measured document fails it. ``unfit`` also decides
        about the document itself."""
        short = F.col("n_words") < self.min_words
        repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * self.max_repeat_percent
        return {
            "unfit": short | repetitive,
            "short": short,
            "repetitive": repetitive,
            "scattered": F.col("word_chars") < F.col("n_words") * self.min_word_length,
            "symbols": F.col("n_symbols") * 100 > F.col("word_chars") * self.max_symbol_percent,
            "repeated_lines": F.col("n_dup_lines") * 100 > F.col("n_lines") * self.max_dup_line_percent,
        }


def repeated_window_words(windows: str) -> tuple[Column, Column, Column]:
    """Steps that count the words lying in three-word windows found twice, from
    the column of window hashes: sort by hash, keep those with an equal
    neighbour, add up what each covers before the next begins."""
    by_hash = F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    starts = F.sort_array(
        F.transform(
            F.filter("by_hash", lambda x, i: x["h"].eqNullSafe(F.get("by_hash", i - 1)["h"]) | x["h"].eqNullSafe(F.get("by_hash", i + 1)["h"])),
            lambda x: x["i"],
        )
    )
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3))).cast("bigint")),
        F.lit(0).cast("bigint"),
        lambda a, b: a + b,
    )
    return by_hash, starts, F.coalesce(covered, F.lit(0).cast("bigint"))


def text_measures(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """Per document row: ``doc_id, host, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words``; all zero for a missing or empty text. Lines
    without words don't count."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    by_hash, starts, covered = repeated_window_words("windows")
    return (
        docs.select("doc_id", F.col(host_column).alias("host"), whole_text().alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            "host",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
            ).alias("windows"),
        )
        .withColumn("by_hash", by_hash)
        .withColumn("starts", starts)
        .withColumn("n_repeat_words", covered)
        .drop("windows", "by_hash", "starts")
    )


def prior_strength(mean: float, square: float, hosts: int, docs: int) -> float:
    """How many documents the prior counts for, from how far the hosts' rates
    differ beyond chance. ``mean`` and ``square`` are the means of the rates and
    of their squares, weighted by documents."""
    by_chance = mean * (1 - mean)
    beyond_chance = square - mean * mean - by_chance * hosts / max(docs, 1)
    return min(max(by_chance / max(beyond_chance, 1e-6) - 1, 1.0), 1000.0)


def host_verdicts(measured: DataFrame, rules: Rules) -> DataFrame:
    """Per host: ``n_docs``, ``failure_rates`` (a shrunk rate per rule) and
    ``host_kept``. Each rule has a prior of its own, whose mean is the share of
    all documents that fail it."""
    failures = rules.failures()
    hosts = measured.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(failed).alias(rule) for rule, failed in failures.items()]
    )
    total = hosts.agg(
        F.count("*").alias("hosts"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"),
        *[(F.sum(rule) / F.sum("n_docs")).alias(f"{rule}_mean") for rule in failures],
        *[(F.sum(F.col(rule) * F.col(rule) / F.col("n_docs")) / F.sum("n_docs")).alias(f"{rule}_square") for rule in failures],
    ).first()
    rates = []
    for rule in failures:
        mean = total[f"{rule}_mean"] or 0.0
        strength = prior_strength(mean, total[f"{rule}_square"] or 0.0, total["hosts"], total["docs"])
        rates.append(((F.col(rule) + mean * strength) / (F.col("n_docs") + strength)).alias(rule))
    return hosts.select("host", "n_docs", F.struct(*rates).alias("failure_rates")).withColumn(
        "host_kept", F.greatest(*[F.col(f"failure_rates.{rule}") for rule in failures]) <= rules.max_host_failures
    )


def judge_documents(docs: DataFrame, rules: Rules = Rules(), host_column: str = "source") -> DataFrame:
    """The measures of every document row with ``base_failed``, its host's
    ``failure_rates`` and ``kept``. A document without a host is judged alone."""
    measured = stored(text_measures(docs, host_column).withColumn("base_failed", rules.failures()["unfit"]), "host_rules")
    # Stored, so that the join may split the rows of a host that holds very many.
    verdicts = stored(host_verdicts(measured, rules).drop("n_docs"), "host_rules")
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return measured.join(verdicts, "host", "left").withColumn("kept", kept).drop("host_kept")


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_documents(documents(spark, tables_dir)).select(*columns, "host", "failure_rates")
