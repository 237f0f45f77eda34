"""Game-event jobs: per-user and per-team score totals, hourly team scores,
distinct players per hour, line-quality reports and a day-partitioned store.

Every job parses the raw lines with :func:`parse_game_lines` (one CSV split
per line, rejected lines counted as ``num_parse_errors``) and then runs as one
Spark plan: parse, filter, partial aggregate, one exchange on the grouping key,
final aggregate.

Functions named ``*_job`` take ``(spark, tables_dir)`` and read the
``game_lines`` Parquet table of that folder; the others take DataFrames or
paths and are the reusable parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.csv import csv_fields_sql as _csv_sql
from eventide.functions.numbers import strict_integer_sql as _int_sql
from eventide.functions.text import score_report_line
from eventide.functions.times import MILLIS_PER_HOUR, bucket_number, millis_to_timestamp
from eventide.operators.aggregates import as_bigint, exact_sum, sum_per_key
from eventide.operators.frequent import SUMMARY, FrequentValues
from eventide.operators.records import ACCEPTED, Parsed, parse_game_lines
from eventide.operators.schema import TableSchema
from eventide.operators.udfs import combine_per_key
from eventide.operators.windows import tumbling_start
from eventide.session import run_folder, use_utc
from eventide.sinks.tables import CREATE_IF_NEEDED, WRITE_TRUNCATE, write_table
from eventide.sinks.text import write_text_lines
from eventide.sources.tables import TableRef, read_parquet_table, read_table
from eventide.sources.text import read_text_lines

USER_SCORE_SCHEMA = TableSchema.of(("user", "STRING", "REQUIRED"), ("total_score", "INTEGER", "REQUIRED"))
USER_SCORE_TABLE = TableRef("eventide", "game", "user_scores")
# Relative error target of the distinct-player sketch (HyperLogLog++).
DISTINCT_USERS_RSD = 0.01


def game_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "game_lines")


# --- reusable steps -------------------------------------------------------


def total_score_per(parsed: Parsed, key: str) -> DataFrame:
    """Exact total score per ``key`` (``user`` or ``team``) of accepted lines."""
    return sum_per_key(parsed.accepted, key).withColumn("total_score", as_bigint(F.col("total_score")))


def hourly_team_totals(parsed: Parsed) -> DataFrame:
    """Total score per team and epoch-aligned event-time hour."""
    hours = parsed.accepted.select(
        "team", "score", (F.floor(F.col("event_ms") / MILLIS_PER_HOUR) * MILLIS_PER_HOUR).cast("bigint").alias("hour_ms")
    )
    totals = sum_per_key(hours, ["team", "hour_ms"])
    return totals.select(
        "team",
        millis_to_timestamp(F.col("hour_ms")).alias("window_start"),
        millis_to_timestamp(F.col("hour_ms") + MILLIS_PER_HOUR).alias("window_end"),
        as_bigint(F.col("total_score")).alias("total_score"),
    )


def user_score_report(spark: SparkSession, input_pattern: str, output_dir: str) -> DataFrame:
    """Read every file matching ``input_pattern`` as text lines, total the
    scores per user, write ``user: <user>, total_score: <n>`` lines as text files
    under ``output_dir`` and return the written report read back."""
    use_utc(spark)
    parsed = parse_game_lines(read_text_lines(spark, input_pattern))
    totals = sum_per_key(parsed.accepted, "user")
    report = totals.select(score_report_line(F.col("user"), F.col("total_score")).alias("value"))
    write_text_lines(report, output_dir)
    parsed.log_rejected(input_pattern)
    return read_text_lines(spark, output_dir)


# --- jobs over a folder of tables ------------------------------------------


def parse_game_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every accepted line, repeats kept."""
    use_utc(spark)
    return parse_game_lines(game_lines(spark, tables_dir)).accepted.select("user", "team", "score", "timestamp")


def game_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their file and line number, exactly as read."""
    use_utc(spark)
    return parse_game_lines(game_lines(spark, tables_dir)).rejected.select("file_name", "line_no", "value")


def parse_error_counts_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, accepted and rejected lines per file."""
    use_utc(spark)
    classified = parse_game_lines(game_lines(spark, tables_dir)).classified
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(ACCEPTED)).alias("accepted"),
        F.count_if(~F.col(ACCEPTED)).alias("rejected"),
    )


def team_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score per team."""
    use_utc(spark)
    return total_score_per(parse_game_lines(game_lines(spark, tables_dir)), "team")


def hourly_team_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score per team per event-time hour; late lines count in their own hour."""
    use_utc(spark)
    return hourly_team_totals(parse_game_lines(game_lines(spark, tables_dir)))


def approx_distinct_users_per_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per event-time hour.

    A HyperLogLog++ sketch per hour is built on every map task and merged after
    the shuffle, so the exchange carries one fixed-size sketch per hour and task
    instead of every (hour, user) pair."""
    use_utc(spark)
    accepted = parse_game_lines(game_lines(spark, tables_dir)).accepted
    return accepted.groupBy(tumbling_start(F.col("event_ms"), MILLIS_PER_HOUR).alias("window_start")).agg(
        F.approx_count_distinct("user", DISTINCT_USERS_RSD).alias("distinct_users")
    )


def user_score_table_job(spark: SparkSession, tables_dir: str, target: TableRef = USER_SCORE_TABLE) -> DataFrame:
    """Per-user totals replacing the rows of the ``user_scores`` table (created
    when missing); a failed write keeps the previous rows."""
    use_utc(spark)
    parsed = parse_game_lines(game_lines(spark, tables_dir))
    write_table(total_score_per(parsed, "user"), target, USER_SCORE_SCHEMA, create=CREATE_IF_NEEDED, write=WRITE_TRUNCATE)
    parsed.log_rejected(target.name)
    return read_table(spark, target)


def game_events_by_day_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Accepted events stored as Parquet partitioned by UTC event day, read back.

    No shuffle: each task sorts its rows by day and writes one file per day it
    holds; input in time order gives each task only a day or two."""
    use_utc(spark)
    output_dir = output_dir or run_folder(spark, "game_events_by_day")
    parsed = parse_game_lines(game_lines(spark, tables_dir))
    events = parsed.accepted.select(
        "user", "team", "score", "timestamp", F.to_date(millis_to_timestamp(F.col("event_ms"))).alias("event_date")
    )
    events.write.partitionBy("event_date").parquet(output_dir)
    parsed.log_rejected(output_dir)
    schema = "user string, team string, score bigint, timestamp double, event_date date"
    return spark.read.schema(schema).parquet(output_dir)


# A user's session ends when no event follows within this time.
SESSION_GAP_MS = 30 * 60 * 1000


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playing sessions per user, with their events and score.

    Events in one epoch-aligned slot as long as the gap always belong together,
    so each slot is summed up before slots are joined to sessions: a user with
    very many events costs one row per slot."""
    use_utc(spark)
    slot = bucket_number(F.col("event_ms"), SESSION_GAP_MS)
    slots = parse_game_lines(game_lines(spark, tables_dir)).accepted.groupBy("user", slot.alias("slot")).agg(
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("score")).alias("score"),
    )
    in_order = Window.partitionBy("user").orderBy("slot")
    gap = F.col("first_ms").cast("decimal(20,0)") - F.lag("last_ms").over(in_order)
    sessions = slots.withColumn("starts", F.coalesce(gap >= SESSION_GAP_MS, F.lit(True)).cast("int"))
    return sessions.withColumn("session", F.sum("starts").over(in_order)).groupBy("user", "session").agg(
        F.min("first_ms").alias("session_start"),
        F.max("last_ms").alias("session_end"),
        F.sum("n").alias("events"),
        as_bigint(F.sum("score")).alias("total_score"),
    ).drop("session")


def busiest_players_hourly_job(
    spark: SparkSession, tables_dir: str, share: float = 0.01, summary: FrequentValues = FrequentValues()
) -> DataFrame:
    """Users with more than ``share`` of an hour's events, to spot bots and hot keys.

    Nobody above the share is missed, and nobody is reported who is below it by
    twice the summary's error or more. ``events`` may be too low by one error, a
    thousandth of the hour's events."""
    use_utc(spark)
    hour = bucket_number(F.col("event_ms"), MILLIS_PER_HOUR)
    events = parse_game_lines(game_lines(spark, tables_dir)).accepted.select(hour.alias("hour"), "user")
    hours = combine_per_key(events, "hour", "user", summary.count, SUMMARY, alias="summary", merge=summary.merge)
    found = hours.select("hour", "summary.rows", F.explode("summary.counts").alias("user", "events"))
    least = F.col("rows") * share - F.col("rows") / (summary.counters + 1)
    return found.filter(F.col("events") > least).select(
        millis_to_timestamp(F.col("hour") * MILLIS_PER_HOUR).alias("window_start"), "user", "events", F.col("rows").alias("hour_events")
    )


def team_scores_without_suspects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score per team without users who total over 2.5 times the mean."""
    use_utc(spark)
    folder = run_folder(spark, "team_scores_without_suspects")
    sum_per_key(parse_game_lines(game_lines(spark, tables_dir)).accepted, ["user", "team"]).write.parquet(folder)
    totals = spark.read.parquet(folder)
    users = totals.agg(F.sum("total_score").alias("score"), F.count_distinct("user").alias("n")).first()
    user_total = F.sum("total_score").over(Window.partitionBy("user"))
    suspect = user_total * F.lit(2 * users["n"]) > F.lit(5 * (users["score"] or 0))
    score = F.col("total_score")
    return totals.withColumn("suspect", suspect).groupBy("team").agg(
        as_bigint(F.sum(F.when(~F.col("suspect"), score).otherwise(0))).alias("total_score"),
        as_bigint(F.sum(F.when(F.col("suspect"), score).otherwise(0))).alias("excluded_score"),
        F.count_if("suspect").alias("excluded_users"),
    )


# --- reference SQL (DuckDB, over a view named game_lines) -----------------


CLASSIFIED_GAME_LINES_SQL = f"""
WITH split AS (SELECT file_name, line_no, value, {_csv_sql('value')} AS f FROM game_lines),
typed AS (
  SELECT file_name, line_no, value, f[1] AS "user", f[2] AS team,
         {_int_sql('f[3]')} AS score, {_int_sql('f[4]')} AS ms
  FROM split),
classified AS (SELECT *, score IS NOT NULL AND ms IS NOT NULL AS ok FROM typed),
accepted AS (SELECT * FROM classified WHERE ok)
"""
TEAM_SCORES_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score FROM accepted GROUP BY team"""
USER_TOTALS_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM accepted GROUP BY "user\""""
USER_SCORE_REPORT_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT 'user: ' || "user" || ', total_score: ' || CAST(sum(score) AS VARCHAR) AS value
FROM accepted GROUP BY "user\""""
HOURLY_TEAM_SCORES_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT team, epoch_ms(h) AS window_start, epoch_ms(h + 3600000) AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score
FROM (SELECT team, score, CAST(floor(ms / 3600000.0) AS BIGINT) * 3600000 AS h FROM accepted)
GROUP BY team, h"""
GAME_EVENTS_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT "user", team, score, CAST(ms AS DOUBLE) / 1000.0 AS timestamp FROM accepted"""
GAME_EVENTS_BY_DAY_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT "user", team, score, CAST(ms AS DOUBLE) / 1000.0 AS timestamp, CAST(epoch_ms(ms) AS DATE) AS event_date
FROM accepted"""
GAME_LINE_REJECTS_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT file_name, line_no, value FROM classified WHERE NOT ok"""
PARSE_ERROR_COUNTS_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok) AS rejected
FROM classified GROUP BY file_name"""
USER_SESSIONS_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT "user", min(ms) AS session_start, max(ms) AS session_end, count(*) AS events, CAST(sum(score) AS BIGINT) AS total_score
FROM (SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY ms, starts DESC ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY "user" ORDER BY ms) < 1800000 THEN 0 ELSE 1 END AS starts
            FROM accepted))
GROUP BY "user", session"""
TEAM_SCORES_WITHOUT_SUSPECTS_SQL = CLASSIFIED_GAME_LINES_SQL + """
, users AS (SELECT "user", sum(score) AS total FROM accepted GROUP BY "user"),
judged AS (SELECT "user", 2 * total * (SELECT count(*) FROM users) > 5 * (SELECT sum(total) FROM users) AS suspect FROM users)
SELECT team, CAST(coalesce(sum(score) FILTER (NOT suspect), 0) AS BIGINT) AS total_score,
       CAST(coalesce(sum(score) FILTER (suspect), 0) AS BIGINT) AS excluded_score,
       count(DISTINCT "user") FILTER (suspect) AS excluded_users
FROM accepted JOIN judged USING ("user") GROUP BY team"""
