"""Player statistics from game-event lines: the ranking of all players, how many
are online at once, and how many were active in any range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import MAX_MILLIS, MILLIS_PER_HOUR, MIN_MILLIS, millis_to_timestamp
from eventide.operators.aggregates import as_bigint, sum_per_key
from eventide.operators.ranking import value_ranks
from eventide.operators.records import parse_game_lines
from eventide.operators.schema import TableSchema
from eventide.plans.game import CLASSIFIED_GAME_LINES_SQL, USER_SESSIONS_SQL, game_lines, user_sessions_job
from eventide.session import run_folder, run_suffix, use_utc
from eventide.sinks.tables import WRITE_TRUNCATE, write_table
from eventide.sources.tables import TableRef, read_table

ACTIVITY_SCHEMA = TableSchema.of(("activity_date", "DATE", "REQUIRED"), ("players", "BYTES", "REQUIRED"))
#: Registers of a day's sketch as a power of two: estimates err by 0.8 % (one standard deviation).
SKETCH_SIZE = 14
RANGES = (1, 7, 30)


def player_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score, rank and percentile of every player. Equal totals share a rank."""
    use_utc(spark)
    parsed = parse_game_lines(game_lines(spark, tables_dir))
    folder = run_folder(spark, "player_ranking")
    sum_per_key(parsed.accepted, "user").withColumn("total_score", as_bigint(F.col("total_score"))).write.parquet(folder)
    parsed.log_rejected("player ranking")
    totals = spark.read.parquet(folder)
    ranked = totals.join(value_ranks(totals, "total_score"), "total_score")
    return ranked.select(
        "user", "total_score", (F.col("above") + 1).alias("rank"), (F.col("up_to") * 100.0 / F.col("all_rows")).alias("percentile")
    )


def most_online(sessions: DataFrame) -> DataFrame:
    """Per hour with anyone online, the most players online in one millisecond, and
    the first such millisecond. Players are online from ``session_start`` to
    ``session_end``, both included.

    Sessions are cut at full hours, so that each hour can be swept by itself: up at
    a start, down after an end. Changes of the same millisecond are added up first,
    so an hour has at most as many steps as milliseconds. Times that no timestamp can
    hold are left out."""
    sessions = sessions.filter((F.col("session_start") >= MIN_MILLIS) & (F.col("session_end") <= MAX_MILLIS))
    start, end = (F.col(c) - F.pmod(c, F.lit(MILLIS_PER_HOUR)) for c in ("session_start", "session_end"))
    hours = sessions.select("session_start", "session_end", F.explode(F.sequence(start, end, F.lit(MILLIS_PER_HOUR))).alias("hour"))
    came = F.greatest(F.col("session_start") - F.col("hour"), F.lit(0))
    left = F.least(F.col("session_end") - F.col("hour"), F.lit(MILLIS_PER_HOUR - 1)) + 1
    change = F.explode(F.array(F.struct(came.alias("at"), F.lit(1).alias("by")), F.struct(left.alias("at"), F.lit(-1).alias("by"))))
    steps = hours.select("hour", change.alias("change")).groupBy("hour", "change.at").agg(F.sum("change.by").alias("by"))
    online = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    peak = F.max(F.struct(F.col("online"), (-F.col("at")).alias("earliest"))).alias("peak")
    return steps.withColumn("online", online).groupBy("hour").agg(peak).select(
        millis_to_timestamp(F.col("hour")).alias("window_start"),
        F.col("peak.online").alias("peak_players"),
        millis_to_timestamp(F.col("hour") - F.col("peak.earliest")).alias("peak_at"),
    )


def peak_players_online_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_online(user_sessions_job(spark, tables_dir))


def store_daily_players(lines: DataFrame, table: TableRef) -> None:
    """Replace ``table`` by one sketch of the active players per UTC day."""
    parsed = parse_game_lines(lines)
    day = F.to_date(millis_to_timestamp(F.col("event_ms"))).alias("activity_date")
    daily = parsed.accepted.groupBy(day).agg(F.hll_sketch_agg("user", SKETCH_SIZE).alias("players")).filter("activity_date is not null")
    write_table(daily, table, ACTIVITY_SCHEMA, write=WRITE_TRUNCATE)
    parsed.log_rejected(table.name)


def players_between(sketches: DataFrame, first: Column, last: Column) -> DataFrame:
    """Distinct players from day ``first`` to day ``last``, one row: ``players``."""
    return sketches.filter(F.col("activity_date").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


def players_until_each_day(sketches: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per stored day, distinct players of the ranges of days that end there. Every
    sketch is sent to the days whose longest range it belongs to."""
    days = sketches.select("activity_date")
    age = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age")
    sent = sketches.select("players", "activity_date", age).withColumn("activity_date", F.date_add("activity_date", F.col("age")))
    in_range = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < size, F.col("players")))).alias(f"players_{size}d") for size in ranges
    ]
    return sent.join(days, "activity_date", "left_semi").groupBy("activity_date").agg(*in_range)


def active_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active players per day, week and month, from stored daily sketches."""
    use_utc(spark)
    table = TableRef("eventide", f"game_{run_suffix()}", "daily_players")
    store_daily_players(game_lines(spark, tables_dir), table)
    return players_until_each_day(read_table(spark, table))


PLAYER_RANKING_SQL = CLASSIFIED_GAME_LINES_SQL + """
, totals AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM accepted GROUP BY "user")
SELECT "user", total_score, rank() OVER (ORDER BY total_score DESC) AS rank,
       100.0::DOUBLE * count(*) OVER (ORDER BY total_score) / count(*) OVER () AS percentile
FROM totals"""
PEAK_PLAYERS_ONLINE_SQL = f"""
WITH sessions AS ({USER_SESSIONS_SQL}),
hours AS (SELECT session_start, session_end, unnest(range(session_start // 3600000, session_end // 3600000 + 1)) * 3600000 AS h FROM sessions),
moments AS (SELECT DISTINCT h, greatest(session_start, h) AS t FROM hours),
online AS (SELECT m.h, m.t, count(*) AS n FROM moments m JOIN hours s ON s.h = m.h AND m.t BETWEEN s.session_start AND s.session_end GROUP BY ALL)
SELECT epoch_ms(h) AS window_start, max(n) AS peak_players, epoch_ms(arg_max(t, (n, -t))) AS peak_at FROM online GROUP BY h"""
DAILY_PLAYERS_SQL = CLASSIFIED_GAME_LINES_SQL + """
SELECT DISTINCT "user", CAST(epoch_ms(ms) AS DATE) AS day FROM accepted"""
