"""Record parsers against plain-Python versions of the same rules."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.functions.csv import csv_fields
from eventide.functions.numbers import finite_double, shortest_decimal, strict_integer
from eventide.operators.records import parse_admission_lines, parse_game_lines, parse_lane_messages
from eventide.plans import lanes
from eventide.session import shared_root
from tests import brute_force as bf


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_csv_fields_agree_with_python_csv(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', 'x"', '""', ',,']
    generated = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    fixed = ['a,b,c', 'a,b,', '"x,y",z', '"a""b",c', '"open,1,2', '"m"n,1', '"a"",b', '   ', 'a"b,c', ',', '""']
    values = fixed + generated
    got = {r.value: r.f for r in _lines(spark, values).select("value", csv_fields(F.col("value")).alias("f")).collect()}
    for value in values:
        assert got[value] == bf.csv_split(value), value


def test_empty_line_has_fewer_than_four_fields(spark):
    row = _lines(spark, [""]).select(F.size(csv_fields(F.col("value")))).first()
    assert row[0] < 4


@pytest.mark.parametrize(
    "text, expected",
    [
        ("10", 10), (" 3 ", 3), ("-4", -4), ("+6", 6), ("1_0", 10), ("9223372036854775807", 2**63 - 1),
        ("-9223372036854775808", -(2**63)), ("9223372036854775808", None), ("1.5", None), ("", None),
        ("NaN", None), ("0x1F", None), ("1__0", None), ("_1", None), ("٣", None), ("soon", None),
        ("\t5\n", 5), ("\x017", None), ("7\x7f", None), (" +1_000 ", 1000), ("1 2", None), ("+", None),
        ("-", None), ("   ", None), ("1_", None), ("12\x00", None), ("-9_223_372_036_854_775_808", -(2**63)),
    ],
)
def test_strict_integer(spark, text, expected):
    assert _lines(spark, [text]).select(strict_integer(F.col("value"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, ok", [("45.13", True), ("-93.5", True), ("1e3", True), ("79", True), ("NaN", False), ("Infinity", False),
                 ("1e999", False), ("", False), ("fast", False), (" 5", False), (".5", True), ("5.", True),
                 (".", False), ("1.5d", False), ("1.5f", False), ("0x1p3", False), ("1e", False), ("1e+5", True),
                 ("+.5", True), ("1.2.3", False), ("5 ", False), ("-inf", False), ("1_0", False), ("--5", False)]
)
def test_finite_double(spark, text, ok):
    assert (_lines(spark, [text]).select(finite_double(F.col("value"))).first()[0] is not None) == ok
    assert (bf.finite(text) is not None) == ok


@pytest.mark.parametrize("text, expected", [("2", 2), ("-3", -3), ("+4", 4), (" 5", None), ("x", None), ("1.0", None), ("", None)])
def test_plain_integer(spark, text, expected):
    from eventide.functions.numbers import plain_integer

    assert _lines(spark, [text]).select(plain_integer(F.col("value"))).first()[0] == expected


# Made-up game lines covering each acceptance rule.
GAME_FIXTURE = [
    'a,r,10,1000', 'a,r,5,2000,x,y', '"b,c",r,7,3000', '"d""e",r,1,4000', ',r,2,5000', 'f,r, 3 ,6000',
    'f,r,-4,7000', 'f,r,+6,8000', 'g,r,1_0,9000', 'a,r,99,soon', 'h,r,1.5,1', 'h,r,,1', 'h,r,1', '"h,r,1,1',
    'user,team,score,timestamp', '',
]


def test_game_fixture_totals_and_rejects(spark):
    parsed = parse_game_lines(_lines(spark, GAME_FIXTURE))
    totals = {r.user: r.s for r in parsed.accepted.groupBy("user").agg(F.sum("score").alias("s")).collect()}
    assert totals == {"a": 15, "b,c": 7, 'd"e': 1, "": 2, "f": 5, "g": 10}
    assert parsed.rejected.count() == 7
    assert parsed.rejected_count() == 7


def _table_rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_game_lines_match_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/game_lines.parquet"
    parsed = parse_game_lines(spark.read.parquet(path))
    expected_ok, expected_bad = Counter(), Counter()
    for row in _table_rows(path):
        event = bf.game_event(row["value"])
        if event is None:
            expected_bad[(row["file_name"], row["line_no"], row["value"])] += 1
        else:
            expected_ok[(event[0], event[1], event[2], event[3] / 1000.0)] += 1
    got_ok = Counter(tuple(r) for r in parsed.accepted.select("user", "team", "score", "timestamp").collect())
    got_bad = Counter(tuple(r) for r in parsed.rejected.select("file_name", "line_no", "value").collect())
    assert got_ok == expected_ok
    assert got_bad == expected_bad


def test_admission_lines_match_brute_force(spark, data_dir):
    path = f"{data_dir}/odd/admission_lines.parquet"
    parsed = parse_admission_lines(spark.read.parquet(path))
    expected = Counter()
    for row in _table_rows(path):
        rec = bf.admission(row["value"])
        if rec is not None:
            expected[(rec[0], rec[1], rec[2], rec[3] / 1000.0)] += 1
    got = Counter(tuple(r) for r in parsed.accepted.select("id", "name", "age", "admission_timestamp").collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lane_messages_match_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/lane_messages.parquet"
    readings = lanes.valid_readings(spark.read.parquet(path))
    expected, invalid = {}, set()
    for row in _table_rows(path):
        rec = bf.lane_reading(row["value"])
        if rec is None:
            invalid.add(row["message_id"])
        else:
            expected[row["message_id"]] = rec[1:]
    got = {
        r.message_id: (r.latitude, r.longitude, r.highway, r.direction, r.lane, r.speed)
        for r in readings.collect()
    }
    assert got == expected
    rejects = {r.message_id for r in lanes.invalid_messages(spark.read.parquet(path)).collect()}
    assert rejects == invalid


def test_lane_reading_times_are_utc(spark):
    # A made-up message.
    rows = spark.createDataFrame([("1", "2026-03-02 06:00:00.265,45.13,-93.5,H1,N,2,66.2")], "message_id string, value string")
    parsed = parse_lane_messages(rows).accepted.select(F.unix_micros("timestamp").alias("us")).first()
    assert parsed.us == 1772431200265000


def test_distinct_player_estimates_within_five_percent(spark, data_dir):
    from eventide.plans import game

    folder = f"{data_dir}/sf0.1"
    exact: dict = {}
    for row in _table_rows(f"{folder}/game_lines.parquet"):
        event = bf.game_event(row["value"])
        if event is not None:
            exact.setdefault(event[3] // 3_600_000, set()).add(event[0])
    got = {
        r.window_start.timestamp() // 3600: r.distinct_users
        for r in game.approx_distinct_users_per_hour_job(spark, folder).collect()
    }
    assert set(got) == set(exact)
    for hour, users in exact.items():
        assert abs(got[hour] - len(users)) <= 0.05 * len(users), hour


def test_sensor_ids_have_no_exponents(spark):
    values = [(0.0001, "0.0001"), (-1.25e-7, "-0.000000125"), (12345678.5, "12345678.5"), (1e7, "10000000.0"), (45.13, "45.13"), (2.0, "2.0")]
    rows = spark.createDataFrame(values, "value double, text string")
    assert [r.made for r in rows.select(shortest_decimal(F.col("value")).alias("made")).collect()] == [text for _, text in values]
    sensor = spark.createDataFrame([(0.0001, -93.5, "E10", "E", 2)], "latitude double, longitude double, highway string, direction string, lane bigint")
    assert sensor.select(lanes.sensor_id()).first()[0] == "0.0001,-93.5,E10,E,2"


def test_work_folder_of_a_cluster_must_be_named():
    class Session:
        """Stands for a session on a cluster whose settings name no folder."""

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(dict)
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Session)
