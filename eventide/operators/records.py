"""Parsers that turn raw lines and messages into typed records.

Each parser classifies every input row once: it computes the typed fields and
an acceptance flag in one projection, counts the rejected rows with
``DataFrame.observe`` (the metric named by the caller, such as
``num_parse_errors``), and exposes two views of the same plan: the accepted
records and the rejected rows exactly as read. The observe node also keeps the
optimizer from copying the (regex-heavy) field split into the later filters,
so each line is tokenized once.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.csv import comma_fields, csv_fields, field
from eventide.functions.numbers import finite_double, millis_to_seconds, plain_integer, strict_integer
from eventide.functions.times import parse_reading_time

LOG = logging.getLogger("eventide.records")
ACCEPTED = "_accepted"
_FIELDS = "_fields"
_counter = itertools.count()


@dataclass
class Parsed:
    """Accepted records and rejected rows of one classification pass."""

    classified: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    observation: Observation | str
    metric: str

    def rejected_count(self) -> int:
        """The rejected-row counter of a batch plan; available once an action
        has run on one of the views. A stream reports it per micro-batch in
        ``observedMetrics`` of its progress, under the observation's name."""
        if isinstance(self.observation, str):
            raise ValueError("a stream reports its counter in query progress")
        return int(self.observation.get.get(self.metric, 0))

    def log_rejected(self, what: str) -> int:
        """Log the counter after an action has run on this plan; returns it."""
        rejected = self.rejected_count()
        LOG.info("%s: %d %s", what, rejected, self.metric)
        return rejected


def _classify(rows: DataFrame, typed: list[Column], ok: Column, metric: str) -> tuple[DataFrame, Observation | str]:
    name = f"{metric}_{next(_counter)}"
    observation: Observation | str = name if rows.isStreaming else Observation(name)
    keep = [F.col(c) for c in rows.columns if c != _FIELDS]
    # The flag reads the typed columns, so each field is converted once.
    typed_rows = rows.select(*keep, *typed)
    classified = typed_rows.withColumn(ACCEPTED, ok).observe(
        observation, F.count_if(~F.col(ACCEPTED)).alias(metric), F.count(F.lit(1)).alias("rows_seen")
    )
    return classified, observation


def parse_game_lines(lines: DataFrame, metric: str = "num_parse_errors") -> Parsed:
    """Game-event CSV lines ``user,team,score,timestamp_ms`` to typed events.

    ``lines`` needs a ``value`` column; any other columns (file name, line
    number) ride along. A line is accepted when it has at least four fields and
    fields 3 and 4 are integers (see :func:`strict_integer`); user and team are
    kept exactly as written. Accepted rows carry ``user, team, score,
    timestamp`` (fractional epoch seconds) and ``event_ms``.
    """
    staged = lines.withColumn(_FIELDS, csv_fields(F.col("value")))
    f = F.col(_FIELDS)
    score = strict_integer(field(f, 3))
    event_ms = strict_integer(field(f, 4))
    typed = [
        field(f, 1).alias("user"),
        field(f, 2).alias("team"),
        score.alias("score"),
        event_ms.alias("event_ms"),
    ]
    ok = F.col("score").isNotNull() & F.col("event_ms").isNotNull()
    classified, observation = _classify(staged, typed, ok, metric)
    extra = [c for c in lines.columns if c != "value"]
    accepted = classified.where(F.col(ACCEPTED)).select(
        *extra,
        "user",
        "team",
        "score",
        millis_to_seconds(F.col("event_ms")).alias("timestamp"),
        "event_ms",
    )
    rejected = classified.where(~F.col(ACCEPTED)).select(*lines.columns)
    return Parsed(classified, accepted, rejected, observation, metric)


def parse_admission_lines(lines: DataFrame, metric: str = "parse_errors") -> Parsed:
    """Admission CSV lines ``id,name,age,admission_timestamp_ms`` to typed records.

    Same acceptance rule as game lines, with age and time as the integer
    fields. Accepted rows carry ``id, name, age, admission_timestamp``
    (fractional seconds) and ``event_ms``.
    """
    staged = lines.withColumn(_FIELDS, csv_fields(F.col("value")))
    f = F.col(_FIELDS)
    age = strict_integer(field(f, 3))
    event_ms = strict_integer(field(f, 4))
    typed = [
        field(f, 1).alias("id"),
        field(f, 2).alias("name"),
        age.alias("age"),
        event_ms.alias("event_ms"),
    ]
    ok = F.col("age").isNotNull() & F.col("event_ms").isNotNull()
    classified, observation = _classify(staged, typed, ok, metric)
    extra = [c for c in lines.columns if c != "value"]
    accepted = classified.where(F.col(ACCEPTED)).select(
        *extra,
        "id",
        "name",
        "age",
        millis_to_seconds(F.col("event_ms")).alias("admission_timestamp"),
        "event_ms",
    )
    rejected = classified.where(~F.col(ACCEPTED)).select(*lines.columns)
    return Parsed(classified, accepted, rejected, observation, metric)


SENSOR_COLUMNS = ("latitude", "longitude", "highway", "direction", "lane")
READING_COLUMNS = ("timestamp", *SENSOR_COLUMNS, "speed")


def parse_lane_messages(messages: DataFrame, metric: str = "invalid_messages") -> Parsed:
    """Lane-sensor messages to typed readings.

    The payload ``timestamp,latitude,longitude,highway,direction,lane,speed``
    is split at every comma; extra fields are ignored. Latitude, longitude and
    speed must be finite decimals, lane an integer and the time
    ``yyyy-MM-dd HH:mm:ss[.fraction]`` (UTC). Redeliveries are not removed here
    (see :func:`distinct_messages`), so the same plan serves a stream.
    """
    staged = messages.withColumn(_FIELDS, comma_fields(F.col("value")))
    f = F.col(_FIELDS)
    parsed = {
        "timestamp": parse_reading_time(field(f, 1)),
        "latitude": finite_double(field(f, 2)),
        "longitude": finite_double(field(f, 3)),
        "highway": field(f, 4),
        "direction": field(f, 5),
        "lane": plain_integer(field(f, 6)),
        "speed": finite_double(field(f, 7)),
    }
    typed = [expr.alias(name) for name, expr in parsed.items()]
    # Seven fields are present whenever the seventh (speed) parsed.
    ok = F.lit(True)
    for name in ("timestamp", "latitude", "longitude", "lane", "speed"):
        ok = ok & F.col(name).isNotNull()
    classified, observation = _classify(staged, typed, F.coalesce(ok, F.lit(False)), metric)
    extra = [c for c in messages.columns if c != "value"]
    accepted = classified.where(F.col(ACCEPTED)).select(*extra, *READING_COLUMNS)
    rejected = classified.where(~F.col(ACCEPTED)).select(*messages.columns)
    return Parsed(classified, accepted, rejected, observation, metric)


def distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per message. A redelivery repeats the id, publish time and
    payload exactly, so a whole-row distinct keeps one copy per id. It runs as
    a hash aggregate on all columns (copies meeting in one task are dropped
    before the shuffle); keeping "any row per id" instead would need a sort
    aggregate over every message."""
    return rows.distinct()
