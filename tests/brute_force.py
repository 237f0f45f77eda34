"""Plain-Python versions of the record rules, row by row, to check the Spark
plans against. Slow and obviously correct is the point."""

from __future__ import annotations

import csv
import json
import math
import re
from datetime import date, datetime, timezone

INTEGER = re.compile(r"^\s*[+-]?[0-9]+(?:_[0-9]+)*\s*$", re.ASCII)
DECIMAL = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
READING_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
PLAIN_INTEGER = re.compile(r"^[+-]?[0-9]+$")


def csv_split(line: str) -> list[str]:
    rows = list(csv.reader([line]))
    return rows[0] if rows else []


def strict_int(text: str | None) -> int | None:
    if text is None or not INTEGER.match(text):
        return None
    value = int(text.replace("_", "").strip())
    return value if -(2**63) <= value < 2**63 else None


def game_event(line: str) -> tuple[str, str, int, int] | None:
    """(user, team, score, time_ms) of an accepted line, else None."""
    fields = csv_split(line)
    if len(fields) < 4:
        return None
    score, millis = strict_int(fields[2]), strict_int(fields[3])
    if score is None or millis is None:
        return None
    return fields[0], fields[1], score, millis


def admission(line: str) -> tuple[str, str, int, int] | None:
    return game_event(line)


def finite(text: str) -> float | None:
    if not DECIMAL.match(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def lane_reading(value: str) -> tuple | None:
    fields = value.split(",")
    if len(fields) < 7:
        return None
    stamp = fields[0]
    if not READING_TIME.match(stamp):
        return None
    try:
        moment = datetime.strptime(stamp[:26] if "." in stamp else stamp, "%Y-%m-%d %H:%M:%S.%f" if "." in stamp else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    lat, lon, speed = finite(fields[1]), finite(fields[2]), finite(fields[6])
    lane = int(fields[5]) if PLAIN_INTEGER.match(fields[5]) else None
    if None in (lat, lon, speed, lane):
        return None
    return moment.replace(tzinfo=timezone.utc), lat, lon, fields[3], fields[4], lane, speed


def parse_day(text: str | None) -> date | None:
    if text is None or not DAY.match(text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def landing_line(file_name: str, line_no: int, payload: bytes) -> tuple | None | str:
    """'header' for a CSV header, None for a rejected line, else the record."""
    text = payload.decode("utf-8", errors="replace")
    is_csv = re.search(r"\.csv(\.gz)?$", file_name) is not None
    is_json = re.search(r"\.json(\.gz)?$", file_name) is not None
    if is_csv and line_no == 1:
        return "header"
    if text == "" or not (is_csv or is_json):
        return None
    if is_csv:
        fields = csv_split(text)
        if len(fields) < 4:
            return None
        ward, hospital, day = strict_int(fields[0]), fields[1], parse_day(fields[2])
        count_text = fields[3]
        count = None if count_text == "" else strict_int(count_text)
        if ward is None or day is None or (count_text != "" and count is None):
            return None
        return ward, hospital, day, count
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v)
        return str(v)

    ward_text, count_text = as_text(obj.get("ward_id")), as_text(obj.get("patient_count"))
    ward = int(ward_text) if ward_text is not None and PLAIN_INTEGER.match(ward_text) else None
    day = parse_day(as_text(obj.get("count_date")))
    if count_text is None or count_text == "":
        count, count_ok = None, True
    else:
        count = int(count_text) if PLAIN_INTEGER.match(count_text) else None
        count_ok = count is not None
    if ward is None or day is None or not count_ok:
        return None
    return ward, as_text(obj.get("hospital")), day, count
