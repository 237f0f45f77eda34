"""Column expressions: CSV fields, strict numbers, times and text."""

from eventide.functions.csv import comma_fields, csv_fields, field
from eventide.functions.numbers import (
    finite_double,
    millis_to_seconds,
    plain_integer,
    shortest_decimal,
    strict_integer,
)
from eventide.functions.times import (
    bucket_start_millis,
    millis_to_timestamp,
    parse_date,
    parse_minute,
    parse_reading_time,
    window_label,
    window_start_text,
)

__all__ = [
    "bucket_start_millis",
    "comma_fields",
    "csv_fields",
    "field",
    "finite_double",
    "millis_to_seconds",
    "millis_to_timestamp",
    "parse_date",
    "parse_minute",
    "parse_reading_time",
    "plain_integer",
    "shortest_decimal",
    "strict_integer",
    "window_label",
    "window_start_text",
]
