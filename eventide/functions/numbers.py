"""Strict text-to-number conversions as Spark columns.

Each returns null where the text is not a number of the wanted kind, so a
caller can both keep the value and flag the record as rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as a line-oriented reader accepts it: optional surrounding white
# space, an optional sign, ASCII digits with single underscores between digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+(?:_[0-9]+)*\s*$"
# A plain or exponent-notation decimal number, no spaces, no NaN or infinity.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# An integer with an optional sign and nothing else.
PLAIN_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _edges(text: Column) -> tuple[Column, Column]:
    return F.substring(text, 1, 1), F.substring(text, -1, 1)


def _is_digit(char: Column) -> Column:
    return char.between("0", "9")


def strict_integer(text: Column) -> Column:
    """64-bit integer of ``text`` under :data:`INTEGER_TEXT`; null if it does not
    match or does not fit in a signed 64-bit integer.

    Most text skips the regular expression: with spaces trimmed, a value that
    starts with a sign or digit, ends with a digit and has no underscore is
    exactly what Spark's integer cast accepts (the cast trims nothing further,
    and rejects anything else inside). Other text, such as tabs, underscores
    or junk, goes through the full pattern."""
    core = F.trim(text)
    first, last = _edges(core)
    simple = (F.instr(text, "_") == 0) & (first.isin("+", "-") | _is_digit(first)) & _is_digit(last)
    digits = F.regexp_replace(text, r"[\s_]", "")
    exact = F.when(text.rlike(INTEGER_TEXT), digits.try_cast("bigint"))
    return F.when(simple, core.try_cast("bigint")).otherwise(exact)


def plain_integer(text: Column) -> Column:
    """64-bit integer of ``text`` under :data:`PLAIN_INTEGER_TEXT`, else null.
    A sign or digit first and a digit last leave the cast nothing to trim."""
    first, last = _edges(text)
    return F.when((first.isin("+", "-") | _is_digit(first)) & _is_digit(last), text.try_cast("bigint"))


def finite_double(text: Column) -> Column:
    """Double of ``text`` under :data:`DECIMAL_TEXT`; null when the text does not
    match or the value overflows to an infinity.

    Text that starts with a sign, dot or digit, ends with a dot or digit and
    holds no ``x`` is cast: that rules out padding, NaN and infinity words,
    float-type suffixes and hexadecimal forms, so the cast accepts exactly the
    pattern. Any other text cannot match it."""
    first, last = _edges(text)
    simple = (
        (first.isin("+", "-", ".") | _is_digit(first))
        & (_is_digit(last) | (last == "."))
        & (F.instr(text, "x") == 0)
        & (F.instr(text, "X") == 0)
    )
    value = F.when(simple, text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def shortest_decimal(value: Column) -> Column:
    """Text of a double in its shortest round-trip decimal form (``45.13``,
    ``-93.5``, ``2.0``). Spark writes very small and very large ones with an
    exponent, which is resolved here."""
    text = value.cast("string")
    return F.when(text.contains("E"), F.call_function("format_number", value, F.lit("0.0" + "#" * 330))).otherwise(text)


def millis_to_seconds(millis: Column) -> Column:
    """Epoch milliseconds to fractional epoch seconds."""
    return millis / F.lit(1000.0)


def strict_integer_sql(text: str) -> str:
    """:func:`strict_integer` as a DuckDB SQL expression, for reference queries."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+(?:_[0-9]+)*\\s*') "
        f"THEN TRY_CAST(regexp_replace({text}, '[\\s_]', '', 'g') AS BIGINT) END"
    )


def finite_double_sql(text: str) -> str:
    """:func:`finite_double` as a DuckDB SQL expression."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    )
