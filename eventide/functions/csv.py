"""Quote-aware splitting of one CSV line into its fields, as a Spark column.

The rules are those of a classic CSV line reader with a comma separator and
double-quote quoting:

* a field that starts with a quote runs to the next lone quote; a doubled
  quote inside it stands for one quote; any text between the closing quote and
  the next comma is kept as written;
* a quote that does not start a field is an ordinary character;
* an opening quote that is never closed swallows the rest of the line;
* a trailing comma ends the line with one empty field.

Everything runs inside the JVM: a plain ``split`` for the (common) lines
without a quote, and one regular expression plus a higher-order ``transform``
for the others. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One raw field token per match, in order, each after its leading comma (the
# line gets one in front, so no match is empty and no separator is skipped): a
# quoted field (possessive, so a doubled quote is never split) with its
# unquoted tail, an unclosed quoted field up to the end of the line, an
# unquoted field, or an empty field.
FIELD_TOKEN = r',("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+$|[^,"][^,]*|)'
_QUOTED_BODY = r'^"((?:[^"]|"")*+)'
_AFTER_CLOSING_QUOTE = r'^"(?:[^"]|"")*+"(.*)$'


def _unquote(token: Column) -> Column:
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, _AFTER_CLOSING_QUOTE, 1)
    return F.when(token.startswith('"'), F.concat(body, tail)).otherwise(token)


def csv_fields(line: Column) -> Column:
    """``array<string>`` of the fields of ``line``; a null line gives null."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.transform(tokens, _unquote))


def comma_fields(line: Column) -> Column:
    """Fields of a line split at every comma, with no quoting."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def csv_fields_sql(column: str) -> str:
    """The same field split as a DuckDB SQL expression, for reference queries."""
    return (
        f"CASE WHEN strpos({column}, '\"') = 0 THEN string_split({column}, ',') "
        f"ELSE list_transform(regexp_extract_all(',' || {column}, '{FIELD_TOKEN.replace('*+', '*')}', 1), "
        "lambda t: CASE WHEN starts_with(t, '\"') "
        "THEN replace(regexp_extract(t, '^\"((?:[^\"]|\"\")*)', 1), '\"\"', '\"') "
        "|| regexp_extract(t, '^\"(?:[^\"]|\"\")*\"(.*)$', 1) ELSE t END) END"
    )
