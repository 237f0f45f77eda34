"""Operators whose result SQL can state, on whole tables."""

from collections import Counter

import duckdb
import pytest

from eventide.llm import exact_copies, repeated_lines, warc


@pytest.mark.parametrize(
    "job, sql",
    [
        (exact_copies.exact_copies_job, exact_copies.EXACT_COPIES_SQL),
        (repeated_lines.repeated_lines_job, repeated_lines.REPEATED_LINES_SQL),
        (warc.archive_pages_job, warc.ARCHIVED_PAGES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_dir, job, sql, scale):
    con = duckdb.connect()
    for name in ("documents", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{name}.parquet')")
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    got = Counter(tuple(row) for row in job(spark, f"{data_dir}/{scale}").select(*names).collect())
    assert got == Counter(expected.fetchall())
