"""Physical plan shapes of the headline jobs."""

from __future__ import annotations

import re

import pytest

from eventide.plans import admissions, census, game, lanes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job, exchanges",
    [
        (game.team_scores_job, 1),
        (game.hourly_team_scores_job, 1),
        (admissions.daily_admissions_by_age_band_job, 1),
        (lanes.average_speeds_backfill_job, 2),
        (census.census_daily_totals_job, 1),
    ],
)
def test_one_exchange_per_aggregate_and_no_python(spark, data_dir, job, exchanges):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == exchanges
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_scans_read_only_the_line_column(spark, data_dir):
    plan = _plan(game.team_scores_job(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<value:string>" in plan


def test_census_scan_reads_only_grouped_columns(spark, data_dir):
    plan = _plan(census.census_daily_totals_job(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<hospital:string,count_date:date,patient_count:bigint>" in plan
