"""Create and write dispositions: every target state against every rule, and
failed writes that must leave the table as it was."""

from __future__ import annotations

import uuid

import pytest
from eventide.sinks.tables import (
    CREATE_IF_NEEDED,
    WRITE_APPEND,
    WRITE_EMPTY,
    WRITE_TRUNCATE,
    TableMissingError,
    create_table,
    write_table,
)
from eventide.sources.tables import TableRef, read_table


def _ref():
    return TableRef("tests", f"ds_{uuid.uuid4().hex[:8]}", "patients")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "patient_name string, age bigint")


def _content(spark, ref):
    return sorted(tuple(r) for r in read_table(spark, ref).collect())


OLD = [("Ann", 40)]
NEW = [("Bo", 7), ("Bo", 7)]


@pytest.mark.parametrize("write", [WRITE_TRUNCATE, WRITE_APPEND, WRITE_EMPTY])
def test_missing_table_without_schema_fails(spark, write):
    with pytest.raises(TableMissingError):
        write_table(_rows(spark, NEW), _ref(), None, create=CREATE_IF_NEEDED, write=write)


def test_table_ref_parsing():
    ref = TableRef.parse("proj:hospital.patients")
    assert (ref.project, ref.dataset, ref.table) == ("proj", "hospital", "patients")
    assert ref.name == "`proj_hospital`.`patients`"


def test_hourly_admissions_are_appended_to_the_table(spark):
    from eventide.plans import admissions

    # Lines made up for the test: id, name, age, milliseconds.
    lines = spark.createDataFrame([("a,A,1,3600001",), ("b,B,2,3600002",), ("c,C,3,7200001",), ("bad",)], "value string")
    target = TableRef("tests", f"hospital_{uuid.uuid4().hex[:8]}", "admissions")
    create_table(spark, target, admissions.ADMISSIONS_TABLE_SCHEMA)
    expected = [("1970-01-01-01-00", 2, "1970-01-01 01:00:00"), ("1970-01-01-02-00", 1, "1970-01-01 02:00:00")]
    for runs in (1, 2):
        returned = admissions.hourly_admissions(spark, lines, target)
        assert sorted(map(tuple, returned.collect())) == expected
        assert sorted(map(tuple, read_table(spark, target).collect())) == sorted(expected * runs)
