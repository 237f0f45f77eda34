"""Writing many batches at once equals writing them one after another."""

import uuid

import pytest

from eventide.plans.patients import PATIENT_SCHEMA, write_batches
from eventide.sinks.tables import (
    CREATE_IF_NEEDED,
    CREATE_NEVER,
    WRITE_APPEND,
    WRITE_EMPTY,
    WRITE_TRUNCATE,
    TableMissingError,
    table_exists,
    write_table,
)
from eventide.sources.tables import TableRef, read_table

#: Made-up patients; batches 1, 4 and 9 lack a required value.
BATCHES = [
    (1, "Ann", None), (1, "Bo", 7), (2, "Cy", 30), (2, "Cy", 30), (4, None, 5), (3, "Di", 61),
    (10, "Ed", 19), (10, "", -3), (9, None, None), (None, "Flo", 44),
]
OLD = [("Old", 90)]


def one_by_one(old, write):
    """The table and the batches written, as a plain loop leaves them."""
    table, written = list(old), []
    for batch in sorted({b for b, _, _ in BATCHES if b is not None}):
        rows = [(name, age) for b, name, age in BATCHES if b == batch]
        if any(None in row for row in rows) or (write == WRITE_EMPTY and table):
            continue
        table = rows if write == WRITE_TRUNCATE else table + rows
        written.append(batch)
    return sorted(table), written


@pytest.fixture
def target():
    return TableRef("tests", f"ds_{uuid.uuid4().hex[:8]}", "patients")


def frame(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, patient_name string, age long")


@pytest.mark.parametrize("old", [[], OLD])
@pytest.mark.parametrize("write", [WRITE_TRUNCATE, WRITE_APPEND, WRITE_EMPTY])
def test_batches_leave_what_single_writes_leave(spark, target, write, old):
    if old:
        write_table(spark.createDataFrame(old, "patient_name string, age long"), target, PATIENT_SCHEMA)
    outcomes = write_batches(frame(spark, BATCHES), target, CREATE_IF_NEEDED, write)
    table, written = one_by_one(old, write)
    assert sorted(map(tuple, read_table(spark, target).collect())) == table
    assert [o.batch_id for o in outcomes] == [1, 2, 3, 4, 9, 10]
    assert [o.batch_id for o in outcomes if o.written] == written
    assert all(o.written == (o.error is None) for o in outcomes)


@pytest.mark.parametrize("rows", [[], BATCHES[:2]])
@pytest.mark.parametrize("write", [WRITE_TRUNCATE, WRITE_APPEND, WRITE_EMPTY])
def test_without_a_passing_batch_the_table_keeps_its_rows(spark, target, write, rows):
    with pytest.raises(TableMissingError):
        write_batches(frame(spark, rows), target, CREATE_NEVER, write)
    assert not table_exists(spark, target)
    write_table(spark.createDataFrame(OLD, "patient_name string, age long"), target, PATIENT_SCHEMA)
    assert not any(o.written for o in write_batches(frame(spark, rows), target, CREATE_NEVER, write))
    assert list(map(tuple, read_table(spark, target).collect())) == OLD
