"""Streams: late data under a watermark, output modes, and restarts that
neither lose nor repeat input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventide.session import run_folder
from eventide.streaming.sinks import batch_log_writer, latest_updates, read_log, recent_updates

LATE_FILES = [[10, 20], [130], [30, 140], [40, 150], [400]]


def _arrive(spark, folder, batches):
    for i, seconds in enumerate(batches):
        path = f"{folder}/{i:03d}"
        spark.createDataFrame([(s,) for s in seconds], "t long").select(
            F.timestamp_seconds("t").alias("event_time")
        ).coalesce(1).write.parquet(path)
        # rising modification times, one file per micro-batch
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))


def test_replayed_batch_overwrites_its_own_partition(spark):
    from eventide.streaming.sinks import write_batch_partition

    folder = run_folder(spark, "replay")
    rows = spark.createDataFrame([("a", 1)], "k string, v long")
    write_batch_partition(rows, 0, folder)
    write_batch_partition(rows, 1, folder)
    write_batch_partition(rows, 1, folder)
    assert spark.read.parquet(folder).count() == 2


def test_snapshots_bound_what_a_read_of_the_log_touches(spark):
    folder = run_folder(spark, "snapshots")
    write = batch_log_writer(folder, ["k"], snapshot_every=3)
    expected = {}
    for batch in range(8):
        rows = [(f"k{batch % 4}", batch), ("hot", batch)]
        expected |= dict(rows)
        frame = spark.createDataFrame(rows, "k string, v long")
        write(frame, batch)
        if batch in (2, 5):  # a replay after the snapshot was taken
            assert {r.batch_id for r in recent_updates(spark, folder).collect()} == set(range(batch - 2, batch + 1)) | ({2} if batch == 5 else set())
            write(frame, batch)
        assert {r.k: r.v for r in latest_updates(spark, folder, ["k"]).collect()} == expected
    assert {r.batch_id for r in recent_updates(spark, folder).collect()} == {5, 6, 7}
    assert read_log(spark, folder).count() == 16


def _land(folder: str, name: str, frame, modified: int) -> None:
    """Write ``frame`` as one arriving file with the given modification time."""
    path = f"{folder}/{name}"
    frame.coalesce(1).write.parquet(path)
    for file in os.listdir(path):
        os.utime(os.path.join(path, file), (modified, modified))
