"""Stream sinks that stay exactly-once across restarts and replays.

An update log keeps every row a stateful query emits, tagged with its
micro-batch id and written as that batch's own partition. A batch that is
replayed after a failure overwrites its partition, so it never counts twice.
The current answer is the last update per key (:func:`latest_updates`). Every so
many batches the log also takes a snapshot of it, so that a read goes through
one snapshot and the batches after it, however long the stream has run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.aggregates import latest_per_key

BATCH_ID, KIND = "batch_id", "kind"
UPDATES, SNAPSHOT = "updates", "snapshot"
SNAPSHOT_EVERY = 20


def write_batch_partition(rows: DataFrame, batch_id: int, folder: str, kind: str = UPDATES) -> None:
    """Write one micro-batch, or the snapshot up to it, as a partition of
    ``folder``, replacing what an earlier attempt of the same batch wrote."""
    (
        rows.withColumns({KIND: F.lit(kind), BATCH_ID: F.lit(batch_id).cast("bigint")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(KIND, BATCH_ID)
        .parquet(folder)
    )


def batch_log_writer(
    folder: str, keys: list[str] | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """Handler that logs each micro-batch in ``folder``. With ``keys`` it takes a
    snapshot of the last update per key after every ``snapshot_every`` batches."""

    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch_partition(rows, batch_id, folder)
        if keys and (batch_id + 1) % snapshot_every == 0:
            write_batch_partition(latest_updates(rows.sparkSession, folder, keys), batch_id, folder, SNAPSHOT)

    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_STATE_PARTITION = 1_000_000


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which holds more than
    memory does and which timers need. Keys aren't counted: that looks up every key
    once more when it is written, which takes longer the more keys there are."""
    with _setting(spark, STATE_STORE, ROCKSDB), _setting(spark, COUNT_KEYS, "false"):
        yield


@contextmanager
def state_partitioned_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Streams first started inside cut their state into two partitions per core, or
    more where ``rows``, the input expected in all, would make them large. Every
    micro-batch commits each partition of each stateful step to the checkpoint,
    however few rows it has, so a session's many shuffle partitions cost more than
    the rows do. The number stays with the checkpoint."""
    partitions = max(2 * spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_STATE_PARTITION))
    with _setting(spark, SHUFFLE_PARTITIONS, str(partitions)):
        yield


def start_stream(
    rows: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``rows`` with its offsets and state in ``checkpoint``; each
    micro-batch goes to ``handler`` (``foreachBatch``). ``available_now`` runs
    what has arrived and stops; ``processing_time`` keeps triggering."""
    writer = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def read_log(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Every logged row with its batch id. Where no row may have been logged yet,
    ``schema`` names the columns."""
    reader = spark.read.schema(f"{schema}, {KIND} string, {BATCH_ID} long") if schema else spark.read
    return reader.parquet(folder).where(F.col(KIND) == UPDATES).drop(KIND)


def recent_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished snapshot and the batches after it.

    A snapshot is finished once a later batch is in the log, since batches run
    one after another; one that a failure cut short is never read."""
    log = spark.read.parquet(folder)
    written = {re.search(rf"/{KIND}=(\w+)/{BATCH_ID}=(\d+)/", path).groups() for path in log.inputFiles()}
    last_batch = max((int(batch) for kind, batch in written if kind == UPDATES), default=-1)
    through = max((int(batch) for kind, batch in written if kind == SNAPSHOT and int(batch) < last_batch), default=-1)
    kind, batch_id = F.col(KIND), F.col(BATCH_ID)
    return log.where(((kind == SNAPSHOT) & (batch_id == through)) | ((kind == UPDATES) & (batch_id > through))).drop(KIND)


def latest_updates(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The last row emitted per key, without the batch id."""
    return latest_per_key(recent_updates(spark, folder), keys, [BATCH_ID]).drop(BATCH_ID)
