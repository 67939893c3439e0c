"""Micro-batch plumbing shared by the streaming jobs.

Landed lines arrive as Parquet files in landing order; each micro-batch may
carry several landings, and every rule that depends on arrival order is
evaluated on ``landed_at`` inside the batch, so results do not depend on how
landings are grouped into batches.  A landing must arrive whole.

What a job has to remember of keys and customers lives in Spark's state store,
as a streaming aggregation in update mode.  Each micro-batch writes what it
changed under ``<out>/batch_id=<n>`` and overwrites only its own folder, so a
retried batch gives the same result, and a restart resumes from the streaming
checkpoint without writing a row twice.  The number of state partitions is that
of ``spark.sql.shuffle.partitions`` when a stream first starts.

State is kept by RocksDB on the executors' disks, with bounded memory, since it grows
with all keys ever seen; Spark's default store holds it in the executors' heaps.  A
session that names a store of its own keeps it, as does a stream that began with one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.schema import BATCH_COLUMNS, RAW_COLUMNS
from tillhouse.session import path_exists

LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*RAW_COLUMNS, *BATCH_COLUMNS]]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed lines from Parquet files appearing under ``path``,
    oldest files first.  A micro-batch takes all new files, or at most
    ``files_per_batch``, where every landing is one file."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def with_clock(stream: DataFrame) -> DataFrame:
    """Add ``_clock``, which stands still within a micro-batch, retries included."""
    return stream.withColumn("_clock", F.current_timestamp())


def first_seen() -> Column:
    """In an aggregation of rows with a clock: whether a group's first row came
    in this micro-batch."""
    return F.min("_clock") == F.max("_clock")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent on retry)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows written by all micro-batches, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)


def read_batch(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by one micro-batch; none before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start within keep their state on disk; the session's settings are put back."""
    before = {name: value for name, value in spark.conf.getAll.items() if name in STATE_ON_DISK}
    if STATE_STORE in before:
        yield
        return
    added = {name: value for name, value in STATE_ON_DISK.items() if name not in before}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def run_to_end(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "append"
):
    """Process every available landing, then stop; progress and state are kept
    in ``checkpoint``, so a later run continues where this one ended."""
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _state_on_disk(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
