"""Stream sources, triggers and idempotent per-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def event_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``path`` as a stream with a declared schema.

    ``file_glob`` limits the stream to matching file names, for a folder
    that holds several tables; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the available-now trigger, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def start(
    df: DataFrame,
    checkpoint: str,
    batch_writer: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its own checkpoint folder."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing any earlier attempt.

    A replayed batch overwrites its own partition, so each row is stored
    exactly once however often the batch runs; readers see the union of all
    batch partitions.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table stored either as a folder of files or as one file.

    A folder is streamed as it is; a single file is streamed from its parent
    folder with a file-name filter, since a file stream needs a folder.
    """
    trimmed = path.rstrip("/")
    name = trimmed.rsplit("/", 1)[-1]
    files = spark.read.schema(schema).parquet(trimmed).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        parent = trimmed.rsplit("/", 1)[0] if "/" in trimmed else "."
        return event_stream(spark, parent, schema, name, max_files_per_trigger)
    return event_stream(spark, trimmed, schema, None, max_files_per_trigger)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start stateful queries with ``partitions`` state partitions, then restore the session.

    A query copies the session's shuffle partition count when it starts and
    keeps it in its checkpoint for every restart, so the count is chosen
    here, from the cluster's parallelism by default, rather than inherited
    from whatever the session holds.
    """
    count = int(partitions or spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    try:
        yield count
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
