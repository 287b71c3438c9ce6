"""Streaming validation and clean appends of event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.operators.filters import active_only
from adrank.plans.quality import ADS_SOURCE, VIEWS_SOURCE, classify_events
from adrank.streaming.common import start, write_batch


def start_event_quarantine(
    spark: SparkSession,
    stream: DataFrame,
    active: DataFrame,
    work: str,
    as_of,
    available_now: bool = True,
):
    """Route each arriving event to ``{work}/quarantine`` (with its reason) or ``{work}/valid``.

    Both outputs of a micro-batch are written under its batch id, so a
    replayed batch replaces its own rows and every input row lands exactly
    once in one of the two tables.
    """
    source = ADS_SOURCE if "type" in stream.columns else VIEWS_SOURCE
    columns = stream.columns
    classified = classify_events(stream, active, as_of, source).drop("source")
    if "type" not in columns:
        classified = classified.drop("type")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("reason").isNotNull()), f"{work}/quarantine", batch_id)
        write_batch(
            batch.where(F.col("reason").isNull()).select(*columns), f"{work}/valid", batch_id
        )
        batch.unpersist()

    return start(classified, f"{work}/checkpoint", write, "append", available_now)


def start_active_events_sink(
    spark: SparkSession,
    stream: DataFrame,
    active: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append the events of listed advertisers to a date-partitioned table, exactly once.

    Spark's file sink records each committed batch in the table's own log,
    so a restart neither loses nor repeats rows, and readers that go through
    Spark see only committed files.
    """
    writer = (
        active_only(stream, active)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
