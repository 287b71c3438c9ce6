"""Daily view counts closed by a lateness allowance.

Event time is the start of the event's date, and the date itself is the
grouping key. A day closes once the watermark (the newest event time seen,
less the allowance) passes it, that is once an event dated more than the
allowance after it has arrived; its counts are then appended once, and
events for a closed day that arrive later are dropped. State only holds the
days still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import date_value
from adrank.operators.filters import active_only, known_product_day
from adrank.streaming.common import state_partitions


def closed_daily_views(
    stream: DataFrame, active: DataFrame, allowed_lateness_days: int = 3, as_of=None
) -> DataFrame:
    """Per active advertiser, product and date: views, emitted once the day closes.

    Rows dated after ``as_of`` (the current date unless given) are left out before
    the watermark sees them, so a wrong date can't close days early.
    """
    if allowed_lateness_days < 0:
        raise ValueError("allowed_lateness_days must not be negative")
    last = F.current_date() if as_of is None else F.lit(date_value(as_of))
    known = known_product_day(stream).where(F.col("date") <= last)
    timed = active_only(known, active).withColumn(
        "event_time", F.col("date").cast("timestamp")
    )
    return (
        timed.withWatermark("event_time", f"{int(allowed_lateness_days)} days")
        .groupBy("event_time", "advertiser_id", "product_id")
        .agg(F.count(F.lit(1)).alias("views"))
        .select("advertiser_id", "product_id", F.col("event_time").cast("date").alias("date"), "views")
    )


def start_closed_daily_views(
    stream: DataFrame,
    active: DataFrame,
    target: str,
    checkpoint: str,
    allowed_lateness_days: int = 3,
    available_now: bool = True,
    partitions: int | None = None,
    as_of=None,
    files_per_day: int = 8,
):
    """Append each closed day's counts to a date-partitioned table, exactly once.

    The closed rows are gathered by date and product before the sink, so each
    batch writes at most ``files_per_day`` files per closed day, by as many tasks.
    ``partitions`` is the number of state partitions, fixed for
    the life of the checkpoint; by default the cluster's parallelism.
    """
    spark = stream.sparkSession
    writer = (
        closed_daily_views(stream, active, allowed_lateness_days, as_of)
        .repartition("date", F.pmod(F.xxhash64("advertiser_id", "product_id"), F.lit(files_per_day)))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return writer.start(target)
