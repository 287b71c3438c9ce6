"""Report advertisers whose page views stop arriving.

Each micro-batch continues from what the one before it stored: every advertiser's
newest view and the views since its last silence. Silences and this state are
written under the batch's id, so a replayed batch finds the same state and
replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.operators.filters import active_only
from adrank.streaming.common import start, write_batch

SILENCES = "advertiser_id string, last_view_at timestamp_ntz, views long"
_STATE = "advertiser_id string, first timestamp_ntz, last timestamp_ntz, views long, newest timestamp_ntz"


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """The silences reported so far: ``advertiser_id``, ``last_view_at`` and ``views``."""
    return spark.read.schema(SILENCES).parquet(f"{table}/silences").select("advertiser_id", "last_view_at", "views")


def _stretches(batch: DataFrame) -> DataFrame:
    """First and last arrival and the number of views per advertiser and hour.

    A silence is longer than an hour, so it lies between two of these rows; they are
    combined before the shuffle, so a busy advertiser costs no more than any other.
    """
    hour = F.date_trunc("hour", "arrived_at")
    return batch.groupBy("advertiser_id", hour.alias("hour")).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count(F.lit(1)).alias("views")
    ).drop("hour")


def start_silence_reports(
    spark: SparkSession,
    arrivals: DataFrame,
    active: DataFrame,
    table: str,
    checkpoint: str,
    quiet: dt.timedelta = dt.timedelta(days=7),
    available_now: bool = True,
):
    """Report each active advertiser once when no view of it arrives for longer than ``quiet``.

    ``arrivals`` is the view log in order of arrival, with ``arrived_at``. A silence is
    stored as soon as any row of the log, of whatever advertiser, is that much newer than
    the advertiser's last view; see ``read_silences``. ``views`` counts the advertiser's
    views since its previous silence. An advertiser that returns can be reported again.
    """
    if quiet < dt.timedelta(hours=2):
        raise ValueError("quiet must be two hours or more")
    spark.createDataFrame([], SILENCES + ", batch_id int").write.mode("append").partitionBy("batch_id").parquet(
        f"{table}/silences"
    )
    # Batches take turns with two states, so the one that a batch starts from outlasts its attempts.
    states = [f"{table}/state-{turn}" for turn in range(2)]
    for path in states:
        spark.createDataFrame([], _STATE).write.mode("append").parquet(path)
    listed = active.select("advertiser_id").where("advertiser_id is not null").distinct()
    by_arrival = "partition by advertiser_id order by first, last"

    def write(batch: DataFrame, batch_id: int) -> None:
        state = spark.read.schema(_STATE).parquet(states[(batch_id + 1) % 2])
        newest = batch.select("arrived_at").union(state.select("newest")).agg(F.max("arrived_at")).first()[0]
        rows = _stretches(active_only(batch, listed)).unionByName(
            state.where("advertiser_id is not null").select("advertiser_id", "first", "last", "views")
        )
        following = F.coalesce(F.expr(f"lead(first) over ({by_arrival})"), F.lit(newest).cast("timestamp_ntz"))
        # Stretches with as many silences from there on lie between the same two.
        silences = F.expr(f"count_if(ends) over ({by_arrival} rows between current row and unbounded following)")
        periods = (
            rows.withColumn("ends", following > F.col("last") + F.lit(quiet))
            .withColumn("silences", silences)
            .groupBy("advertiser_id", "silences")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("views").alias("views"),
                F.bool_or("ends").alias("silent"),
            )
        )
        found = periods.where("silent").select("advertiser_id", F.col("last").alias("last_view_at"), "views")
        write_batch(found, f"{table}/silences", batch_id)
        # The row without an advertiser keeps the newest arrival of the log.
        clock = spark.createDataFrame([(None, None, None, None, newest)], _STATE)
        going_on = periods.where("not silent").select(
            "advertiser_id", "first", "last", "views", F.lit(None).cast("timestamp_ntz").alias("newest")
        )
        going_on.unionByName(clock).write.mode("overwrite").parquet(states[batch_id % 2])

    return start(arrivals, checkpoint, write, "append", available_now)
