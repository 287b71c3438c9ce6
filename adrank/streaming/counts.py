"""Continuously maintained daily count tables.

Each micro-batch is counted on its own and its counts are stored under the
batch's id; a day's count is the sum over all batches. No batch rewrites what
another one stored, a replayed batch replaces only its own rows, and no state
is kept between batches, however late rows arrive. ``compact`` folds the
batches of a long-running stream together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from adrank import schemas
from adrank.operators.aggregates import counted_ad_events, daily_ad_counts, daily_view_counts
from adrank.operators.filters import active_only, known_product_day
from adrank.streaming.common import start, write_batch

DAILY_KEY = ["advertiser_id", "product_id", "date"]
DAILY_AD_COUNTS = StructType(
    schemas.DAILY_VIEWS.fields[:3] + [StructField("impressions", LongType()), StructField("clicks", LongType())]
)
COMPACTED = -1  # batch id of the rows that ``compact`` has folded together


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", IntegerType())])


def _stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(_with_batch(schema)).parquet(table)


def _summed(stored: DataFrame, schema: StructType, *keys: str) -> DataFrame:
    measures = [name for name in schema.fieldNames() if name not in DAILY_KEY]
    return stored.groupBy(*DAILY_KEY, *keys).agg(*[F.sum(name).alias(name) for name in measures])


def read_daily_views(spark: SparkSession, table: str) -> DataFrame:
    """Views per active (advertiser, product, date) over all batches stored so far."""
    return _summed(_stored(spark, table, schemas.DAILY_VIEWS), schemas.DAILY_VIEWS)


def read_daily_ad_counts(spark: SparkSession, table: str) -> DataFrame:
    """Impressions and clicks per active (advertiser, product, date) over all batches stored so far."""
    return _summed(_stored(spark, table, DAILY_AD_COUNTS), DAILY_AD_COUNTS)


def compact(spark: SparkSession, table: str, into: str, schema: StructType) -> None:
    """Write a stopped stream's counts to the new folder ``into``, earlier batches summed to one.

    The newest batch keeps its own id: it is the only one that a restart may
    replay. Restart the stream with the same checkpoint and ``into`` as its table.
    """
    stored = _stored(spark, table, schema)
    newest = stored.agg(F.max("batch_id")).first()[0]
    batch = F.when(F.col("batch_id") == F.lit(newest), F.col("batch_id")).otherwise(F.lit(COMPACTED))
    folded = _summed(stored.withColumn("batch_id", batch), schema, "batch_id")
    folded.write.mode("errorifexists").partitionBy("batch_id").parquet(into)


def _start(
    spark: SparkSession,
    events: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    schema: StructType,
    table: str,
    checkpoint: str,
    after: Callable[[int], None] | None,
    available_now: bool,
):
    # Appending no rows makes the folder, so the table can be read before its first batch.
    spark.createDataFrame([], _with_batch(schema)).write.mode("append").partitionBy("batch_id").parquet(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(count(batch), table, batch_id)
        if after is not None:
            after(batch_id)

    return start(events, checkpoint, write, "append", available_now)


def start_daily_views(
    spark: SparkSession,
    stream: DataFrame,
    active: DataFrame,
    table: str,
    checkpoint: str,
    after: Callable[[int], None] | None = None,
    available_now: bool = True,
):
    """Count the active advertisers' views of a stream into ``table``; see ``read_daily_views``.

    ``after(batch_id)`` runs once a batch is stored, for derived tables.
    """
    events = active_only(known_product_day(stream), active)
    return _start(spark, events, daily_view_counts, schemas.DAILY_VIEWS, table, checkpoint, after, available_now)


def start_daily_ad_counts(
    spark: SparkSession,
    stream: DataFrame,
    active: DataFrame,
    table: str,
    checkpoint: str,
    after: Callable[[int], None] | None = None,
    available_now: bool = True,
):
    """As ``start_daily_views`` for impressions and clicks; see ``read_daily_ad_counts``."""
    events = counted_ad_events(active_only(known_product_day(stream), active))

    def count(batch: DataFrame) -> DataFrame:
        return daily_ad_counts(batch, with_other=False)

    return _start(spark, events, count, DAILY_AD_COUNTS, table, checkpoint, after, available_now)
