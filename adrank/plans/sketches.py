"""Distinct-product summaries per advertiser and day, merged for any window.

A day's summary is a sketch of bounded size however many products were viewed.
Windows are answered from the stored summaries alone, without the view log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.columns import date_value
from adrank.operators.filters import active_only, known_product_day
from adrank.plans.approx import DISTINCT_LG_K
from adrank.plans.publish import write_partitioned

DAILY_SKETCHES = "advertiser_id string, date date, products binary"


def daily_sketches(views: DataFrame, active: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One sketch of the viewed products per active advertiser and date."""
    return (
        active_only(known_product_day(views), active)
        .groupBy("advertiser_id", "date")
        .agg(F.hll_sketch_agg("product_id", lg_k).alias("products"))
    )


def store_daily_sketches(
    spark: SparkSession, views: DataFrame, active: DataFrame, path: str, lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Write the sketches of the dates in ``views`` to a table partitioned by date; return the table.

    Dates already stored are replaced, so a day's rows can be added when they arrive.
    """
    write_partitioned(daily_sketches(views, active, lg_k), path)
    return read_daily_sketches(spark, path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: ``advertiser_id``, ``date`` and the sketch ``products``."""
    return spark.read.schema(DAILY_SKETCHES).parquet(path).select("advertiser_id", "date", "products")


def _joined(sketches: DataFrame, days: int) -> DataFrame:
    """Merge each advertiser's sketches with its own of ``days`` days before."""
    dates = F.explode(F.array("date", F.date_add("date", days))).alias("date")
    return sketches.select("advertiser_id", dates, "products").groupBy("advertiser_id", "date").agg(
        F.hll_union_agg("products").alias("products")
    )


def distinct_products_by_window(sketches: DataFrame, start, end, lookbacks: list[int]) -> DataFrame:
    """Estimated distinct products per window end ``date``, ``lookback`` and advertiser.

    A window holds the dates from ``date - lookback`` to ``date``, for every date from
    ``start`` to ``end``; advertisers without a view in it have no row. Merging twice
    changes nothing in a sketch, so a window is the union of two spans whose length is a
    power of two, and each span that of two spans half as long. A window of 31 days
    thus takes a few merges instead of 31 copies of each day. An advertiser's summaries, one
    per day, are brought together once; all merges then happen where they are.
    """
    first, last = date_value(start), date_value(end)
    earliest = F.date_sub(F.lit(first), max(lookbacks))
    spans = [sketches.where(F.col("date").between(earliest, F.lit(last))).repartition("advertiser_id")]
    while 2 ** len(spans) <= max(lookbacks) + 1:
        spans.append(_joined(spans[-1], 2 ** (len(spans) - 1)))
    windows = []
    for lookback in lookbacks:
        level = (lookback + 1).bit_length() - 1
        rest = lookback + 1 - 2**level
        found = _joined(spans[level], rest) if rest else spans[level]
        windows.append(found.where(F.col("date").between(F.lit(first), F.lit(last))).withColumn("lookback", F.lit(lookback)))
    return reduce(DataFrame.unionByName, windows).select(
        "date", "lookback", "advertiser_id", F.hll_sketch_estimate("products").cast("double").alias("distinct_products")
    )
