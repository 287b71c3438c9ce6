"""Daily count tables, partitioned by date, and their refresh for late rows.

The daily tables are the reusable base of every windowed model: a window's
counts are the sum of its days. Late rows only change recent days, so a
refresh recomputes those days from the log and merges them by key instead of
rebuilding the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.columns import date_value
from adrank.operators.aggregates import daily_view_counts
from adrank.plans.publish import upsert_by_key, write_partitioned

DAILY_KEY = ["advertiser_id", "product_id", "date"]


def write_daily_view_counts(views: DataFrame, target: str) -> None:
    """Build the daily view-count table from the whole log."""
    write_partitioned(daily_view_counts(views), target)


def refresh_daily_view_counts(
    spark: SparkSession, views: DataFrame, target: str, staging: str, first, last=None
) -> DataFrame:
    """Recount the days from ``first`` on, up to ``last`` if given, and upsert them into ``target``.

    A key in both takes the new count, a new key is inserted and every other
    stored key stays. Running the same refresh twice changes nothing.
    Returns the stored table afterwards.
    """
    start = date_value(first)
    recent = views.where(F.col("date") >= F.lit(start))
    if last is not None:
        end = date_value(last)
        if start > end:
            raise ValueError(f"first {start} is after last {end}")
        recent = recent.where(F.col("date") <= F.lit(end))
    upsert_by_key(spark, daily_view_counts(recent), target, staging, DAILY_KEY)
    return spark.read.parquet(target).select("advertiser_id", "product_id", "date", "views")
