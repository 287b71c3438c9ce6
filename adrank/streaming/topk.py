"""Top products kept current as events stream in.

The stream maintains the window's daily counts (see ``counts``); after each
micro-batch the ranking is recomputed from that table, not from the events,
and the ranking table is replaced. The final ranking equals the batch model over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank.operators.filters import in_window
from adrank.plans.models import (
    rank_by_ctr,
    rank_by_views,
    window_ad_counts_from_daily,
    window_view_counts_from_daily,
)
from adrank.streaming.counts import (
    read_daily_ad_counts,
    read_daily_views,
    start_daily_ad_counts,
    start_daily_views,
)


def start_streaming_top_products(
    spark: SparkSession,
    views_stream: DataFrame,
    active: DataFrame,
    work: str,
    as_of,
    lookback_days: int = 30,
    k: int = 20,
    available_now: bool = True,
):
    """Keep ``{work}/top_products`` equal to the top ``k`` by views over the window."""
    daily, top = f"{work}/daily_views", f"{work}/top_products"
    windowed = views_stream.where(in_window(as_of, lookback_days))

    def refresh(batch_id: int) -> None:
        totals = window_view_counts_from_daily(read_daily_views(spark, daily), active, as_of, lookback_days)
        rank_by_views(totals, k, as_of).write.mode("overwrite").parquet(top)

    return start_daily_views(
        spark, windowed, active, daily, f"{work}/checkpoint", refresh, available_now
    )


def start_streaming_top_ctr(
    spark: SparkSession,
    ads_stream: DataFrame,
    active: DataFrame,
    work: str,
    as_of,
    lookback_days: int = 30,
    k: int = 20,
    available_now: bool = True,
):
    """Keep ``{work}/top_ctr`` equal to the top ``k`` by CTR over the window."""
    daily, top = f"{work}/daily_ad_counts", f"{work}/top_ctr"
    windowed = ads_stream.where(in_window(as_of, lookback_days))

    def refresh(batch_id: int) -> None:
        totals = window_ad_counts_from_daily(read_daily_ad_counts(spark, daily), active, as_of, lookback_days)
        rank_by_ctr(totals, k, as_of).write.mode("overwrite").parquet(top)

    return start_daily_ad_counts(
        spark, windowed, active, daily, f"{work}/checkpoint", refresh, available_now
    )
