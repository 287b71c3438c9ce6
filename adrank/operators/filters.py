"""Row filters: the active-advertiser list, date windows and snapshot dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import window_bounds


# Largest active list, in bytes of id text, that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def active_list_size(active: DataFrame) -> int:
    """Bytes of id text in the active list: one small aggregate over a small table."""
    total = active.agg(F.sum(F.length("advertiser_id") + 8).alias("bytes")).first()["bytes"]
    return int(total or 0)


def active_only(
    events: DataFrame, active: DataFrame, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Keep rows whose ``advertiser_id`` equals a listed id exactly.

    A semi join never repeats a row, so an id listed twice counts once, and a
    null id never matches. The list grows with the number of advertisers, not
    with the events: when its measured size is within ``broadcast_limit_bytes``
    it is broadcast and the filter runs inside each scan task with no
    shuffle; beyond that the join is shuffled by advertiser and adaptive
    execution splits the partition of a hot advertiser.
    """
    ids = active.select("advertiser_id")
    if active_list_size(ids) <= broadcast_limit_bytes:
        ids = F.broadcast(ids)
    return events.join(ids, "advertiser_id", "left_semi")


def known_product(events: DataFrame) -> DataFrame:
    """Drop rows whose advertiser or product id is null; they name no product."""
    return events.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())


def known_product_day(events: DataFrame) -> DataFrame:
    """Drop rows with a null advertiser id, product id or date."""
    return known_product(events).where(F.col("date").isNotNull())


def in_window(as_of, lookback_days: int, column: str = "date") -> Column:
    """``as_of - lookback_days <= date <= as_of``; null, older and future dates fail.

    The bounds are literals, so the predicate reaches the Parquet scan and
    prunes date partitions.
    """
    start, end = window_bounds(as_of, lookback_days)
    return F.col(column).between(F.lit(start), F.lit(end))


def trailing_window(events: DataFrame, as_of, lookback_days: int) -> DataFrame:
    """Keep the events of the inclusive window ending on ``as_of``."""
    return events.where(in_window(as_of, lookback_days))


def newest_date(recs: DataFrame) -> Column:
    """The newest non-null date of the whole table, as a scalar subquery."""
    return recs.select(F.max("date")).scalar()


def latest_snapshot(recs: DataFrame) -> DataFrame:
    """Rows dated on the table's newest date; older rows of any advertiser drop out."""
    return recs.where(F.col("date") == newest_date(recs))


def recent_snapshots(recs: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Rows dated within ``lookback_days`` of the table's newest date, inclusive."""
    newest = newest_date(recs)
    return recs.where(F.col("date").between(F.date_sub(newest, lookback_days), newest))
