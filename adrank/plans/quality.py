"""Validation of the raw event logs before the models use them.

Each row gets the first rule it breaks, in a fixed order, so every row has
exactly one outcome and the counts per outcome add up to the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import date_value, is_type
from adrank.operators.filters import BROADCAST_LIMIT_BYTES, active_list_size, known_product
from adrank.schemas import CLICK, IMPRESSION

VIEWS_SOURCE = "product_views"
ADS_SOURCE = "ads_views"
VALID = "valid"


def _listed_flag(events: DataFrame, active: DataFrame) -> DataFrame:
    """Add ``_listed``: whether the advertiser id equals a listed id exactly.

    A left join to the de-duplicated list keeps every event once; the list
    is broadcast when its measured size is within the broadcast limit.
    """
    listed = active.select("advertiser_id").distinct().withColumn("_listed", F.lit(True))
    if active_list_size(active) <= BROADCAST_LIMIT_BYTES:
        listed = F.broadcast(listed)
    return events.join(listed, "advertiser_id", "left").withColumn(
        "_listed", F.coalesce(F.col("_listed"), F.lit(False))
    )


def event_reason(as_of, with_type: bool) -> Column:
    """The first rule a row breaks, or null when it breaks none.

    Rules: a null advertiser or product id, a null date, a date after
    ``as_of``, (ad events only) a type other than exactly ``impression`` or
    ``click``, an advertiser not on the list. Old dates are not a reason.
    """
    day = date_value(as_of)
    reason = (
        F.when(F.col("advertiser_id").isNull() | F.col("product_id").isNull(), F.lit("null_key"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("date") > F.lit(day), F.lit("future_date"))
    )
    if with_type:
        reason = reason.when(
            ~(is_type("type", IMPRESSION) | is_type("type", CLICK)), F.lit("unknown_type")
        )
    return reason.when(~F.col("_listed"), F.lit("inactive_advertiser"))


def classify_events(events: DataFrame, active: DataFrame, as_of, source: str) -> DataFrame:
    """Every event row with its source and reason (null when valid), values unchanged."""
    with_type = "type" in events.columns
    flagged = _listed_flag(events, active)
    type_col = F.col("type") if with_type else F.lit(None).cast("string")
    return flagged.select(
        F.lit(source).alias("source"),
        "advertiser_id",
        "product_id",
        type_col.alias("type"),
        "date",
        event_reason(as_of, with_type).alias("reason"),
    )


def classify_all(views: DataFrame, ads: DataFrame, active: DataFrame, as_of) -> DataFrame:
    """Both event logs, classified, in one table."""
    return classify_events(views, active, as_of, VIEWS_SOURCE).unionByName(
        classify_events(ads, active, as_of, ADS_SOURCE)
    )


def quarantine_invalid_events(
    views: DataFrame, ads: DataFrame, active: DataFrame, as_of
) -> DataFrame:
    """Rows the models cannot use, each with the first rule it breaks."""
    return classify_all(views, ads, active, as_of).where(F.col("reason").isNotNull())


def valid_events(events: DataFrame, active: DataFrame, as_of) -> DataFrame:
    """The rows of one log that break no rule, in their own columns."""
    source = ADS_SOURCE if "type" in events.columns else VIEWS_SOURCE
    return (
        classify_events(events, active, as_of, source)
        .where(F.col("reason").isNull())
        .select(*events.columns)
    )


def event_quality_summary(views: DataFrame, ads: DataFrame, active: DataFrame, as_of) -> DataFrame:
    """Rows per source and outcome (``valid`` or the reason); each source sums to its table."""
    return (
        classify_all(views, ads, active, as_of)
        .groupBy("source", F.coalesce(F.col("reason"), F.lit(VALID)).alias("reason"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def inactive_advertiser_events(views: DataFrame, ads: DataFrame, active: DataFrame) -> DataFrame:
    """Event volume of advertiser ids not on the list, misspelt copies included.

    Events are first reduced to one row per advertiser, then compared with
    the list, so the comparison moves one row per advertiser.
    """
    per_source = views.select(
        "advertiser_id", "date", F.lit(1).alias("v"), F.lit(0).alias("a")
    ).unionByName(ads.select("advertiser_id", "date", F.lit(0).alias("v"), F.lit(1).alias("a")))
    totals = (
        per_source.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(
            F.sum("v").cast("bigint").alias("views"),
            F.sum("a").cast("bigint").alias("ad_events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return totals.join(active.select("advertiser_id"), "advertiser_id", "left_anti")


def idle_listed_advertisers(
    views: DataFrame, ads: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Listed advertisers with no usable event in the window, so no recommendations.

    Usable events are product views, impressions and clicks with non-null
    keys dated inside ``as_of - lookback_days .. as_of``. Each idle advertiser
    comes with its newest usable event date up to ``as_of``, null when it
    never had one. Events are reduced to one row per advertiser before the
    comparison with the list.
    """
    day = date_value(as_of)
    start = day - dt.timedelta(days=lookback_days)
    usable = known_product(views).select("advertiser_id", "date").unionByName(
        known_product(ads)
        .where(is_type("type", IMPRESSION) | is_type("type", CLICK))
        .select("advertiser_id", "date")
    )
    newest = (
        usable.where(F.col("date") <= F.lit(day))
        .groupBy("advertiser_id")
        .agg(F.max("date").alias("last_event_date"))
    )
    listed = active.select("advertiser_id").distinct()
    return (
        listed.join(newest, "advertiser_id", "left")
        .where(F.col("last_event_date").isNull() | (F.col("last_event_date") < F.lit(start)))
        .select("advertiser_id", "last_event_date")
    )
