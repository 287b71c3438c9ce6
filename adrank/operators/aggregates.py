"""Event counts per product, per day and per advertiser.

Every aggregate here is a partial (map-side) plus final hash aggregate, so a
hot advertiser or product is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import count_type, is_type
from adrank.schemas import CLICK, IMPRESSION, PRODUCT_KEY


def view_counts(views: DataFrame, name: str = "product_views") -> DataFrame:
    """Views per product; only rows with a non-null date count.

    A product seen only with null dates keeps a row with count 0.
    """
    return views.groupBy(*PRODUCT_KEY).agg(F.count("date").alias(name))


def ad_counts(ads: DataFrame) -> DataFrame:
    """Impressions and clicks per product in one pass; other types are ignored."""
    return ads.groupBy(*PRODUCT_KEY).agg(
        count_type("type", IMPRESSION).alias("impressions"),
        count_type("type", CLICK).alias("clicks"),
    )


def counted_ad_events(ads: DataFrame) -> DataFrame:
    """Ad rows whose type is exactly an impression or a click."""
    return ads.where(is_type("type", IMPRESSION) | is_type("type", CLICK))


def daily_view_counts(views: DataFrame) -> DataFrame:
    """Views per advertiser, product and date; rows with a null key or date drop out."""
    return (
        views.where(
            F.col("advertiser_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("date").isNotNull()
        )
        .groupBy(*PRODUCT_KEY, "date")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def daily_ad_counts(ads: DataFrame, with_other: bool = True) -> DataFrame:
    """Impressions, clicks and other events per advertiser, product and date."""
    measures = [
        count_type("type", IMPRESSION).alias("impressions"),
        count_type("type", CLICK).alias("clicks"),
    ]
    if with_other:
        measures.append(
            F.count_if(~(is_type("type", IMPRESSION) | is_type("type", CLICK))).alias(
                "other_events"
            )
        )
    return (
        ads.where(
            F.col("advertiser_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("date").isNotNull()
        )
        .groupBy(*PRODUCT_KEY, "date")
        .agg(*measures)
    )
