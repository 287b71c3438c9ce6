"""The recommendation models.

* ``top_products`` and ``top_ctr`` rank each active advertiser's products over
  a trailing window by views and by click-through rate (CTR).
* ``best_product_by_views`` and ``best_product_by_ctr`` pick one all-time
  winner per advertiser; ``all_time_best_products`` labels and stacks them.

Every model takes the raw event tables and the active-advertiser list; the
active filter, the date window and the counts are one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import click_through_rate, date_value
from adrank.operators.aggregates import ad_counts, view_counts
from adrank.operators.filters import active_only, known_product, trailing_window
from adrank.operators.ranking import best_within, rows_at_group_max, top_k_within
from adrank.schemas import BEST_MODEL_CTR, BEST_MODEL_VIEWS, PRODUCT_KEY


def active_products(events: DataFrame, active: DataFrame) -> DataFrame:
    """Events of listed advertisers that name a product."""
    return active_only(known_product(events), active)


def window_view_counts(
    views: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Views of every active product over the inclusive window ending on ``as_of``."""
    windowed = trailing_window(active_products(views, active), as_of, lookback_days)
    return view_counts(windowed)


def window_ad_counts(
    ads: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Impressions and clicks of every active product in the window.

    Products with only other event types have no row; click-only products do.
    """
    windowed = trailing_window(active_products(ads, active), as_of, lookback_days)
    return ad_counts(windowed).where((F.col("impressions") + F.col("clicks")) >= 1)


def window_view_counts_from_daily(
    daily_views: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Windowed views per active product from the daily view-count table.

    Reads only the window's date partitions of the daily table, which holds
    one row per product and day, instead of the raw view log; the result
    equals ``window_view_counts`` over the log the table was built from.
    """
    windowed = trailing_window(active_only(daily_views, active), as_of, lookback_days)
    return windowed.groupBy(*PRODUCT_KEY).agg(F.sum("views").cast("bigint").alias("product_views"))


def window_ad_counts_from_daily(
    daily_ads: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Windowed impressions and clicks per active product from the daily ad table."""
    windowed = trailing_window(active_only(daily_ads, active), as_of, lookback_days)
    return windowed.groupBy(*PRODUCT_KEY).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )


def ctr_scores(counts: DataFrame) -> DataFrame:
    """CTR of the products with at least one impression.

    Click-only products vanish, products without clicks score 0, and the
    ratio is not capped at 1.
    """
    return counts.where(F.col("impressions") >= 1).withColumn(
        "ctr", click_through_rate("clicks", "impressions")
    )


def rank_by_views(counts: DataFrame, k: int, run_date) -> DataFrame:
    """Top ``k`` products per advertiser from ``(advertiser_id, product_id, product_views)``."""
    ranked = top_k_within(counts, ["advertiser_id"], "product_views", "product_id", k)
    return ranked.select(
        "advertiser_id",
        "product_id",
        "product_views",
        F.col("ranking").cast("int").alias("ranking"),
        F.lit(date_value(run_date)).alias("date"),
    )


def rank_by_ctr(counts: DataFrame, k: int, run_date) -> DataFrame:
    """Top ``k`` products per advertiser by CTR from per-product impressions and clicks."""
    ranked = top_k_within(ctr_scores(counts), ["advertiser_id"], "ctr", "product_id", k)
    return ranked.select(
        "advertiser_id",
        "product_id",
        "impressions",
        "clicks",
        "ctr",
        F.col("ranking").cast("int").alias("ranking"),
        F.lit(date_value(run_date)).alias("date"),
    )


def top_products(
    views: DataFrame,
    active: DataFrame,
    as_of,
    lookback_days: int = 30,
    k: int = 20,
    run_date=None,
) -> DataFrame:
    """Each active advertiser's ``k`` most viewed products in the window.

    ``run_date`` (default ``as_of``) is only the date stamped on the rows.
    """
    counts = window_view_counts(views, active, as_of, lookback_days)
    return rank_by_views(counts, k, run_date if run_date is not None else as_of)


def top_ctr(
    ads: DataFrame,
    active: DataFrame,
    as_of,
    lookback_days: int = 30,
    k: int = 20,
    run_date=None,
) -> DataFrame:
    """Each active advertiser's ``k`` products of highest CTR in the window."""
    windowed = trailing_window(active_products(ads, active), as_of, lookback_days)
    return rank_by_ctr(ad_counts(windowed), k, run_date if run_date is not None else as_of)


def smoothed_ctr(
    ads: DataFrame,
    active: DataFrame,
    as_of,
    lookback_days: int = 30,
    k: int = 20,
    strength: int = 100,
) -> DataFrame:
    """Each active advertiser's ``k`` products of highest CTR, shrunk towards its own rate.

    A product's clicks and impressions are joined by ``strength`` impressions at the
    advertiser's rate over all its products with impressions, so a product seen once
    or twice ranks near that rate instead of at the top.
    """
    windowed = trailing_window(active_products(ads, active), as_of, lookback_days)
    counts = ad_counts(windowed).where("impressions >= 1")
    own = counts.groupBy("advertiser_id").agg(
        F.sum("clicks").alias("_clicks"), F.sum("impressions").alias("_impressions")
    )
    # Whole numbers over whole numbers: equal fractions give equal scores, so they tie.
    score = (F.col("clicks") * F.col("_impressions") + F.lit(strength) * F.col("_clicks")).cast("double") / (
        F.col("impressions") + F.lit(strength)
    )
    rate = F.col("_clicks") / F.col("_impressions")
    ranked = top_k_within(
        counts.join(own, "advertiser_id").withColumn("_score", score), ["advertiser_id"], "_score", "product_id", k
    )
    return ranked.select(
        "advertiser_id",
        "product_id",
        "impressions",
        "clicks",
        rate.alias("advertiser_ctr"),
        ((F.col("clicks") + F.lit(strength) * rate) / (F.col("impressions") + F.lit(strength))).alias("smoothed_ctr"),
        F.col("ranking").cast("int").alias("ranking"),
        F.lit(date_value(as_of)).alias("date"),
    )


def all_time_view_counts(views: DataFrame, active: DataFrame) -> DataFrame:
    """Views of every active product over all dates; null dates count 0."""
    return view_counts(active_products(views, active))


def best_product_by_views(views: DataFrame, active: DataFrame) -> DataFrame:
    """Each active advertiser's most viewed product over all dates."""
    return best_within(
        all_time_view_counts(views, active), ["advertiser_id"], "product_views", "product_id"
    )


def best_product_by_ctr(ads: DataFrame, active: DataFrame) -> DataFrame:
    """Each active advertiser's product of highest CTR over all dates, null dates included."""
    scored = ctr_scores(ad_counts(active_products(ads, active)))
    return best_within(scored, ["advertiser_id"], "ctr", "product_id")


def tied_best_products(views: DataFrame, active: DataFrame) -> DataFrame:
    """Every product tied at its advertiser's maximum all-time view count."""
    return rows_at_group_max(all_time_view_counts(views, active), ["advertiser_id"], "product_views")


def all_time_best_products(views: DataFrame, ads: DataFrame, active: DataFrame) -> DataFrame:
    """Both all-time winners per active advertiser, labelled by model."""
    by_views = best_product_by_views(views, active).select(
        *PRODUCT_KEY, F.lit(BEST_MODEL_VIEWS).alias("model")
    )
    by_ctr = best_product_by_ctr(ads, active).select(
        *PRODUCT_KEY, F.lit(BEST_MODEL_CTR).alias("model")
    )
    return by_views.unionByName(by_ctr)


def top_products_cutoff_ties(
    views: DataFrame, active: DataFrame, as_of, lookback_days: int = 30, k: int = 20
) -> DataFrame:
    """Advertisers with more than ``k`` viewed products, the count at rank ``k``
    and whether rank ``k + 1`` ties with it, so that only the tie-break decides
    which product makes the list.
    """
    counts = window_view_counts(views, active, as_of, lookback_days)
    # Products per distinct count: far fewer rows than products, and enough to find the cutoff.
    levels = counts.groupBy("advertiser_id", "product_views").agg(F.count(F.lit(1)).alias("_products"))
    down = Window.partitionBy("advertiser_id").orderBy(F.desc("product_views"))
    reached = F.col("_reached") >= k
    return (
        levels.withColumn("_reached", F.sum("_products").over(down))
        .groupBy("advertiser_id")
        .agg(
            F.max("_reached").alias("products"),
            F.max(F.when(reached, F.col("product_views"))).alias("views_at_cutoff"),
            (F.min(F.when(reached, F.col("_reached"))) > k).alias("tied_across_cutoff"),
        )
        .where(F.col("products") > k)
    )
