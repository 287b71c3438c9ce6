"""Approximate and sampled versions of the counting reports.

Each trades exactness for memory or input: sketches merge partially inside
tasks, so a hot advertiser costs one bounded sketch per task instead of
every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import click_through_rate, count_type, date_value
from adrank.operators.aggregates import counted_ad_events
from adrank.operators.filters import known_product_day, trailing_window
from adrank.plans.models import active_products, window_view_counts
from adrank.schemas import CLICK, IMPRESSION

# Log2 of the registers of a distinct-count sketch: a standard error of 0.8%, and
# nearly exact counts for small groups.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def approx_distinct_products_viewed(
    views: DataFrame, active: DataFrame, as_of, lookback_days: int = 30, lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated distinct products viewed per active advertiser in the window."""
    rows = trailing_window(active_products(views, active), as_of, lookback_days)
    return rows.groupBy("advertiser_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).cast("double").alias("distinct_products")
    )


def approx_daily_active_products(
    views: DataFrame, active: DataFrame, lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated distinct (advertiser, product) pairs viewed per date, any date."""
    rows = active_products(known_product_day(views), active)
    return rows.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("advertiser_id", "product_id"), lg_k))
        .cast("double")
        .alias("active_products")
    )


def approx_view_count_quantiles(
    views: DataFrame,
    active: DataFrame,
    as_of,
    lookback_days: int = 30,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Median, 90th and 99th percentile of per-product windowed views per advertiser.

    ``products`` is exact; each percentile is a value of the data within a
    rank error of ``1 / accuracy`` of the product count.
    """
    counts = window_view_counts(views, active, as_of, lookback_days)
    quantiles = F.percentile_approx("product_views", [0.5, 0.9, 0.99], accuracy)
    return (
        counts.groupBy("advertiser_id")
        .agg(F.count(F.lit(1)).alias("products"), quantiles.alias("_q"))
        .select(
            "advertiser_id",
            "products",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_top_products(
    views: DataFrame,
    active: DataFrame,
    as_of,
    lookback_days: int = 30,
    k: int = 20,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Each active advertiser's most viewed products from a frequent-items sketch.

    A sketch that must track more items than it can hold reports only those that
    stand out, and none of a catalog viewed evenly. So the largest catalog is
    estimated first, and every catalog is split by product into enough buckets that
    a sketch of ``max_items_tracked`` counters holds each. Each bucket keeps its
    best ``k`` by estimated count, ties to the smaller product id, and the
    advertiser's best ``k`` are taken from these.
    """
    if k > max_items_tracked:
        raise ValueError("k must not exceed max_items_tracked")
    rows = trailing_window(active_products(views, active), as_of, lookback_days)
    tracked = int(max_items_tracked)
    catalogs = rows.groupBy("advertiser_id").agg(F.approx_count_distinct("product_id").alias("products"))
    largest = catalogs.agg(F.max("products")).first()[0] or 0
    buckets = 1 + 2 * int(largest) // tracked
    sketch = F.expr(f"approx_top_k(product_id, {tracked}, {tracked})")

    def before(a, b):
        by_count = F.when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1)
        by_item = F.when(a["item"] < b["item"], -1).when(a["item"] > b["item"], 1).otherwise(0)
        return F.coalesce(by_count, by_item)

    best = F.slice(F.array_sort(F.col("_top"), before), 1, int(k))
    return (
        rows.groupBy("advertiser_id", F.pmod(F.xxhash64("product_id"), F.lit(buckets)).alias("_bucket"))
        .agg(sketch.alias("_top"))
        .select("advertiser_id", F.explode(best).alias("_e"))
        .select(
            "advertiser_id",
            F.col("_e.item").cast("string").alias("product_id"),
            F.col("_e.count").cast("bigint").alias("estimated_views"),
        )
        .withColumn(
            "ranking",
            F.row_number().over(
                Window.partitionBy("advertiser_id").orderBy(F.desc("estimated_views"), "product_id")
            ),
        )
        .where(F.col("ranking") <= int(k))
        .withColumn("date", F.lit(date_value(as_of)))
    )


def sampled_ctr_estimate(
    ads: DataFrame, active: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Each active advertiser's click-through rate estimated from a Bernoulli sample.

    Every impression and click is kept with probability ``fraction``. The
    estimate is the sample's clicks over its impressions; ``ctr_stderr`` is
    the ratio estimator's standard error, ``sqrt((1 - f) * (c + r^2 * i)) / i``
    for ``c`` sampled clicks, ``i`` sampled impressions and estimate ``r``,
    and ``ctr_low`` and ``ctr_high`` bound a 95% score interval, which stays open
    when no click was sampled and closes when everything was. Advertisers
    without a sampled impression have no estimate.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    events = counted_ad_events(active_products(ads, active)).select("advertiser_id", "type")
    sample = events if fraction == 1 else events.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy("advertiser_id").agg(
        count_type("type", IMPRESSION).alias("sampled_impressions"),
        count_type("type", CLICK).alias("sampled_clicks"),
    )
    rate = click_through_rate("sampled_clicks", "sampled_impressions")
    i = F.col("sampled_impressions").cast("double")
    c = F.col("sampled_clicks").cast("double")
    se = F.sqrt(F.lit(1.0 - fraction) * (c + F.col("ctr_estimate") ** 2 * i)) / i
    z = 1.959963984540054  # two-sided 95% normal quantile
    # The clicks expected in a sample vary by q / z^2 per click, so the bounds solve
    # (clicks - x)^2 = q * x for x.
    q = F.lit(z * z * (1.0 - fraction)) * (1 + F.col("ctr_estimate"))
    half = F.sqrt(q * (c + q / 4))
    return (
        counts.where(F.col("sampled_impressions") > 0)
        .withColumn("ctr_estimate", rate)
        .withColumn("ctr_stderr", se)
        .select(
            "advertiser_id",
            F.lit(float(fraction)).alias("sample_fraction"),
            "sampled_impressions",
            "sampled_clicks",
            "ctr_estimate",
            "ctr_stderr",
            F.greatest(F.lit(0.0), (c + q / 2 - half) / i).alias("ctr_low"),
            ((c + q / 2 + half) / i).alias("ctr_high"),
        )
    )


def exact_ctr(ads: DataFrame, active: DataFrame) -> DataFrame:
    """Each active advertiser's click-through rate over every event, for comparison."""
    events = counted_ad_events(active_products(ads, active))
    return (
        events.groupBy("advertiser_id")
        .agg(
            count_type("type", IMPRESSION).alias("impressions"),
            count_type("type", CLICK).alias("clicks"),
        )
        .where(F.col("impressions") > 0)
        .withColumn("ctr", click_through_rate("clicks", "impressions"))
    )
