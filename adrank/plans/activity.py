"""Activity reports joining views with ad traffic.

The two logs are reshaped to a common set of measure columns and stacked,
then summed in one aggregate, instead of joining two aggregates with a full
outer join: one shuffle, and partial aggregation absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import click_through_rate, is_type
from adrank.operators.aggregates import counted_ad_events
from adrank.operators.filters import active_only, known_product, known_product_day, trailing_window
from adrank.schemas import CLICK, IMPRESSION, PRODUCT_KEY


def _measures(views: DataFrame, ads: DataFrame, keys: list[str]) -> DataFrame:
    """Stack views and counted ad events as rows of ``keys`` plus 0/1 measures."""
    zero, one = F.lit(0), F.lit(1)
    v = views.select(*keys, one.alias("views"), zero.alias("impressions"), zero.alias("clicks"))
    a = counted_ad_events(ads).select(
        *keys,
        zero.alias("views"),
        is_type("type", IMPRESSION).cast("int").alias("impressions"),
        is_type("type", CLICK).cast("int").alias("clicks"),
    )
    return v.unionByName(a)


def _summed(df: DataFrame, keys: list[str], extra=()) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("views").cast("bigint").alias("views"),
        *extra,
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )


def advertiser_daily_activity(views: DataFrame, ads: DataFrame, active: DataFrame) -> DataFrame:
    """Each active advertiser's views, impressions, clicks and CTR per date, any date."""
    keys = ["advertiser_id", "date"]
    rows = _measures(
        active_only(known_product_day(views), active),
        active_only(known_product_day(ads), active),
        keys,
    )
    return _summed(rows, keys).withColumn("ctr", click_through_rate("clicks", "impressions"))


def product_engagement(
    views: DataFrame, ads: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Views, impressions, clicks and CTR of every active product in the window."""
    rows = _measures(
        trailing_window(active_only(known_product(views), active), as_of, lookback_days),
        trailing_window(active_only(known_product(ads), active), as_of, lookback_days),
        PRODUCT_KEY,
    )
    return _summed(rows, PRODUCT_KEY).withColumn("ctr", click_through_rate("clicks", "impressions"))


def advertiser_window_summary(
    views: DataFrame, ads: DataFrame, active: DataFrame, as_of, lookback_days: int = 30
) -> DataFrame:
    """Each active advertiser's windowed views, distinct products viewed, ad traffic and CTR.

    Counting per product first makes the distinct count an ordinary count
    and keeps the per-advertiser step small.
    """
    per_product = _summed(
        _measures(
            trailing_window(active_only(known_product(views), active), as_of, lookback_days),
            trailing_window(active_only(known_product(ads), active), as_of, lookback_days),
            PRODUCT_KEY,
        ),
        PRODUCT_KEY,
    )
    return (
        per_product.groupBy("advertiser_id")
        .agg(
            F.sum("views").cast("bigint").alias("views"),
            F.count_if(F.col("views") > 0).alias("products_viewed"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
        )
        .withColumn("ctr", click_through_rate("clicks", "impressions"))
    )


def _followed_recommendations(
    recs: DataFrame, views: DataFrame, ads: DataFrame, follow_days: int
) -> DataFrame:
    """Distinct recommendations with their best ranking and follow-up traffic."""
    if follow_days < 1:
        raise ValueError("follow_days must be at least 1")
    recommended = (
        recs.where(F.col("date").isNotNull() & F.col("model").isin("top_products", "top_ctr"))
        .groupBy("date", *PRODUCT_KEY, "model")
        .agg(F.min("ranking").alias("best_ranking"))
    )
    # Only events after the first and within reach of the last recommendation can follow one.
    span = recommended.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    following = F.col("date").between(
        span.select(F.date_add("first", 1)).scalar(), span.select(F.date_add("last", follow_days)).scalar()
    )
    keys = [*PRODUCT_KEY, "date"]
    counted = _summed(
        _measures(known_product_day(views).where(following), known_product_day(ads).where(following), keys), keys
    )
    # Counted before the join, so that a hot product brings one row per day to a shuffled
    # one; where the products are few enough to broadcast, Spark filters the events first.
    daily = counted.join(recommended.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_semi")
    # Gathering each product's daily rows first lets the copies be summed in
    # the task that made them.
    spread = daily.repartition(*PRODUCT_KEY).withColumn(
        "rec_date",
        F.explode(F.sequence(F.date_sub("date", follow_days), F.date_sub("date", 1))),
    )
    followed = spread.groupBy("rec_date", *PRODUCT_KEY).agg(
        F.sum("views").alias("_v"), F.sum("impressions").alias("_i"), F.sum("clicks").alias("_c")
    )
    joined = recommended.join(
        followed.withColumnRenamed("rec_date", "date"), ["date", *PRODUCT_KEY], "left"
    )
    return joined.select(
        "date",
        *PRODUCT_KEY,
        "model",
        "best_ranking",
        F.coalesce("_v", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("_i", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("clicks"),
    )


def recommendation_followup(
    recs: DataFrame, views: DataFrame, ads: DataFrame, follow_days: int = 7
) -> DataFrame:
    """Views, impressions and clicks each recommended product got in the days after.

    An event dated ``t`` counts for a recommendation dated ``d`` when
    ``d < t <= d + follow_days``. Events are counted per product and day, the
    recommended products' counts are kept, and each is copied to the
    ``follow_days`` recommendation dates it can follow and joined on the full
    key: a bounded fan-out, not a range join. No active-list filter applies.
    """
    return _followed_recommendations(recs, views, ads, follow_days).drop("best_ranking")


def model_followup_summary(
    recs: DataFrame, views: DataFrame, ads: DataFrame, follow_days: int = 7
) -> DataFrame:
    """Follow-up traffic per model and ranking position.

    Each distinct published recommendation counts once, at its best
    (smallest) ranking, with the traffic it was followed by; summing per
    model and ranking compares the two models by the views and clicks their
    recommendations received, and shows how traffic falls with rank.
    """
    return (
        _followed_recommendations(recs, views, ads, follow_days)
        .groupBy("model", F.col("best_ranking").alias("ranking"))
        .agg(
            F.count(F.lit(1)).alias("recommendations"),
            F.sum("views").cast("bigint").alias("views"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
        )
        .withColumn("ctr", click_through_rate("clicks", "impressions"))
    )


def traffic_change_points(views: DataFrame, active: DataFrame, threshold: float = 4.0) -> DataFrame:
    """The day on which each active advertiser's share of all page views shifted most.

    ``shift`` is the share of the advertiser's views dated before ``change_date`` less the
    share of everyone's views dated before it, on the date where it is furthest from 0
    (the earliest of several). It is positive if the advertiser lost traffic against the
    others from that day on. ``changed`` tells shifts from chance: with ``views`` rows,
    ``shift * shift * views`` rarely exceeds ``threshold`` by chance.

    Between two days with views of its own, an advertiser's share stays while everyone's
    grows, so only the ends of these stretches can hold the largest shift.
    """
    daily = (
        active_only(known_product_day(views), active)
        .groupBy("advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    exact = "decimal(38,0)"
    # One row per calendar day with views, so these windows stay small.
    days = daily.groupBy("date").agg(F.sum("n").alias("all_n")).select(
        "date",
        F.expr("sum(all_n) over (order by date) - all_n").alias("all_before"),
        F.expr("sum(all_n) over (order by date)").alias("all_until"),
        F.expr("sum(all_n) over ()").alias("all_views"),
        F.expr("lead(date) over (order by date)").alias("next_date"),
    )
    own = daily.select(
        "advertiser_id",
        "date",
        F.expr("sum(n) over (partition by advertiser_id order by date) - n").alias("before"),
        F.expr("sum(n) over (partition by advertiser_id order by date)").alias("until"),
        F.expr("sum(n) over (partition by advertiser_id)").alias("views"),
    )

    def candidate(day: str, before: str, all_before: str) -> Column:
        # Both shares times the product of both totals, so that equal fractions are equal.
        size = F.expr(f"{before} * cast(all_views as {exact}) - {all_before} * cast(views as {exact})")
        return F.struct((-F.abs(size)).alias("order"), F.col(day).alias("date"), size.alias("size"))

    candidates = F.array(candidate("date", "before", "all_before"), candidate("next_date", "until", "all_until"))
    best = (
        own.join(days, "date")
        .select("advertiser_id", "views", "all_views", F.explode(candidates).alias("c"))
        .where("c.date is not null")
        .groupBy("advertiser_id", "views", "all_views")
        .agg(F.min("c").alias("c"))
    )
    shift = F.col("c.size").cast("double") / (F.col("views").cast("double") * F.col("all_views"))
    return best.withColumn("shift", shift).select(
        "advertiser_id",
        "views",
        F.col("c.date").alias("change_date"),
        "shift",
        (F.col("shift") * F.col("shift") * F.col("views") > threshold).alias("changed"),
    )


def views_around_ads(daily_ads: DataFrame, daily_views: DataFrame, days: int = 7) -> DataFrame:
    """Views of each advertised product in the ``days`` before and after each day with an ad.

    Takes the daily counts of impressions and clicks, and of views. The day itself
    counts in neither. A product has one row per day, over which the counts are summed
    in windows, so no product's days are copied or joined with each other.
    """
    key = ["advertiser_id", "product_id", "date"]
    both = daily_ads.select(*key, "impressions", "clicks", F.lit(0).cast("long").alias("views")).unionByName(
        daily_views.select(*key, F.lit(0).cast("long").alias("impressions"), F.lit(0).cast("long").alias("clicks"), "views")
    )
    by_day = both.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks", "views")])
    product = Window.partitionBy("advertiser_id", "product_id").orderBy(F.unix_date("date"))

    def total(first: int, last: int) -> Column:
        return F.coalesce(F.sum("views").over(product.rangeBetween(first, last)), F.lit(0).cast("long"))

    return by_day.select(
        *key, "impressions", "clicks", total(-days, -1).alias("views_before"), total(1, days).alias("views_after")
    ).where("impressions + clicks > 0")
