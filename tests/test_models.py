"""The ranking models on hand-built edge cases, and their invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from adrank.plans import models
from tests.conftest import AS_OF, collect_sorted


def test_top_products_edge_cases(edge_tables):
    views, _, active = edge_tables
    got = collect_sorted(models.top_products(views, active, AS_OF, 30, 20))
    assert got == [
        ("A", "p1", 2, 1, AS_OF),
        ("A", "p2", 2, 2, AS_OF),
        ("A", "p3", 1, 3, AS_OF),
        ("B", "007", 1, 1, AS_OF),
    ]


def test_top_ctr_edge_cases(edge_tables):
    _, ads, active = edge_tables
    got = collect_sorted(models.top_ctr(ads, active, AS_OF, 30, 20))
    assert got == [
        ("A", "p1", 4, 1, 0.25, 2, AS_OF),
        ("A", "p2", 1, 2, 2.0, 1, AS_OF),
        ("A", "p3", 2, 0, 0.0, 4, AS_OF),
        ("A", "p5", 8, 2, 0.25, 3, AS_OF),
        ("B", "p9", 1, 0, 0.0, 1, AS_OF),
    ]


def test_best_products_edge_cases(edge_tables):
    views, ads, active = edge_tables
    assert collect_sorted(models.best_product_by_views(views, active)) == [
        ("A", "p3", 4),
        ("B", "007", 1),
    ]
    assert collect_sorted(models.best_product_by_ctr(ads, active)) == [
        ("A", "p2", 2.0),
        ("B", "p9", 0.0),
    ]
    assert collect_sorted(models.all_time_best_products(views, ads, active)) == [
        ("A", "p2", "top_CTR"),
        ("A", "p3", "top_product"),
        ("B", "007", "top_product"),
        ("B", "p9", "top_CTR"),
    ]


def test_null_dates_compete_with_zero(spark):
    from adrank import schemas

    views = spark.createDataFrame([("A", "z", None), ("A", "z", None)], schemas.PRODUCT_VIEWS)
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    assert collect_sorted(models.best_product_by_views(views, active)) == [("A", "z", 0)]
    assert collect_sorted(models.tied_best_products(views, active)) == [("A", "z", 0)]


def test_cut_at_k_breaks_ties_by_smaller_product(spark):
    from adrank import schemas

    views = spark.createDataFrame(
        [("A", p, AS_OF) for p in ["b", "a", "c", "d"]] + [("A", "e", AS_OF)] * 2,
        schemas.PRODUCT_VIEWS,
    )
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    got = collect_sorted(models.top_products(views, active, AS_OF, 30, 3))
    assert [r[1] for r in got] == ["a", "b", "e"]
    ties = collect_sorted(models.top_products_cutoff_ties(views, active, AS_OF, 30, 3))
    assert ties == [("A", 5, 1, True)]


def test_ranks_are_gapless_and_partitioning_free(spark, data_dir):
    from adrank.sources.tables import read_table

    base = f"{data_dir}/sf0.01"
    views = read_table(spark, base, "product_views")
    active = read_table(spark, base, "advertiser_ids")
    ranked = models.top_products(views, active, "2026-04-30", 30, 20)
    stats = ranked.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ranking").alias("lo"), F.max("ranking").alias("hi")
    )
    assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("n") > 20)).count() == 0
    shuffled = models.top_products(views.repartition(13), active.repartition(3), "2026-04-30", 30, 20)
    assert collect_sorted(ranked) == collect_sorted(shuffled)


def test_all_time_winners_equal_rank_one(spark, data_dir):
    from adrank.sources.tables import read_table

    base = f"{data_dir}/sf0.01"
    views = read_table(spark, base, "product_views").where(F.col("date").isNotNull())
    active = read_table(spark, base, "advertiser_ids")
    wide = models.top_products(views, active, "2030-01-01", 365 * 20, 1)
    best = models.best_product_by_views(views, active)
    assert collect_sorted(wide.select("advertiser_id", "product_id", "product_views")) == collect_sorted(best)


def test_hot_advertiser_and_shuffled_active_list(spark):
    """A third of the rows on one advertiser, with the list joined without broadcast."""
    import datetime as dt

    from adrank import schemas
    from adrank.operators.aggregates import view_counts
    from adrank.operators.filters import active_only

    # Made-up views: advertiser H holds a third of all rows.
    rows = []
    for i in range(3000):
        rows.append(("H", f"p{i % 97:03d}", AS_OF - dt.timedelta(days=i % 40)))
        rows.append((f"A{i % 50:02d}", f"p{i % 13:03d}", AS_OF - dt.timedelta(days=i % 35)))
        rows.append((f"Z{i % 7}", "p000", AS_OF))
    views = spark.createDataFrame(rows, schemas.PRODUCT_VIEWS).repartition(16)
    active = spark.createDataFrame([("H",)] + [(f"A{i:02d}",) for i in range(50)], schemas.ADVERTISER_IDS)
    shuffled = active_only(views, active, broadcast_limit_bytes=0)
    broadcast = active_only(views, active)
    assert collect_sorted(view_counts(shuffled)) == collect_sorted(view_counts(broadcast))
    ranked = models.top_products(views, active, AS_OF, 30, 20)
    hot = [r for r in ranked.collect() if r.advertiser_id == "H"]
    assert [r.ranking for r in hot] == list(range(1, 21))
    expected = collect_sorted(
        view_counts(active_only(views, active).where(F.col("date") >= F.lit(AS_OF - dt.timedelta(days=30))))
        .where("advertiser_id = 'H'")
    )
    top = sorted(expected, key=lambda r: (-r[2], r[1]))[:20]
    assert [(r.product_id, r.product_views) for r in hot] == [(r[1], r[2]) for r in top]


def test_window_counts_from_daily_table_equal_raw(spark, data_dir):
    from adrank.operators.aggregates import daily_ad_counts, daily_view_counts
    from adrank.sources.tables import read_table

    base = f"{data_dir}/odd"
    views = read_table(spark, base, "product_views")
    ads = read_table(spark, base, "ads_views")
    active = read_table(spark, base, "advertiser_ids")
    assert collect_sorted(
        models.window_view_counts_from_daily(daily_view_counts(views), active, "2026-04-30")
    ) == collect_sorted(models.window_view_counts(views, active, "2026-04-30"))
    from_daily = models.window_ad_counts_from_daily(daily_ad_counts(ads), active, "2026-04-30")
    raw = models.window_ad_counts(ads, active, "2026-04-30")
    assert collect_sorted(from_daily.where("impressions + clicks > 0")) == collect_sorted(raw)
