"""Approximate, sampled and learned estimates against exact answers."""

from __future__ import annotations

import datetime as dt
import math
import random
from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import approx, models, sketches
from adrank.sources.tables import read_table
from tests.conftest import collect_sorted, day

AS_OF = dt.date(2026, 4, 30)


def _tables(spark, data_dir, scale="sf0.01"):
    base = f"{data_dir}/{scale}"
    return (
        read_table(spark, base, "product_views"),
        read_table(spark, base, "ads_views"),
        read_table(spark, base, "advertiser_ids"),
    )


def test_distinct_estimates_within_five_percent(spark, data_dir):
    views, _, active = _tables(spark, data_dir)
    est = approx.approx_distinct_products_viewed(views, active, AS_OF)
    exact = models.window_view_counts(views, active, AS_OF).groupBy("advertiser_id").count()
    joined = exact.join(est, "advertiser_id", "full")
    assert joined.where(
        F.col("count").isNull() | F.col("distinct_products").isNull()
        | (F.abs(F.col("distinct_products") - F.col("count")) > 0.05 * F.col("count"))
    ).count() == 0
    daily = approx.approx_daily_active_products(views, active)
    rows = views.join(active, "advertiser_id", "left_semi").where(
        F.col("product_id").isNotNull() & F.col("date").isNotNull())
    truth = rows.groupBy("date").agg(F.count_distinct("advertiser_id", "product_id").alias("n"))
    bad = truth.join(daily, "date", "full").where(
        F.col("n").isNull() | (F.abs(F.col("active_products") - F.col("n")) > 0.05 * F.col("n")))
    assert bad.count() == 0


def test_quantiles_within_rank_error(spark, data_dir):
    views, _, active = _tables(spark, data_dir)
    got = {r.advertiser_id: r for r in approx.approx_view_count_quantiles(views, active, AS_OF).collect()}
    counts = models.window_view_counts(views, active, AS_OF).groupBy("advertiser_id").agg(
        F.sort_array(F.collect_list("product_views")).alias("c"))
    for row in counts.collect():
        c, n, est = row.c, len(row.c), got[row.advertiser_id]
        assert est.products == n
        for q, value in ((0.5, est.p50), (0.9, est.p90), (0.99, est.p99)):
            ranks = [j + 1 for j, v in enumerate(c) if v == value]
            assert ranks and min(abs(j - q * n) for j in ranks) <= 0.01 * n + 1


def test_sketch_top_products_equal_exact_for_small_catalogs(spark, data_dir):
    views, _, active = _tables(spark, data_dir)
    got = approx.approx_top_products(views, active, AS_OF, 30, 20, 10000)
    exact = models.top_products(views, active, AS_OF, 30, 20)
    assert collect_sorted(got) == collect_sorted(exact)


def test_sampled_ctr_full_sample_is_exact(spark, data_dir):
    _, ads, active = _tables(spark, data_dir)
    full = approx.sampled_ctr_estimate(ads, active, 1.0).join(approx.exact_ctr(ads, active), "advertiser_id")
    assert full.where(F.abs(F.col("ctr_estimate") - F.col("ctr")) > 1e-12).count() == 0
    assert full.where(F.col("ctr_stderr") != 0).count() == 0


def test_sampled_ctr_error_is_calibrated(spark):
    # Made-up ad events: 40 advertisers with known click rates.
    rng = random.Random(11)
    rows = []
    for a in range(40):
        rate = 0.02 + 0.01 * (a % 5)
        for _ in range(4000):
            rows.append((f"adv{a}", "p", "click" if rng.random() < rate else "impression", AS_OF))
    ads = spark.createDataFrame(rows, schemas.ADS_VIEWS)
    active = spark.createDataFrame([(f"adv{a}",) for a in range(40)], schemas.ADVERTISER_IDS)
    est = approx.sampled_ctr_estimate(ads, active, 0.25, seed=3).join(
        approx.exact_ctr(ads, active), "advertiser_id")
    z = [abs(r.ctr_estimate - r.ctr) / r.ctr_stderr for r in est.collect()]
    assert len(z) == 40
    assert sum(1 for v in z if v <= 1.96) >= 0.85 * len(z)
    assert math.isfinite(sum(z))


def test_stored_sketches_answer_any_window(spark, scratch):
    first = day("2026-03-01")
    # Made up: product numbers overlap from day to day, and some days have no views.
    rows = [
        ("A", f"p{p}", first + dt.timedelta(days=d)) for d in range(0, 40) if d % 5 for p in range(d * 7, d * 7 + 50)
    ]
    views = spark.createDataFrame(rows + rows[:99] + [("X", "p", first), ("A", None, first)], schemas.PRODUCT_VIEWS)
    active = spark.createDataFrame([("A",), ("A",), ("B",)], schemas.ADVERTISER_IDS)
    store = f"{scratch}/sketches"
    half = first + dt.timedelta(days=20)
    for part in (views.where(F.col("date") < half), views.where(F.col("date") >= half), views.where(F.col("date") == half)):
        stored = sketches.store_daily_sketches(spark, part, active, store)
    assert stored.count() == len({r[2] for r in rows})
    lookbacks = [0, 1, 6, 7, 12, 30]
    start, end = first + dt.timedelta(days=8), first + dt.timedelta(days=45)
    found = sketches.distinct_products_by_window(stored, start, end, lookbacks).collect()
    expected = {}
    for lookback in lookbacks:
        for i in range((end - start).days + 1):
            last = start + dt.timedelta(days=i)
            products = {p for _, p, d in rows if last - dt.timedelta(days=lookback) <= d <= last}
            if products:
                expected[last, lookback, "A"] = len(products)
    assert len(found) == len(expected)
    assert all(abs(r[3] / expected[tuple(r)[:3]] - 1) < 0.05 for r in found)
