"""Inputs that are unusual but valid, and retries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank import __main__ as command_line
from adrank import schemas
from adrank.functions.columns import date_value
from adrank.plans import approx, models, publish
from adrank.streaming import watermark
from adrank.streaming.common import run_until_caught_up
from tests.conftest import AS_OF, day


def test_flat_catalog_keeps_its_top_products(spark):
    views = spark.range(60_000).select(
        F.lit("A").alias("advertiser_id"), F.format_string("p%05d", "id").alias("product_id"), F.lit(AS_OF).alias("date")
    )
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    got = approx.approx_top_products(views.union(views), active, AS_OF, 30, 20).collect()
    assert [(r.product_id, r.estimated_views) for r in sorted(got, key=lambda r: r.ranking)] == [(f"p{i:05d}", 2) for i in range(20)]


def test_small_advertisers_are_counted_closely(spark):
    views = spark.range(30_000).select(
        F.concat(F.lit("a"), F.expr("id div 15")).alias("advertiser_id"), F.col("id").cast("string").alias("product_id"), F.lit(AS_OF).alias("date")
    )
    got = approx.approx_distinct_products_viewed(views, views.select("advertiser_id").distinct(), AS_OF)
    assert got.where("abs(distinct_products - 15) > 0.75").count() == 0


def test_interval_stays_open_without_clicks(spark):
    ads = spark.range(5000).select(
        F.lit("A").alias("advertiser_id"), F.lit("p").alias("product_id"), F.lit("impression").alias("type"), F.lit(AS_OF).alias("date")
    )
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    (sampled,) = approx.sampled_ctr_estimate(ads, active, 0.1).collect()
    (whole,) = approx.sampled_ctr_estimate(ads, active, 1).collect()
    assert sampled.ctr_low == 0 and 0 < sampled.ctr_high < 0.02
    assert (whole.ctr_low, whole.ctr_high) == (0, 0)


def test_smoothed_rate_by_hand(spark):
    rows = [("A", "lucky", "impression", 1), ("A", "lucky", "click", 1), ("A", "steady", "impression", 400), ("A", "steady", "click", 40), ("A", "odd", "click", 9)]
    ads = spark.createDataFrame([(a, p, t, AS_OF) for a, p, t, n in rows for _ in range(n)], schemas.ADS_VIEWS)
    got = models.smoothed_ctr(ads, spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS), AS_OF).collect()
    rate = 41 / 401
    assert [(r.product_id, r.ranking, r.smoothed_ctr) for r in sorted(got, key=lambda r: r.ranking)] == [
        ("lucky", 1, pytest.approx((1 + 100 * rate) / 101)), ("steady", 2, pytest.approx((40 + 100 * rate) / 500)),
    ]


def test_publishing_can_be_retried(spark, recs, scratch):
    for _ in range(2):
        publish.publish_by_date(spark, recs, f"{scratch}/table", f"{scratch}/staging")
    assert spark.read.parquet(f"{scratch}/table").count() == recs.count()


def test_a_future_date_closes_no_day(spark, scratch):
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    for batch, days in enumerate((["2023-05-01", "2023-06-20"], ["2023-05-01", "2023-05-02"], ["2023-05-20"], ["2023-05-21"])):
        rows = spark.createDataFrame([("A", "p", day(d)) for d in days], schemas.PRODUCT_VIEWS)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(schemas.PRODUCT_VIEWS).parquet(f"{scratch}/log")
        run_until_caught_up(
            watermark.start_closed_daily_views(stream, active, f"{scratch}/out", f"{scratch}/checkpoint", as_of=AS_OF)
        )
    got = {r.date: r.views for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {day("2023-05-01"): 2, day("2023-05-02"): 1}


def test_dates_are_read_whole():
    assert date_value("2026-04-30") == date_value("2026-04-30T10:00:00") == dt.date(2026, 4, 30)
    with pytest.raises(ValueError):
        date_value("2026-04-30garbage")


def test_ids_on_the_command_line_stay_text(spark, monkeypatch):
    seen = {}

    def example_job(spark, tables_dir, advertiser_id="A", k=1, fraction=0.5):
        seen.update(advertiser_id=advertiser_id, k=k, fraction=fraction)
        return spark.range(1)

    monkeypatch.setattr(command_line, "available_jobs", lambda: {"example": example_job})
    command_line.main(["example", "x", "--param", "advertiser_id=0071", "--param", "k=3", "--param", "fraction=0.1"])
    assert seen == {"advertiser_id": "0071", "k": 3, "fraction": 0.1}
