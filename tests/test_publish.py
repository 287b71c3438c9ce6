"""Publishing: date replacement, backfill, catch-up, key-checked appends and upserts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import publish
from adrank.plans.daily_counts import refresh_daily_view_counts, write_daily_view_counts
from adrank.operators.aggregates import daily_view_counts
from adrank.sources.tables import read_table
from tests.conftest import RECS, AS_OF, assert_rows, collect_sorted, day


def test_publish_replaces_dates_and_is_idempotent(spark, recs, scratch):
    target = f"{scratch}/recs"
    publish.import_published(recs, target)
    batch = spark.createDataFrame(
        [(day("2023-05-31"), "B", "p7", 1, "top_ctr"), (None, "B", "p8", 1, "top_ctr")],
        schemas.RECOMMENDATIONS,
    )
    report = publish.publish_by_date(
        spark, batch, target, f"{scratch}/s1", quarantine=f"{scratch}/q"
    )
    assert report.dates == [day("2023-05-31")] and report.refused_rows == 1
    expected = [r for r in RECS if r[0] != day("2023-05-31")] + [
        (day("2023-05-31"), "B", "p7", 1, "top_ctr")
    ]
    assert_rows(publish.read_published(spark, target), expected)
    assert spark.read.parquet(f"{scratch}/q").count() == 1
    publish.publish_by_date(spark, batch, target, f"{scratch}/s2")
    empty = spark.createDataFrame([], schemas.RECOMMENDATIONS)
    publish.publish_by_date(spark, empty, target, f"{scratch}/s3")
    assert_rows(publish.read_published(spark, target), expected)


def test_replace_dates_empties_a_date_without_rows(spark, recs, scratch):
    target = f"{scratch}/recs"
    publish.import_published(recs, target)
    empty = spark.createDataFrame([], schemas.RECOMMENDATIONS)
    publish.publish_by_date(spark, empty, target, f"{scratch}/s", replace_dates=[day("2023-05-23")])
    assert_rows(publish.read_published(spark, target), [r for r in RECS if r[0] != day("2023-05-23")])


def test_append_new_keys(spark, scratch):
    target = f"{scratch}/best"
    stored = spark.createDataFrame([("A", "p1", "top_product")], schemas.BEST_PRODUCTS)
    batch = spark.createDataFrame(
        [("A", "p2", "top_product"), ("A", "p3", "top_CTR"), ("B", "p4", "top_product")],
        schemas.BEST_PRODUCTS,
    )
    stored.write.parquet(target)
    refused = publish.append_new_keys(spark, batch, target, f"{scratch}/s1", ["advertiser_id", "model"])
    assert collect_sorted(refused) == [("A", "p2", "top_product")]
    expected = [("A", "p1", "top_product"), ("A", "p3", "top_CTR"), ("B", "p4", "top_product")]
    assert_rows(spark.read.parquet(target), expected)
    publish.append_new_keys(spark, batch, target, f"{scratch}/s2", ["advertiser_id", "model"])
    assert_rows(spark.read.parquet(target), expected)
    fresh = f"{scratch}/fresh"
    publish.append_new_keys(spark, batch, fresh, f"{scratch}/s3", ["advertiser_id", "model"])
    assert spark.read.parquet(fresh).count() == 3
    twice = batch.unionByName(batch)
    with pytest.raises(ValueError):
        publish.append_new_keys(spark, twice, f"{scratch}/x", f"{scratch}/s4", ["advertiser_id", "model"])


def test_refresh_daily_counts_equals_full_rebuild(spark, data_dir, scratch):
    views = read_table(spark, f"{data_dir}/sf0.001", "product_views")
    cut = dt.date(2026, 4, 28)
    target = f"{scratch}/daily"
    write_daily_view_counts(views.where(F.col("date") <= F.lit(cut)), target)
    refresh_daily_view_counts(spark, views, target, f"{scratch}/s1", "2026-04-27", "2026-04-30")
    once = collect_sorted(spark.read.parquet(target).select("advertiser_id", "product_id", "date", "views"))
    refresh_daily_view_counts(spark, views, target, f"{scratch}/s2", "2026-04-27", "2026-04-30")
    twice = collect_sorted(spark.read.parquet(target).select("advertiser_id", "product_id", "date", "views"))
    assert once == twice
    full = daily_view_counts(views.where(F.col("date") <= F.lit(dt.date(2026, 4, 30))))
    assert once == collect_sorted(full)


def test_replace_dates_matches_file_publish(spark, recs, scratch):
    batch = spark.createDataFrame(
        [(day("2023-05-24"), "C", "p1", 1, "top_ctr"), (None, "C", "p2", 2, "top_ctr")],
        schemas.RECOMMENDATIONS,
    )
    merged = publish.replace_dates(recs, batch)
    target = f"{scratch}/recs"
    publish.import_published(recs, target)
    publish.publish_by_date(spark, batch, target, f"{scratch}/s")
    assert collect_sorted(merged) == collect_sorted(publish.read_published(spark, target))


def test_append_new_keys_with_one_key_column(spark, scratch):
    batch = spark.createDataFrame([("A", "p", "m"), (None, "q", "m")], schemas.BEST_PRODUCTS)
    with pytest.raises(ValueError):
        publish.append_new_keys(spark, batch, f"{scratch}/t", f"{scratch}/s", ["advertiser_id"])
    ok = batch.where(F.col("advertiser_id").isNotNull())
    publish.append_new_keys(spark, ok, f"{scratch}/t2", f"{scratch}/s2", ["advertiser_id"])
    assert spark.read.parquet(f"{scratch}/t2").count() == 1


def test_appending_can_be_repeated_with_the_same_staging(spark, scratch):
    target, staging = f"{scratch}/best", f"{scratch}/staging"
    batch = spark.createDataFrame([("A", "p1", "top_CTR"), ("B", "p2", "top_CTR")], schemas.BEST_PRODUCTS)
    keys = ["advertiser_id", "model"]
    assert publish.append_new_keys(spark, batch, target, staging, keys).count() == 0
    assert publish.append_new_keys(spark, batch, target, staging, keys).count() == 2
    assert_rows(spark.read.parquet(target), batch.collect())


def test_a_long_date_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "ROWS_PER_WRITER", 10)
    rows = [(day("2023-05-31"), f"a{i}", "p", 1, "top_ctr") for i in range(60)]
    publish.import_published(spark.createDataFrame(rows, schemas.RECOMMENDATIONS), f"{scratch}/long")
    stored = publish.read_published(spark, f"{scratch}/long")
    assert stored.count() == 60 and len(stored.inputFiles()) >= 5
