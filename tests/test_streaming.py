"""Streaming queries: results independent of batch boundaries, order and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import models, quality
from adrank.operators.aggregates import daily_view_counts
from adrank.operators.filters import active_only
from adrank.sources.tables import read_table
from adrank.streaming import counts, silence, topk, validation, watermark
from adrank.streaming.common import event_stream, run_until_caught_up
from tests.conftest import collect_sorted, day

AS_OF = dt.date(2026, 4, 30)


def _land_in_pieces(df, folder, pieces):
    """Write ``df`` as ``pieces`` groups of files, each group a separate write."""
    parts = df.randomSplit([1.0] * pieces, seed=3)
    for part in parts:
        part.write.mode("append").parquet(folder)


def _tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    return (
        read_table(spark, base, "product_views"),
        read_table(spark, base, "ads_views"),
        read_table(spark, base, "advertiser_ids"),
    )


def test_daily_counts_survive_a_restart(spark, data_dir, scratch):
    views, _, active = _tables(spark, data_dir)
    first, second = views.randomSplit([0.5, 0.5], seed=5)
    landing = f"{scratch}/landing"
    _land_in_pieces(first, landing, 3)
    table, checkpoint = f"{scratch}/daily", f"{scratch}/cp"

    def run():
        stream = event_stream(spark, landing, schemas.PRODUCT_VIEWS, max_files_per_trigger=2)
        run_until_caught_up(counts.start_daily_views(spark, stream, active, table, checkpoint))

    run()
    _land_in_pieces(second, landing, 2)
    run()
    run()
    expected = daily_view_counts(active_only(views, active))
    assert collect_sorted(counts.read_daily_views(spark, table)) == collect_sorted(expected)


def test_daily_counts_are_exact_after_a_batch_fails_midway(spark, data_dir, scratch):
    views, _, active = _tables(spark, data_dir)
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/cp"
    _land_in_pieces(views, landing, 3)

    def run(after=None):
        stream = event_stream(spark, landing, schemas.PRODUCT_VIEWS, max_files_per_trigger=1)
        run_until_caught_up(counts.start_daily_views(spark, stream, active, table, checkpoint, after))

    def fail_once_stored(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped after the counts were stored, before the batch was committed")

    with pytest.raises(StreamingQueryException):
        run(fail_once_stored)
    run()
    expected = collect_sorted(daily_view_counts(active_only(views, active)))
    assert collect_sorted(counts.read_daily_views(spark, table)) == expected


def test_compacted_counts_carry_on_with_the_same_checkpoint(spark, data_dir, scratch):
    views, _, active = _tables(spark, data_dir)
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/cp"
    first, second = views.randomSplit([0.5, 0.5], seed=5)

    def run(table):
        stream = event_stream(spark, landing, schemas.PRODUCT_VIEWS, max_files_per_trigger=2)
        run_until_caught_up(counts.start_daily_views(spark, stream, active, table, checkpoint))

    _land_in_pieces(first, landing, 3)
    run(f"{scratch}/daily")
    counts.compact(spark, f"{scratch}/daily", f"{scratch}/compacted", schemas.DAILY_VIEWS)
    batches = spark.read.parquet(f"{scratch}/compacted").select("batch_id").distinct()
    assert batches.count() == 2
    _land_in_pieces(second, landing, 2)
    run(f"{scratch}/compacted")
    expected = collect_sorted(daily_view_counts(active_only(views, active)))
    assert collect_sorted(counts.read_daily_views(spark, f"{scratch}/compacted")) == expected


def test_a_stream_without_rows_gives_an_empty_table(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/daily"
    spark.createDataFrame([], schemas.ADS_VIEWS).write.parquet(landing)
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    stream = event_stream(spark, landing, schemas.ADS_VIEWS)
    run_until_caught_up(counts.start_daily_ad_counts(spark, stream, active, table, f"{scratch}/cp"))
    assert counts.read_daily_ad_counts(spark, table).count() == 0


def test_streaming_top_products_equals_batch_model(spark, data_dir, scratch):
    views, ads, active = _tables(spark, data_dir)
    landing_v, landing_a = f"{scratch}/v", f"{scratch}/a"
    _land_in_pieces(views, landing_v, 4)
    _land_in_pieces(ads, landing_a, 4)
    stream_v = event_stream(spark, landing_v, schemas.PRODUCT_VIEWS, max_files_per_trigger=3)
    run_until_caught_up(topk.start_streaming_top_products(spark, stream_v, active, f"{scratch}/tp", AS_OF))
    got = spark.read.parquet(f"{scratch}/tp/top_products")
    assert collect_sorted(got) == collect_sorted(models.top_products(views, active, AS_OF))
    stream_a = event_stream(spark, landing_a, schemas.ADS_VIEWS, max_files_per_trigger=3)
    run_until_caught_up(topk.start_streaming_top_ctr(spark, stream_a, active, f"{scratch}/tc", AS_OF))
    got = spark.read.parquet(f"{scratch}/tc/top_ctr")
    assert collect_sorted(got) == collect_sorted(models.top_ctr(ads, active, AS_OF))


def test_quarantine_routes_each_row_once(spark, data_dir, scratch):
    _, ads, active = _tables(spark, data_dir)
    landing = f"{scratch}/a"
    _land_in_pieces(ads, landing, 3)
    work = f"{scratch}/q"
    for _ in range(2):
        stream = event_stream(spark, landing, schemas.ADS_VIEWS, max_files_per_trigger=1)
        run_until_caught_up(validation.start_event_quarantine(spark, stream, active, work, AS_OF))
    bad = spark.read.parquet(f"{work}/quarantine").drop("batch_id")
    good = spark.read.parquet(f"{work}/valid").drop("batch_id")
    assert bad.count() + good.count() == ads.count()
    expected = quality.classify_events(ads, active, AS_OF, "ads_views")
    assert collect_sorted(bad.select("advertiser_id", "product_id", "type", "date", "reason")) == collect_sorted(
        expected.where(F.col("reason").isNotNull()).drop("source")
    )


def test_clean_sink_appends_exactly_once(spark, data_dir, scratch):
    views, _, active = _tables(spark, data_dir)
    landing = f"{scratch}/v"
    first, second = views.randomSplit([0.6, 0.4], seed=9)
    _land_in_pieces(first, landing, 2)
    target, checkpoint = f"{scratch}/clean", f"{scratch}/cp"

    def run():
        stream = event_stream(spark, landing, schemas.PRODUCT_VIEWS, max_files_per_trigger=1)
        run_until_caught_up(validation.start_active_events_sink(spark, stream, active, target, checkpoint))

    run()
    _land_in_pieces(second, landing, 2)
    run()
    got = spark.read.parquet(target).select("advertiser_id", "product_id", "date")
    assert collect_sorted(got) == collect_sorted(active_only(views, active))


def test_watermark_closes_days_and_drops_late_rows(spark, scratch):
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    landing = f"{scratch}/v"
    target, checkpoint = f"{scratch}/closed", f"{scratch}/cp"
    batches = [
        [("A", "p", day("2026-04-01")), ("A", "p", day("2026-04-01")), ("A", "q", day("2026-04-02"))],
        [("A", "p", day("2026-04-10"))],
        # 2026-04-01 closed once an event five days later arrived: this row is dropped.
        [("A", "p", day("2026-04-01")), ("A", "q", day("2026-04-09"))],
        [("A", "p", day("2026-04-20"))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.PRODUCT_VIEWS).coalesce(1).write.mode("append").parquet(landing)
        stream = event_stream(spark, landing, schemas.PRODUCT_VIEWS)
        run_until_caught_up(watermark.start_closed_daily_views(stream, active, target, checkpoint, 3))
    got = collect_sorted(spark.read.parquet(target).select("advertiser_id", "product_id", "date", "views"))
    assert got == [
        ("A", "p", day("2026-04-01"), 2),
        ("A", "p", day("2026-04-10"), 1),
        ("A", "q", day("2026-04-02"), 1),
        ("A", "q", day("2026-04-09"), 1),
    ]


def test_table_stream_reads_a_file_or_a_folder(spark, data_dir, scratch):
    from adrank.streaming.common import table_stream

    views, _, _ = _tables(spark, data_dir)
    folder = f"{scratch}/product_views.parquet"
    _land_in_pieces(views, folder, 3)
    for path in (f"{data_dir}/sf0.001/product_views.parquet", folder):
        stream = table_stream(spark, path, schemas.PRODUCT_VIEWS)
        name = f"t{abs(hash(path))}"
        query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        run_until_caught_up(query)
        assert spark.table(name).count() == views.count()


def test_silences_are_reported_once_while_the_stream_runs(spark, scratch):
    def at(days, hours=0):
        return dt.datetime(2026, 3, 1) + dt.timedelta(days=days, hours=hours)

    # Made up: A stops and returns, B stops at the end, C views every week to the hour, X isn't listed.
    pieces = [
        [(at(0), "A"), (at(0), "A"), (at(1), "A"), (at(1), "B"), (at(0), "C")],
        [(at(7), "C"), (at(8), "X")],
        [(at(8, 1), None)],
        [(at(9), "A"), (at(14), "C"), (at(15), "A"), (at(21), "C"), (at(21), "C")],
        [(at(40), "X")],
    ]
    landing, table = f"{scratch}/landing", f"{scratch}/silent"
    active = spark.createDataFrame([("A",), ("B",), ("C",), ("A",), ("D",)], schemas.ADVERTISER_IDS)
    reported = []
    for rows in pieces:
        arrivals = spark.createDataFrame([(t, a, None, None) for t, a in rows], schemas.VIEW_ARRIVALS)
        arrivals.coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            stream = event_stream(spark, landing, schemas.VIEW_ARRIVALS, max_files_per_trigger=1)
            run_until_caught_up(silence.start_silence_reports(spark, stream, active, table, f"{table}/checkpoint"))
        reported.append(collect_sorted(silence.read_silences(spark, table)))
    early = [("A", at(1), 3), ("B", at(1), 1)]
    assert reported == [[], [], early, early, sorted([*early, ("A", at(15), 2), ("C", at(21), 5)])]
