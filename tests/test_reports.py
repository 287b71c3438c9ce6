"""Reports over a small published table."""

from __future__ import annotations

import datetime as dt
import json

from adrank import schemas
from adrank.plans import reports
from adrank.sources.tables import read_table
from tests.conftest import assert_rows, collect_sorted, day


def test_latest_recommendations(recs):
    assert collect_sorted(reports.latest_recommendations(recs, "A", "top_ctr")) == [("p1", 1)]
    # B has older rows but none on the newest date.
    assert reports.latest_recommendations(recs, "B", "top_ctr").count() == 0
    assert reports.latest_recommendations(recs, None, "top_ctr").count() == 0
    assert reports.latest_recommendations(recs, "a", "top_ctr").count() == 0


def test_history_keeps_repeats_across_models(recs):
    got = collect_sorted(reports.recommendation_history(recs, "A", 7))
    assert got == [
        (day("2023-05-24"), "p2", 1),
        (day("2023-05-31"), "p1", 1),
        (day("2023-05-31"), "p1", 1),
    ]


def test_overlap_and_stats(recs):
    assert collect_sorted(reports.model_overlap(recs, 7)) == [(day("2023-05-31"), "A", 1)]
    (row,) = reports.recommendation_stats(recs, 7).collect()
    assert row.total_advertisers == 2
    assert row.available_dates == ["2023-05-23", "2023-05-24", "2023-05-30", "2023-05-31"]
    assert [tuple(s) for s in row.product_overlapping] == [("2023-05-31", "A", 1)]


def test_overlap_counts_pairs(spark):
    d = day("2024-01-02")
    rows = [
        (d, "A", "x", 1, "top_products"),
        (d, "A", "x", 1, "top_products"),
        (d, "A", "x", 2, "top_ctr"),
        (d, "A", "y", 2, "top_CTR"),
        (d, "A", "y", 3, "top_ctr"),
        (None, "A", "x", 1, "top_ctr"),
    ]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    assert collect_sorted(reports.model_overlap(df, 7)) == [(d, "A", 2)]
    share = collect_sorted(reports.model_overlap_share(df))
    assert share == [(d, "A", 1, 2, 1, 0.5)]


def test_churn_between_consecutive_snapshots(spark):
    d1, d2, d4 = day("2024-01-01"), day("2024-01-02"), day("2024-01-04")
    rows = [
        (d1, "A", "x", 1, "top_ctr"),
        (d1, "A", "y", 2, "top_ctr"),
        (d2, "A", "y", 1, "top_ctr"),
        (d2, "A", "z", 2, "top_ctr"),
        (d2, "A", "z", 2, "top_ctr"),
        (d4, "A", "q", 1, "top_ctr"),
        (d4, "A", "q", 1, "other"),
    ]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    assert collect_sorted(reports.recommendation_churn(df)) == [
        ("A", "top_ctr", d2, d1, 1, 1, 1),
        ("A", "top_ctr", d4, d2, 1, 2, 0),
    ]


def test_integrity_rules_in_order(spark):
    d = day("2024-01-01")
    rows = [
        (None, "A", "x", 1, "top_ctr"),
        (d, "A", "x", 1, "top_CTR"),
        (d, "B", "x", 1, "top_ctr"),
        (d, "B", "x", 1, "top_ctr"),
        (d, "C", "x", 1, "top_ctr"),
        (d, "C", "y", 3, "top_ctr"),
        (d, "D", "x", 1, "top_ctr"),
        (d, "D", "y", 2, "top_ctr"),
    ] + [(d, "E", f"p{i}", i, "top_products") for i in range(1, 22)]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    assert_rows(reports.recommendation_integrity(df, 20), [
        (None, "A", "top_ctr", 1, "null_date"),
        (d, "A", "top_CTR", 1, "unknown_model"),
        (d, "B", "top_ctr", 2, "repeated_row"),
        (d, "C", "top_ctr", 2, "rank_gap"),
        (d, "E", "top_products", 21, "too_many"),
    ])


def test_coverage_missing_frequency_and_preview(spark, recs):
    active = spark.createDataFrame([("A",), ("Z",), ("A",)], schemas.ADVERTISER_IDS)
    cov = {r.date: tuple(r)[1:] for r in reports.snapshot_coverage(recs, active).collect()}
    assert cov[day("2023-05-31")] == (2, 1, 1, 1)
    assert cov[day("2023-05-30")] == (2, 0, 0, 2)
    missing = collect_sorted(reports.advertisers_missing_latest(recs, active))
    assert missing == [("Z", None)]
    freq = {(r.advertiser_id, r.model, r.product_id): r for r in
            reports.product_recommendation_frequency(recs).collect()}
    assert freq[("A", "top_products", "p1")].days == 1
    batch = spark.createDataFrame(
        [(day("2023-05-31"), "B", "p7", 1, "top_ctr"), (None, "B", "p8", 2, "top_ctr")],
        schemas.RECOMMENDATIONS,
    )
    assert_rows(reports.publish_preview(batch, recs), [
        (day("2023-05-31"), 2, 1, 0),
        (None, 0, 0, 1),
    ])


def test_json_feed_is_sorted_and_keeps_nulls(spark):
    d = day("2024-02-01")
    rows = [
        (d, "A", "b", 2, "top_ctr"),
        (d, "A", "a", 2, "top_ctr"),
        (d, "A", None, 1, "top_ctr"),
        (d, "A", "a", 2, "top_ctr"),
        (d - dt.timedelta(days=1), "B", "x", 1, "top_ctr"),
    ]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    (row,) = reports.recommendations_json_feed(df).collect()
    record = json.loads(row.record)
    assert record == {
        "advertiser_id": "A",
        "model": "top_ctr",
        "date": "2024-02-01",
        "recommendations": [
            {"product_id": None, "ranking": 1},
            {"product_id": "a", "ranking": 2},
            {"product_id": "a", "ranking": 2},
            {"product_id": "b", "ranking": 2},
        ],
    }


def test_json_feed_round_trips_the_newest_snapshot(spark, data_dir):
    from adrank.operators.filters import latest_snapshot
    from adrank.sources.tables import read_table

    table = read_table(spark, f"{data_dir}/odd", "recommendations")
    records = [json.loads(r.record) for r in reports.recommendations_json_feed(table).collect()]
    from_feed = sorted(
        ((rec["date"], rec["advertiser_id"], e["product_id"], e["ranking"], rec["model"])
         for rec in records for e in rec["recommendations"]), key=str)
    newest = sorted(
        ((r.date.isoformat(), r.advertiser_id, r.product_id, r.ranking, r.model)
         for r in latest_snapshot(table).collect()), key=str)
    assert from_feed == newest
    for rec in records:
        keys = [(e["ranking"] is None, e["ranking"] or 0, e["product_id"] or "") for e in rec["recommendations"]]
        assert keys == sorted(keys, key=lambda k: (not k[0], k[1], k[2]))


def test_periods_spread_out_to_the_stored_rows(spark, data_dir):
    recs = read_table(spark, f"{data_dir}/odd", "recommendations")
    periods = reports.recommendation_periods(recs)
    spread = periods.selectExpr("explode(sequence(first_date, last_date)) as date", "advertiser_id", "model", "product_id")
    stored = recs.where("date is not null").select(*spread.columns).distinct()
    assert spread.exceptAll(stored).isEmpty() and stored.exceptAll(spread).isEmpty()
    assert periods.where("days != datediff(last_date, first_date) + 1").isEmpty()
