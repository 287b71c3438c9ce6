"""Event validation reasons, their order and the summaries built on them."""

from __future__ import annotations

from adrank import schemas
from adrank.plans import activity, quality
from tests.conftest import AS_OF, assert_rows, day

LATE = day("2023-06-01")


def test_reasons_follow_rule_order(spark):
    active = spark.createDataFrame([("A",), ("A",)], schemas.ADVERTISER_IDS)
    views = spark.createDataFrame(
        [
            (None, "p", None),
            ("A", "p", None),
            ("A", "p", LATE),
            ("Z", "p", AS_OF),
            ("A", "p", AS_OF),
            ("A", "p", day("2020-01-01")),
        ],
        schemas.PRODUCT_VIEWS,
    )
    ads = spark.createDataFrame(
        [
            ("A", None, "hover", LATE),
            ("A", "p", None, LATE),
            ("A", "p", "Click", AS_OF),
            ("z", "p", "click", AS_OF),
            ("A", "p", "impression", AS_OF),
        ],
        schemas.ADS_VIEWS,
    )
    assert_rows(
        quality.quarantine_invalid_events(views, ads, active, AS_OF),
        [
            ("product_views", None, "p", None, None, "null_key"),
            ("product_views", "A", "p", None, None, "null_date"),
            ("product_views", "A", "p", None, LATE, "future_date"),
            ("product_views", "Z", "p", None, AS_OF, "inactive_advertiser"),
            ("ads_views", "A", None, "hover", LATE, "null_key"),
            ("ads_views", "A", "p", None, LATE, "future_date"),
            ("ads_views", "A", "p", "Click", AS_OF, "unknown_type"),
            ("ads_views", "z", "p", "click", AS_OF, "inactive_advertiser"),
        ],
    )
    summary = {(r.source, r.reason): r.row_count for r in
               quality.event_quality_summary(views, ads, active, AS_OF).collect()}
    assert summary[("product_views", "valid")] == 2
    assert sum(v for (s, _), v in summary.items() if s == "ads_views") == 5
    assert_rows(quality.valid_events(views, active, AS_OF), [("A", "p", AS_OF), ("A", "p", day("2020-01-01"))])


def test_inactive_ids_include_misspelt_copies(edge_tables):
    views, ads, active = edge_tables
    assert_rows(
        quality.inactive_advertiser_events(views, ads, active),
        [("X", 9, 1, day("2023-05-10"), day("2023-05-10")), ("a", 4, 0, day("2023-05-10"), day("2023-05-10"))],
    )


def test_activity_sides_default_to_zero(edge_tables):
    views, ads, active = edge_tables
    got = {(r.advertiser_id, r.date): tuple(r)[2:] for r in
           activity.advertiser_daily_activity(views, ads, active).collect()}
    d = day("2023-05-10")
    assert got[("A", d)] == (0, 15, 8, 8 / 15)
    assert got[("B", d)] == (1, 1, 0, 0.0)
    assert got[("A", AS_OF)] == (2, 0, 0, None)
    engaged = {r.product_id: tuple(r)[2:] for r in
               activity.product_engagement(views, ads, active, AS_OF).where("advertiser_id = 'A'").collect()}
    assert engaged["p4"] == (0, 0, 3, None)
    assert engaged["p1"] == (2, 4, 1, 0.25)
    summary = {r.advertiser_id: tuple(r)[1:] for r in
               activity.advertiser_window_summary(views, ads, active, AS_OF).collect()}
    assert summary["A"] == (5, 3, 15, 8, 8 / 15)


def test_followup_matches_brute_force(spark, data_dir):
    from pyspark.sql import functions as F

    from adrank.sources.tables import read_table

    base = f"{data_dir}/sf0.001"
    recs = read_table(spark, base, "recommendations")
    views = read_table(spark, base, "product_views")
    ads = read_table(spark, base, "ads_views")
    got = activity.recommendation_followup(recs, views, ads, 7)
    r = recs.where(F.col("date").isNotNull() & F.col("model").isin("top_products", "top_ctr")).select(
        "date", "advertiser_id", "product_id", "model").distinct().alias("r")
    v = views.alias("v")
    cond = (
        (F.col("v.advertiser_id") == F.col("r.advertiser_id"))
        & (F.col("v.product_id") == F.col("r.product_id"))
        & (F.col("v.date") > F.col("r.date"))
        & (F.col("v.date") <= F.date_add(F.col("r.date"), 7))
    )
    brute_views = r.join(v, cond, "left").groupBy("r.date", "r.advertiser_id", "r.product_id", "r.model").agg(
        F.count("v.date").alias("views"))
    left = got.select("date", "advertiser_id", "product_id", "model", "views")
    assert left.exceptAll(brute_views).count() == 0 and brute_views.exceptAll(left).count() == 0


def test_idle_listed_advertisers(edge_tables):
    views, ads, active = edge_tables
    assert_rows(quality.idle_listed_advertisers(views, ads, active, AS_OF, 30), [("C", None)])
    assert_rows(
        quality.idle_listed_advertisers(views, ads, active, AS_OF, 10),
        [("C", None), ("B", day("2023-05-10"))],
    )
