"""Shifts in traffic and views around ads, on made-up daily counts."""

from __future__ import annotations

import datetime as dt
import random

from adrank import schemas
from adrank.plans import activity
from tests.conftest import assert_rows, day

START = day("2026-03-01")


def test_change_points_find_planted_shifts(spark):
    pick = random.Random(9)
    rows = []
    for d in range(60):
        date = START + dt.timedelta(days=d)
        growth = 1 + d / 30  # shared by all, so no shift
        for name, views in (
            ("steady", 40), ("lost", 40 if d < 30 else 4), ("gained", 10 if d < 45 else 60),
            *((f"other{i}", 60) for i in range(8)),
        ):
            rows += [(name, "p", date)] * round(views * growth + pick.uniform(-1, 1))
    views = spark.createDataFrame(rows + [("lost", None, START)] * 500, schemas.PRODUCT_VIEWS)
    active = spark.createDataFrame([(name,) for name in {r[0] for r in rows}], schemas.ADVERTISER_IDS)
    found = {r.advertiser_id: r for r in activity.traffic_change_points(views, active).collect()}
    assert {name for name, r in found.items() if r.changed} == {"lost", "gained"}
    assert found["lost"].change_date == START + dt.timedelta(days=30) and found["lost"].shift > 0
    assert found["gained"].change_date == START + dt.timedelta(days=45) and found["gained"].shift < 0


def test_a_single_day_has_no_shift(spark):
    views = spark.createDataFrame([("A", "p", START)] * 3 + [("B", "p", START)], schemas.PRODUCT_VIEWS)
    active = spark.createDataFrame([("A",), ("B",)], schemas.ADVERTISER_IDS)
    assert_rows(activity.traffic_change_points(views, active), [("A", 3, START, 0.0, False), ("B", 1, START, 0.0, False)])


def test_views_around_ads(spark):
    def on(offset):
        return START + dt.timedelta(days=offset)

    ads = spark.createDataFrame(
        [("A", "p", on(10), 5, 1), ("A", "p", on(12), 0, 2), ("B", "p", on(10), 1, 0)],
        "advertiser_id string, product_id string, date date, impressions long, clicks long",
    )
    views = spark.createDataFrame(
        [("A", "p", on(d), n) for d, n in ((2, 100), (3, 1), (10, 1000), (12, 20), (17, 300), (19, 4000), (20, 7))],
        schemas.DAILY_VIEWS,
    )
    assert_rows(activity.views_around_ads(ads, views), [
        ("A", "p", on(10), 5, 1, 1, 320), ("A", "p", on(12), 0, 2, 1000, 4300), ("B", "p", on(10), 1, 0, 0, 0),
    ])
