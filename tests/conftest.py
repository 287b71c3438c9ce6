"""Shared fixtures: one local Spark session and small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from adrank import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("adrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="adrank-test-")


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows(spec):
    """Expand ``(values..., copies)`` tuples into repeated rows."""
    out = []
    for *values, copies in spec:
        out.extend([tuple(values)] * copies)
    return out


# Edge-case event tables, made up for the tests. as_of is 2023-05-31; the list
# holds A twice and C, which has no events.
AS_OF = day("2023-05-31")

VIEW_SPEC = [
    ("A", "p2", day("2023-05-31"), 2),  # upper bound included; ties with p1
    ("A", "p1", day("2023-05-01"), 2),  # lower bound included
    ("A", "p3", day("2023-05-15"), 1),
    ("A", "p3", day("2023-04-30"), 3),  # one day too old; counts only all-time
    ("A", "p4", day("2023-06-01"), 1),  # future date
    ("A", "p5", None, 6),  # null date never counted
    ("A", None, day("2023-05-15"), 5),  # null product dropped
    ("B", "007", day("2023-05-10"), 1),  # leading zeros survive
    ("X", "p1", day("2023-05-10"), 9),  # inactive advertiser
    (None, "p1", day("2023-05-10"), 2),  # null advertiser
    ("a", "p1", day("2023-05-10"), 4),  # misspelt copy of A
]

AD_SPEC = [
    ("A", "p5", "impression", 8),
    ("A", "p5", "click", 2),
    ("A", "p1", "impression", 4),
    ("A", "p1", "click", 1),
    ("A", "p1", "hover", 1),  # unknown type ignored
    ("A", "p1", "Click", 3),  # other spelling ignored
    ("A", "p2", "impression", 1),  # CTR above 1
    ("A", "p2", "click", 2),
    ("A", "p3", "impression", 2),  # no clicks, still ranked
    ("A", "p4", "click", 3),  # click-only product dropped
    ("B", "p9", "impression", 1),  # wins with CTR 0
    ("X", "p1", "impression", 1),  # inactive advertiser
    ("A", None, "impression", 4),  # null product dropped
]


@pytest.fixture(scope="session")
def edge_tables(spark):
    views = spark.createDataFrame(rows(VIEW_SPEC), schemas.PRODUCT_VIEWS)
    ads = spark.createDataFrame(
        [(a, p, t, day("2023-05-10")) for a, p, t in rows(AD_SPEC)], schemas.ADS_VIEWS
    )
    active = spark.createDataFrame([("A",), ("B",), ("C",), ("A",)], schemas.ADVERTISER_IDS)
    return views, ads, active


# Published recommendations, made up for the tests.
RECS = [
    (day("2023-05-31"), "A", "p1", 1, "top_products"),
    (day("2023-05-31"), "A", "p1", 1, "top_ctr"),
    (day("2023-05-30"), "B", "p9", 1, "top_ctr"),
    (day("2023-05-24"), "A", "p2", 1, "top_products"),
    (day("2023-05-23"), "A", "p3", 1, "top_products"),
    (day("2023-05-23"), "A", "p3", 1, "top_ctr"),
]


@pytest.fixture(scope="session")
def recs(spark):
    return spark.createDataFrame(RECS, schemas.RECOMMENDATIONS)


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _order(r):
    return tuple((x is None, str(x)) for x in r)


def assert_rows(df, expected):
    """The DataFrame holds exactly the expected rows, as a multiset."""
    assert sorted((tuple(r) for r in df.collect()), key=_order) == sorted(
        (tuple(r) for r in expected), key=_order
    )
