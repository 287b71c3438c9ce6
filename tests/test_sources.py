"""CSV and JSON round trips with awkward values."""

from __future__ import annotations

import json
import os

import pytest
from adrank.sources.json import read_json_lines, to_json_records, write_json_lines
from tests.conftest import day

# Made-up ids covering quoting, blanks, case, leading zeros and non-ASCII text.
ODD_VIEWS = [
    ("A", "007", None),
    (" B", "p,1", day("2026-04-01")),
    (None, 'q"uote', day("2026-04-02")),
    ("é", "NA", day("2026-04-03")),
    ("", "x ", day("2026-04-04")),
    ("Ünïcode", "ü" * 400, day("2026-04-05")),
    ("A", "007", None),
]


def test_json_records_keep_nulls(spark, scratch):
    df = spark.createDataFrame([("A", None, 1), ("é", "x", None)], "a string, b string, n int")
    write_json_lines(to_json_records(df), f"{scratch}/j")
    back = [json.loads(r.record) for r in read_json_lines(spark, f"{scratch}/j").collect()]
    assert sorted(back, key=str) == sorted(
        [{"a": "A", "b": None, "n": 1}, {"a": "é", "b": "x", "n": None}], key=str
    )


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from adrank.__main__ import available_jobs, main

    assert {"top_products", "daily_recommendations", "streaming_top_ctr"} <= set(available_jobs())
    main(["top_products", f"{data_dir}/sf0.001", "--out", f"{scratch}/out", "--param", "k=3"])
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() > 0 and got.agg({"ranking": "max"}).first()[0] == 3
