"""Physical plans: pushed-down filters, pruned columns, partial top-k and no Python UDFs."""

from __future__ import annotations

import pytest

from adrank import jobs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_top_products_plan(spark, sf, capsys):
    plan = _plan(jobs.top_products_job(spark, sf), capsys)
    assert "GreaterThanOrEqual(date,2026-03-31)" in plan
    assert "LessThanOrEqual(date,2026-04-30)" in plan
    # Top-k is cut inside each task before the shuffle by advertiser.
    assert "row_number(), 20, Partial" in plan
    assert "LeftSemi" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_top_ctr_reads_only_needed_columns(spark, sf, capsys):
    plan = _plan(jobs.top_ctr_job(spark, sf), capsys)
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,type:string,date:date>" in plan
    assert "row_number(), 20, Partial" in plan
    assert "partial_count" in plan


def test_report_scan_is_pruned(spark, sf, capsys):
    plan = _plan(jobs.total_advertisers_job(spark, sf), capsys)
    assert "ReadSchema: struct<advertiser_id:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.best_product_by_views_job,
        jobs.best_product_by_ctr_job,
        jobs.model_overlap_job,
        jobs.recommendation_churn_job,
        jobs.advertiser_daily_activity_job,
        jobs.recommendation_followup_job,
    ],
)
def test_no_python_in_plans(spark, sf, capsys, job):
    plan = _plan(job(spark, sf), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_all_time_winner_is_one_partial_aggregate(spark, sf, capsys):
    plan = _plan(jobs.best_product_by_views_job(spark, sf), capsys)
    assert "Window" not in plan
    assert plan.count("partial_min") == 1


def test_date_partitioned_log_prunes_partitions(spark, sf, scratch, capsys):
    from adrank import schemas
    from adrank.plans import models
    from adrank.sources.tables import read_table

    read_table(spark, sf, "product_views").write.partitionBy("date").parquet(f"{scratch}/views")
    views = spark.read.schema(schemas.PRODUCT_VIEWS).parquet(f"{scratch}/views")
    active = read_table(spark, sf, "advertiser_ids")
    plan = _plan(models.top_products(views, active, "2026-04-30", 30, 20), capsys)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "(date#" in plan and ">= 2026-03-31" in plan


def test_cutoff_ties_read_the_view_log_once(spark, sf, capsys):
    plan = _plan(jobs.top_products_cutoff_ties_job(spark, sf), capsys)
    assert plan.count("ReadSchema: struct<advertiser_id:string,product_id:string,date:date>") == 1


def test_followup_counts_events_before_a_shuffled_join(spark, sf):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.recommendation_followup_job(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "sum(views" in plan[plan.index("LeftSemi"):]
    # Only days that can follow a recommendation are read.
    assert "date_add(" in plan


def test_statistics_keep_the_overlap_out_of_subqueries(spark, sf):
    plan = jobs.recommendation_stats_job(spark, sf)._jdf.queryExecution().optimizedPlan()
    assert plan.output().apply(2).name() == "product_overlapping"
    assert "collect_list(struct(" in "".join(plan.toString().splitlines()[:2])


def test_backtest_reads_stored_counts_instead_of_the_logs(spark, sf, capsys):
    plan = _plan(jobs.lookback_backtest_job(spark, sf), capsys)
    assert "product_views.parquet" not in plan and "ads_views.parquet" not in plan


def test_windows_of_sketches_shuffle_each_summary_once(spark, sf, capsys):
    plan = _plan(jobs.stored_daily_sketches_job(spark, sf), capsys)
    # One exchange for each of the three lookbacks; they are alike, so only one runs.
    assert plan.count("- Exchange (") == 3
