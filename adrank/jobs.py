"""Runnable jobs: each reads the project's tables from one folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``. The
folder holds one Parquet table per name (``advertiser_ids``,
``product_views``, ``ads_views``, ``recommendations``,
``staged_recommendations`` and ``best_products``). Jobs that publish copy the
stored tables they change into a fresh folder under the session's shared
checkpoint folder first, so the source folder is never modified.

The defaults below are the run parameters of the nightly job over the current
event span; pass other values to run for another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators.aggregates import daily_ad_counts, daily_view_counts
from adrank.operators.filters import active_only, latest_snapshot, recent_snapshots
from adrank.plans import activity, approx, evaluation, models, pipeline, propensity, publish, purchases, quality, reports, sketches
from adrank.plans.publish import import_published
from adrank.session import new_work_dir
from adrank.sources.csv import read_csv, write_csv
from adrank.sources.json import read_json_lines, write_json_lines
from adrank.sources.tables import read_table, table_path
from adrank.streaming import counts as stream_counts
from adrank.streaming import silence, topk, validation, watermark
from adrank.streaming.common import run_until_caught_up, table_stream

# Run parameters of the packaged jobs.
AS_OF = "2026-04-30"  # run date of the nightly job
LOOKBACK_DAYS = 30  # model window: as_of - 30 .. as_of, 31 dates
TOP_K = 20  # products kept per advertiser and model
REPORT_LOOKBACK_DAYS = 7  # report window: newest date - 7 .. newest, 8 dates
BACKFILL_START = "2026-04-01"  # first run date of the catch-up range
BACKFILL_END = "2026-04-30"  # last run date of the catch-up range
BACKTEST_LOOKBACKS = (7, 14, 30)  # model windows compared by the backtest
BACKTEST_END = "2026-04-23"  # last run date with a full week of traffic after it
EXAMPLE_ADVERTISER = "KY16VZ37QVQ0ZYVPBDV2"  # advertiser looked up by the serving jobs
EXAMPLE_MODEL = "top_ctr"  # model served by the latest-recommendations job


def _events(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "product_views"),
        read_table(spark, tables_dir, "ads_views"),
        read_table(spark, tables_dir, "advertiser_ids"),
    )


def top_products_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Each active advertiser's top products by views over the trailing window."""
    views, _, active = _events(spark, tables_dir)
    return models.top_products(views, active, as_of, lookback_days, k)


def top_ctr_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Each active advertiser's top products by click-through rate over the trailing window."""
    _, ads, active = _events(spark, tables_dir)
    return models.top_ctr(ads, active, as_of, lookback_days, k)


def smoothed_ctr_ranking_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K, strength=100
) -> DataFrame:
    """Each active advertiser's top products by click-through rate shrunk towards its own."""
    _, ads, active = _events(spark, tables_dir)
    return models.smoothed_ctr(ads, active, as_of, lookback_days, k, strength)


def window_view_counts_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Windowed views of every active product."""
    views, _, active = _events(spark, tables_dir)
    return models.window_view_counts(views, active, as_of, lookback_days)


def window_ad_counts_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Windowed impressions and clicks of every active product."""
    _, ads, active = _events(spark, tables_dir)
    return models.window_ad_counts(ads, active, as_of, lookback_days)


def best_product_by_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active advertiser's all-time most viewed product."""
    views, _, active = _events(spark, tables_dir)
    return models.best_product_by_views(views, active)


def best_product_by_ctr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active advertiser's all-time product of highest click-through rate."""
    _, ads, active = _events(spark, tables_dir)
    return models.best_product_by_ctr(ads, active)


def tied_best_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products tied at each active advertiser's all-time maximum of views."""
    views, _, active = _events(spark, tables_dir)
    return models.tied_best_products(views, active)


def all_time_best_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both all-time winners per active advertiser, labelled by model."""
    views, ads, active = _events(spark, tables_dir)
    return models.all_time_best_products(views, ads, active)


def top_products_cutoff_ties_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Advertisers whose top-k membership is decided by the tie-break."""
    views, _, active = _events(spark, tables_dir)
    return models.top_products_cutoff_ties(views, active, as_of, lookback_days, k)


def _recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recommendations")


def latest_recommendations_job(
    spark: SparkSession, tables_dir: str, advertiser_id=EXAMPLE_ADVERTISER, model=EXAMPLE_MODEL
) -> DataFrame:
    """Serve one advertiser's newest recommendations for one model."""
    return reports.latest_recommendations(_recs(spark, tables_dir), advertiser_id, model)


def recommendation_history_job(
    spark: SparkSession,
    tables_dir: str,
    advertiser_id=EXAMPLE_ADVERTISER,
    lookback_days=REPORT_LOOKBACK_DAYS,
) -> DataFrame:
    """One advertiser's recent recommendations from both models."""
    return reports.recommendation_history(_recs(spark, tables_dir), advertiser_id, lookback_days)


def model_overlap_job(
    spark: SparkSession, tables_dir: str, lookback_days=REPORT_LOOKBACK_DAYS
) -> DataFrame:
    """Products both models recommend per recent date and advertiser."""
    return reports.model_overlap(_recs(spark, tables_dir), lookback_days)


def recommendation_stats_job(
    spark: SparkSession, tables_dir: str, lookback_days=REPORT_LOOKBACK_DAYS
) -> DataFrame:
    """The one-row summary of the published table."""
    return reports.recommendation_stats(_recs(spark, tables_dir), lookback_days)


def latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole newest snapshot, all advertisers and models."""
    return latest_snapshot(_recs(spark, tables_dir))


def recent_snapshots_job(
    spark: SparkSession, tables_dir: str, lookback_days=REPORT_LOOKBACK_DAYS
) -> DataFrame:
    """Every published row of the recent snapshot dates."""
    return recent_snapshots(_recs(spark, tables_dir), lookback_days)


def total_advertisers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct advertisers ever published."""
    return reports.total_advertisers(_recs(spark, tables_dir))


def available_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates with their row counts."""
    return reports.available_dates(_recs(spark, tables_dir))


def model_overlap_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of the two models' product sets per date and advertiser."""
    return reports.model_overlap_share(_recs(spark, tables_dir))


def recommendation_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products entering and leaving between consecutive snapshots."""
    return reports.recommendation_churn(_recs(spark, tables_dir))


def recommendation_integrity_job(spark: SparkSession, tables_dir: str, k=TOP_K) -> DataFrame:
    """Snapshot groups that break the published table's rules."""
    return reports.recommendation_integrity(_recs(spark, tables_dir), k)


def snapshot_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed advertisers served by each model per published date."""
    active = read_table(spark, tables_dir, "advertiser_ids")
    return reports.snapshot_coverage(_recs(spark, tables_dir), active)


def product_recommendation_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how highly each product was recommended."""
    return reports.product_recommendation_frequency(_recs(spark, tables_dir))


def advertisers_missing_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed advertisers missing from the newest snapshot."""
    active = read_table(spark, tables_dir, "advertiser_ids")
    return reports.advertisers_missing_latest(_recs(spark, tables_dir), active)


def publish_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing the staged batch would remove, add and refuse, per date."""
    batch = read_table(spark, tables_dir, "staged_recommendations")
    return reports.publish_preview(batch, _recs(spark, tables_dir))


def _published_copy(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Lay the stored recommendations out as a date-partitioned table in ``work``."""
    target = f"{work}/recommendations"
    import_published(_recs(spark, tables_dir), target)
    return target


def daily_recommendations_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Build and publish one day's snapshot; return it as published."""
    views, ads, active = _events(spark, tables_dir)
    work = new_work_dir(spark, "daily")
    target = _published_copy(spark, tables_dir, work)
    return pipeline.publish_daily(
        spark, views, ads, active, target, f"{work}/staging", as_of, lookback_days, k
    )


def backfill_recommendations_job(
    spark: SparkSession,
    tables_dir: str,
    start=BACKFILL_START,
    end=BACKFILL_END,
    lookback_days=LOOKBACK_DAYS,
    k=TOP_K,
) -> DataFrame:
    """Publish one snapshot per run date of a range in one job; return the range as published."""
    views, ads, active = _events(spark, tables_dir)
    work = new_work_dir(spark, "backfill")
    target = _published_copy(spark, tables_dir, work)
    return pipeline.publish_backfill(
        spark, views, ads, active, target, f"{work}/staging", start, end, lookback_days, k
    )


def catch_up_recommendations_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Publish every date after the newest published one up to ``as_of``; return those rows."""
    views, ads, active = _events(spark, tables_dir)
    work = new_work_dir(spark, "catch-up")
    target = _published_copy(spark, tables_dir, work)
    return pipeline.publish_catch_up(
        spark, views, ads, active, target, f"{work}/staging", as_of, lookback_days, k
    )


def publish_staged_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staged batch into the published table; return the table afterwards.

    Staged rows with a null date are written to a quarantine folder beside it.
    """
    work = new_work_dir(spark, "publish")
    target = _published_copy(spark, tables_dir, work)
    batch = read_table(spark, tables_dir, "staged_recommendations")
    publish.publish_by_date(
        spark, batch, target, f"{work}/staging", quarantine=f"{work}/quarantine"
    )
    return publish.read_published(spark, target)


def store_best_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this run's all-time winners for keys not stored yet; return the stored table.

    Batch rows refused because their key exists are kept under the run's
    staging folder.
    """
    views, ads, active = _events(spark, tables_dir)
    work = new_work_dir(spark, "best-products")
    target = f"{work}/best_products"
    read_table(spark, tables_dir, "best_products").write.parquet(target)
    batch = models.all_time_best_products(views, ads, active)
    publish.append_new_keys(
        spark, batch, target, f"{work}/staging", ["advertiser_id", "model"], schemas.BEST_PRODUCTS
    )
    return spark.read.schema(schemas.BEST_PRODUCTS).parquet(target)


def daily_product_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily view-count table, partitioned by date, and return it."""
    views = read_table(spark, tables_dir, "product_views")
    target = f"{new_work_dir(spark, 'daily-views')}/daily_product_views"
    publish.write_partitioned(daily_view_counts(views), target)
    return spark.read.schema(schemas.DAILY_VIEWS).parquet(target).select(
        *schemas.DAILY_VIEWS.fieldNames()
    )


def daily_ad_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily impression and click table, partitioned by date, and return it."""
    ads = read_table(spark, tables_dir, "ads_views")
    target = f"{new_work_dir(spark, 'daily-ads')}/daily_ad_counts"
    counts = daily_ad_counts(ads)
    publish.write_partitioned(counts, target)
    return spark.read.schema(counts.schema).parquet(target).select(*counts.columns)


def active_product_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product views of listed advertisers as a table and return it."""
    views, _, active = _events(spark, tables_dir)
    target = f"{new_work_dir(spark, 'active-views')}/product_views"
    publish.write_partitioned(active_only(views, active), target)
    return spark.read.schema(schemas.PRODUCT_VIEWS).parquet(target).select(
        *schemas.PRODUCT_VIEWS.fieldNames()
    )


def active_ad_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ad events of listed advertisers as a table and return it."""
    _, ads, active = _events(spark, tables_dir)
    target = f"{new_work_dir(spark, 'active-ads')}/ads_views"
    publish.write_partitioned(active_only(ads, active), target)
    return spark.read.schema(schemas.ADS_VIEWS).parquet(target).select(
        *schemas.ADS_VIEWS.fieldNames()
    )


def quarantine_invalid_events_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Set unusable event rows aside, rank the valid ones, and return the quarantine.

    The run's folder then holds ``quarantine`` with each row's reason, the valid
    ``product_views`` and ``ads_views``, and the ``recommendations`` built from them.
    """
    views, ads, active = _events(spark, tables_dir)
    work = new_work_dir(spark, "quarantine")
    quarantine = quality.quarantine_invalid_events(views, ads, active, as_of)
    quarantine.write.parquet(f"{work}/quarantine")
    valid = {}
    for name, events in (("product_views", views), ("ads_views", ads)):
        path = f"{work}/{name}.parquet"
        publish.write_partitioned(quality.valid_events(events, active, as_of), path)
        valid[name] = read_table(spark, work, name)
    snapshot = pipeline.daily_snapshot(
        valid["product_views"], valid["ads_views"], active, as_of, lookback_days, k
    )
    publish.write_partitioned(snapshot, f"{work}/recommendations")
    return spark.read.schema(quarantine.schema).parquet(f"{work}/quarantine")


def event_quality_summary_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rows per source and validation outcome."""
    views, ads, active = _events(spark, tables_dir)
    return quality.event_quality_summary(views, ads, active, as_of)


def inactive_advertiser_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event volume of advertiser ids not on the active list."""
    views, ads, active = _events(spark, tables_dir)
    return quality.inactive_advertiser_events(views, ads, active)


def advertiser_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active advertiser's daily views, impressions, clicks and CTR."""
    views, ads, active = _events(spark, tables_dir)
    return activity.advertiser_daily_activity(views, ads, active)


def product_engagement_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Windowed views, impressions, clicks and CTR per active product."""
    views, ads, active = _events(spark, tables_dir)
    return activity.product_engagement(views, ads, active, as_of, lookback_days)


def advertiser_window_summary_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Windowed views, products viewed, ad traffic and CTR per active advertiser."""
    views, ads, active = _events(spark, tables_dir)
    return activity.advertiser_window_summary(views, ads, active, as_of, lookback_days)


def recommendation_followup_job(spark: SparkSession, tables_dir: str, follow_days=7) -> DataFrame:
    """Traffic each recommended product received in the days after its recommendation."""
    views, ads, _ = _events(spark, tables_dir)
    return activity.recommendation_followup(_recs(spark, tables_dir), views, ads, follow_days)


def recommendations_json_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the newest snapshot as JSON lines and return the records read back."""
    feed = reports.recommendations_json_feed(_recs(spark, tables_dir))
    target = f"{new_work_dir(spark, 'feed')}/latest"
    write_json_lines(feed, target)
    record = F.col("record")
    return read_json_lines(spark, target).select(
        F.get_json_object(record, "$.advertiser_id").alias("advertiser_id"),
        F.get_json_object(record, "$.model").alias("model"),
        record,
    )


def csv_export_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the published table as headed CSV, replacing the folder, and read it back."""
    target = f"{new_work_dir(spark, 'csv-export')}/recommendations"
    write_csv(_recs(spark, tables_dir), target)
    return read_csv(spark, target, schemas.RECOMMENDATIONS)


def approx_distinct_products_viewed_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Estimated distinct products viewed per active advertiser in the window."""
    views, _, active = _events(spark, tables_dir)
    return approx.approx_distinct_products_viewed(views, active, as_of, lookback_days)


def approx_daily_active_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active products viewed per date."""
    views, _, active = _events(spark, tables_dir)
    return approx.approx_daily_active_products(views, active)


def approx_view_count_quantiles_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Approximate percentiles of per-product windowed views per active advertiser."""
    views, _, active = _events(spark, tables_dir)
    return approx.approx_view_count_quantiles(views, active, as_of, lookback_days)


def approx_top_products_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Most viewed products per active advertiser from a frequent-items sketch."""
    views, _, active = _events(spark, tables_dir)
    return approx.approx_top_products(views, active, as_of, lookback_days, k)


def sampled_ctr_estimate_job(
    spark: SparkSession, tables_dir: str, fraction=0.1, seed=17
) -> DataFrame:
    """Each active advertiser's CTR estimated from a sample of ad events."""
    _, ads, active = _events(spark, tables_dir)
    return approx.sampled_ctr_estimate(ads, active, fraction, seed)


def learned_click_propensity_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Products ranked by a learned click model, with its held-out AUC."""
    _, ads, active = _events(spark, tables_dir)
    return propensity.learned_click_propensity(ads, active, as_of, lookback_days, k=k)


def _view_stream(spark: SparkSession, tables_dir: str):
    return table_stream(spark, table_path(tables_dir, "product_views"), schemas.PRODUCT_VIEWS)


def _ads_stream(spark: SparkSession, tables_dir: str):
    return table_stream(spark, table_path(tables_dir, "ads_views"), schemas.ADS_VIEWS)


def streaming_daily_view_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the view log into the daily view-count table; return it once caught up."""
    work = new_work_dir(spark, "stream-daily-views")
    active = read_table(spark, tables_dir, "advertiser_ids")
    table = f"{work}/daily_views"
    run_until_caught_up(
        stream_counts.start_daily_views(
            spark, _view_stream(spark, tables_dir), active, table, f"{work}/checkpoint"
        )
    )
    return stream_counts.read_daily_views(spark, table)


def streaming_daily_ad_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ad log into the daily impression and click table; return it once caught up."""
    work = new_work_dir(spark, "stream-daily-ads")
    active = read_table(spark, tables_dir, "advertiser_ids")
    table = f"{work}/daily_ad_counts"
    run_until_caught_up(
        stream_counts.start_daily_ad_counts(
            spark, _ads_stream(spark, tables_dir), active, table, f"{work}/checkpoint"
        )
    )
    return stream_counts.read_daily_ad_counts(spark, table)


def streaming_top_products_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Keep the top products by views current from the view stream; return the final ranking."""
    work = new_work_dir(spark, "stream-top-products")
    active = read_table(spark, tables_dir, "advertiser_ids")
    run_until_caught_up(
        topk.start_streaming_top_products(
            spark, _view_stream(spark, tables_dir), active, work, as_of, lookback_days, k
        )
    )
    return spark.read.parquet(f"{work}/top_products")


def streaming_top_ctr_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS, k=TOP_K
) -> DataFrame:
    """Keep the top products by CTR current from the ad stream; return the final ranking."""
    work = new_work_dir(spark, "stream-top-ctr")
    active = read_table(spark, tables_dir, "advertiser_ids")
    run_until_caught_up(
        topk.start_streaming_top_ctr(
            spark, _ads_stream(spark, tables_dir), active, work, as_of, lookback_days, k
        )
    )
    return spark.read.parquet(f"{work}/top_ctr")


def streaming_event_quarantine_job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Validate the ad stream into quarantine and clean tables; return the quarantine."""
    work = new_work_dir(spark, "stream-quarantine")
    active = read_table(spark, tables_dir, "advertiser_ids")
    run_until_caught_up(
        validation.start_event_quarantine(spark, _ads_stream(spark, tables_dir), active, work, as_of)
    )
    quarantined = schemas.ADS_VIEWS.simpleString()[7:-1].replace(":", " ") + ", reason string"
    return spark.read.schema(quarantined).parquet(f"{work}/quarantine").select(
        "advertiser_id", "product_id", "type", "date", "reason"
    )


def streaming_active_events_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the active advertisers' views from the stream to a clean table; return it."""
    work = new_work_dir(spark, "stream-active-views")
    active = read_table(spark, tables_dir, "advertiser_ids")
    target = f"{work}/product_views"
    run_until_caught_up(
        validation.start_active_events_sink(
            spark, _view_stream(spark, tables_dir), active, target, f"{work}/checkpoint"
        )
    )
    return spark.read.schema(schemas.PRODUCT_VIEWS).parquet(target).select("advertiser_id", "product_id", "date")


def streaming_late_events_watermark_job(
    spark: SparkSession, tables_dir: str, allowed_lateness_days=3, as_of=AS_OF
) -> DataFrame:
    """Count daily views from the stream, closing days after a lateness allowance."""
    work = new_work_dir(spark, "stream-watermark")
    active = read_table(spark, tables_dir, "advertiser_ids")
    target = f"{work}/closed_daily_views"
    run_until_caught_up(
        watermark.start_closed_daily_views(
            _view_stream(spark, tables_dir), active, target, f"{work}/checkpoint",
            allowed_lateness_days, as_of=as_of,
        )
    )
    columns = "advertiser_id string, product_id string, date date, views long"
    return spark.read.schema(columns).parquet(target).select("advertiser_id", "product_id", "date", "views")


def snapshot_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per snapshot date, advertiser and model label."""
    return reports.snapshot_sizes(_recs(spark, tables_dir))


def model_followup_summary_job(spark: SparkSession, tables_dir: str, follow_days=7) -> DataFrame:
    """Follow-up traffic of the recommendations per model and ranking position."""
    views, ads, _ = _events(spark, tables_dir)
    return activity.model_followup_summary(_recs(spark, tables_dir), views, ads, follow_days)


def idle_listed_advertisers_job(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days=LOOKBACK_DAYS
) -> DataFrame:
    """Listed advertisers without a usable event in the window, with their newest event date."""
    views, ads, active = _events(spark, tables_dir)
    return quality.idle_listed_advertisers(views, ads, active, as_of, lookback_days)


def publish_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staged batch and, as a scheduler's retry, publish it again; return the audit table."""
    work = new_work_dir(spark, "publish-audit")
    target = _published_copy(spark, tables_dir, work)
    batch = read_table(spark, tables_dir, "staged_recommendations")
    publish.publish_with_audit(spark, batch, target, f"{work}/staging", f"{work}/audit")
    return publish.publish_with_audit(spark, batch, target, f"{work}/staging", f"{work}/audit")


def repair_recommendations_job(spark: SparkSession, tables_dir: str, k=TOP_K) -> DataFrame:
    """Write the published table without unusable rows, repeats and gaps; return it.

    The unusable rows are kept in a quarantine table beside it.
    """
    recs = _recs(spark, tables_dir)
    work = new_work_dir(spark, "repair")
    recs.where(~publish.servable()).write.parquet(f"{work}/quarantine")
    import_published(publish.repaired(recs, k), f"{work}/recommendations")
    return publish.read_published(spark, f"{work}/recommendations")


def lateness_allowance_job(spark: SparkSession, tables_dir: str, longest=14) -> DataFrame:
    """Views that a stream would keep and lose by the days it waits before closing a day."""
    arrivals = read_table(spark, tables_dir, "view_arrivals")
    return evaluation.lateness_allowance(arrivals, read_table(spark, tables_dir, "advertiser_ids"), longest)


def late_view_corrections_job(
    spark: SparkSession,
    tables_dir: str,
    start=BACKFILL_START,
    end=BACKFILL_END,
    lookback_days=LOOKBACK_DAYS,
    k=TOP_K,
) -> DataFrame:
    """Places in past view rankings that changed once late views had arrived."""
    arrivals = read_table(spark, tables_dir, "view_arrivals")
    active = read_table(spark, tables_dir, "advertiser_ids")
    return evaluation.late_view_corrections(arrivals, active, start, end, lookback_days, k)


def lookback_backtest_job(
    spark: SparkSession,
    tables_dir: str,
    start=BACKFILL_START,
    end=BACKTEST_END,
    follow_days=7,
    k=TOP_K,
) -> DataFrame:
    """Share of the next week's traffic that the models' picks catch, by lookback window."""
    views, ads, active = _events(spark, tables_dir)
    work = new_work_dir(spark, "backtest")
    stored = []
    for name, daily in (
        ("views", daily_view_counts(active_only(views, active))),
        ("ads", daily_ad_counts(active_only(ads, active), with_other=False)),
    ):
        daily.write.parquet(f"{work}/{name}")
        stored.append(spark.read.schema(daily.schema).parquet(f"{work}/{name}"))
    return evaluation.lookback_backtest(*stored, BACKTEST_LOOKBACKS, start, end, follow_days, k)


def stored_daily_sketches_job(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END, lookbacks=BACKTEST_LOOKBACKS
) -> DataFrame:
    """Store daily summaries of viewed products and estimate distinct products over windows from them."""
    views, _, active = _events(spark, tables_dir)
    stored = sketches.store_daily_sketches(spark, views, active, f"{new_work_dir(spark, 'sketches')}/daily_products")
    return sketches.distinct_products_by_window(stored, start, end, list(lookbacks))


def traffic_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each active advertiser's share of all page views shifted most."""
    views, _, active = _events(spark, tables_dir)
    return activity.traffic_change_points(views, active)


def recommendation_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken periods in which each product was recommended."""
    return reports.recommendation_periods(_recs(spark, tables_dir))


def streaming_silent_advertisers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log of arriving views and report advertisers whose views stop for a week."""
    table = f"{new_work_dir(spark, 'stream-silences')}/silent_advertisers"
    arrivals = table_stream(spark, table_path(tables_dir, "view_arrivals"), schemas.VIEW_ARRIVALS)
    active = read_table(spark, tables_dir, "advertiser_ids")
    run_until_caught_up(silence.start_silence_reports(spark, arrivals, active, table, f"{table}/checkpoint"))
    return silence.read_silences(spark, table)


def streaming_views_after_ads_job(spark: SparkSession, tables_dir: str, days=7) -> DataFrame:
    """Stream both logs into daily counts and compare the views before and after each day with an ad.

    The streams are independent: each keeps its own progress, and either may be ahead.
    """
    daily_ads = streaming_daily_ad_counts_job(spark, tables_dir)
    return activity.views_around_ads(daily_ads, streaming_daily_view_counts_job(spark, tables_dir), days)


def serving_recommendations_job(spark: SparkSession, tables_dir: str, k=TOP_K) -> DataFrame:
    """Build the table a serving layer looks up: one merged list per listed advertiser."""
    table = f"{new_work_dir(spark, 'serving')}/recommendations"
    lists = reports.serving_lists(_recs(spark, tables_dir), read_table(spark, tables_dir, "advertiser_ids"), k)
    reports.write_serving_table(lists, table)
    return spark.read.schema(lists.schema).parquet(table)


def customer_part_recommendations_job(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """Parts that each customer is likely to buy next, learnt from all past orders."""
    orders, lineitem = (spark.read.parquet(table_path(tables_dir, name)) for name in ("orders", "lineitem"))
    path = f"{new_work_dir(spark, 'purchases')}/part_purchases"
    purchases.part_purchases(orders, lineitem).write.parquet(path)
    bought = spark.read.parquet(path)
    return purchases.part_recommendations(bought, purchases.train_part_model(bought), k)
