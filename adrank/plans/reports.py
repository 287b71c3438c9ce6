"""Reports over the published recommendations table.

The table holds one snapshot per date, advertiser and model. "Latest" and
"recent" always hang on the newest non-null date of the whole table, taken
before any other filter, so an advertiser missing from the newest snapshot
gets nothing rather than older rows. Arguments are compared as literals,
exactly: case and blanks count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import format_day
from adrank.operators.filters import active_only, latest_snapshot, newest_date, recent_snapshots
from adrank.schemas import MODEL_CTR, MODEL_VIEWS
from adrank.sources.json import json_record

PUBLISHED_MODELS = [MODEL_VIEWS, MODEL_CTR]


def latest_recommendations(recs: DataFrame, advertiser_id, model) -> DataFrame:
    """``(product_id, ranking)`` of one advertiser and model on the newest date.

    An unknown or null advertiser or model gives an empty result.
    """
    rows = latest_snapshot(recs).where(
        (F.col("advertiser_id") == F.lit(advertiser_id)) & (F.col("model") == F.lit(model))
    )
    return rows.select("product_id", "ranking")


def recommendation_history(recs: DataFrame, advertiser_id, lookback_days: int = 7) -> DataFrame:
    """``(date, product_id, ranking)`` of one advertiser over the recent dates, all models.

    The model is omitted, so rows may repeat; every one is kept.
    """
    rows = recent_snapshots(recs, lookback_days).where(F.col("advertiser_id") == F.lit(advertiser_id))
    return rows.select("date", "product_id", "ranking")


def model_overlap(recs: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Products both models recommend, per recent date and advertiser.

    Pairs ``top_products`` rows with ``top_ctr`` rows of the same date,
    advertiser and product. Each side is first counted per key, so repeated
    rows multiply without materialising the pairs, and a date and advertiser
    with nothing shared has no row.
    """
    recent = recent_snapshots(recs, lookback_days)
    key = ["date", "advertiser_id", "product_id"]

    def side(label: str, name: str) -> DataFrame:
        return (
            recent.where(F.col("model") == F.lit(label))
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias(name))
        )

    pairs = side(MODEL_VIEWS, "_v").join(side(MODEL_CTR, "_c"), key, "inner")
    return pairs.groupBy("date", "advertiser_id").agg(
        F.sum(F.col("_v") * F.col("_c")).cast("bigint").alias("qty_product_overlapping")
    )


def total_advertisers(recs: DataFrame) -> DataFrame:
    """One row: the exact number of distinct non-null advertiser ids ever published."""
    return recs.agg(F.count_distinct("advertiser_id").alias("total_advertisers"))


def available_dates(recs: DataFrame) -> DataFrame:
    """One row per non-null snapshot date with the number of rows stored for it."""
    return (
        recs.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def recommendation_stats(recs: DataFrame, lookback_days: int = 7) -> DataFrame:
    """One summary row: advertiser count, available dates and recent model overlap.

    The row's arrays hold one entry per date and per recent date and
    advertiser; ``available_dates`` and ``model_overlap`` return the same
    data as ordinary tables when that is too much for one row.
    """
    dates = (
        recs.where(F.col("date").isNotNull())
        .select(format_day("date").alias("d"))
        .distinct()
        .agg(F.sort_array(F.collect_list("d")).alias("available_dates"))
    )
    overlap = model_overlap(recs, lookback_days).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    format_day("date").alias("date"),
                    F.col("advertiser_id"),
                    F.col("qty_product_overlapping"),
                )
            )
        ).alias("product_overlapping")
    )
    # The overlap is one row already; the two small values join it as scalar subqueries.
    return overlap.select(
        total_advertisers(recs).scalar().alias("total_advertisers"),
        dates.scalar().alias("available_dates"),
        "product_overlapping",
    )


def model_overlap_share(recs: DataFrame) -> DataFrame:
    """Similarity of the two models' product sets per date and advertiser.

    Repeated rows count once; other labels are ignored, and a null product
    id is not a product. ``jaccard`` is the shared count over the union's size.
    """
    flags = (
        recs.where(
            F.col("date").isNotNull()
            & F.col("model").isin(PUBLISHED_MODELS)
            & F.col("product_id").isNotNull()
        )
        .groupBy("date", "advertiser_id", "product_id")
        .agg(
            F.max(F.col("model") == F.lit(MODEL_VIEWS)).alias("_v"),
            F.max(F.col("model") == F.lit(MODEL_CTR)).alias("_c"),
        )
    )
    counts = flags.groupBy("date", "advertiser_id").agg(
        F.count_if("_v").alias("views_products"),
        F.count_if("_c").alias("ctr_products"),
        F.count_if(F.col("_v") & F.col("_c")).alias("shared"),
        F.count(F.lit(1)).alias("_union"),
    )
    return counts.select(
        "date",
        "advertiser_id",
        "views_products",
        "ctr_products",
        "shared",
        (F.col("shared") / F.col("_union")).alias("jaccard"),
    )


def recommendation_churn(recs: DataFrame) -> DataFrame:
    """Products entering and leaving each advertiser's list between consecutive snapshots.

    Snapshots of each advertiser and model are numbered by date; a product
    is kept at snapshot ``i`` when it also appears at ``i - 1``. Counting
    products and kept products per snapshot then gives ``entered = n(i) -
    kept(i)`` and ``exited = n(i - 1) - kept(i)``, with no join of product
    sets. Everything after the first shuffle stays partitioned by
    advertiser and model: one task holds an advertiser's published lists,
    at most the ranking cut per date, never its events. A null advertiser
    id forms its own group; a null product id is not a product, but its
    rows still make a snapshot date.
    """
    group = ["advertiser_id", "model"]
    rows = (
        recs.where(F.col("date").isNotNull() & F.col("model").isin(PUBLISHED_MODELS))
        .select(*group, "date", "product_id")
        .distinct()
    )
    numbered = rows.withColumn(
        "_i", F.dense_rank().over(Window.partitionBy(*group).orderBy("date"))
    )
    by_product = Window.partitionBy(*group, "product_id").orderBy("_i")
    flagged = numbered.withColumn(
        "_kept",
        F.col("product_id").isNotNull() & (F.lag("_i").over(by_product) == F.col("_i") - 1),
    )
    per_snapshot = flagged.groupBy(*group, "_i").agg(
        F.max("date").alias("date"),
        F.count("product_id").alias("_n"),
        F.count_if("_kept").alias("kept"),
    )
    order = Window.partitionBy(*group).orderBy("_i")
    return (
        per_snapshot.select(
            *group,
            "date",
            F.lag("date").over(order).alias("previous_date"),
            (F.col("_n") - F.col("kept")).alias("entered"),
            (F.lag("_n").over(order) - F.col("kept")).alias("exited"),
            "kept",
        )
        .where(F.col("previous_date").isNotNull())
    )


def recommendation_integrity(recs: DataFrame, k: int = 20) -> DataFrame:
    """Snapshot groups ``(date, advertiser_id, model)`` that break a rule, with the first one.

    Rules in order: a null date, an unknown model label, a repeated row,
    rankings that are not exactly 1..m, more than ``k`` rows.
    """
    group = ["date", "advertiser_id", "model"]
    # Three aggregates, each combined partially before its shuffle, so one
    # oversized group is counted down inside every task before it moves.
    copies = recs.groupBy(*group, "product_id", "ranking").agg(F.count(F.lit(1)).alias("_n"))
    per_rank = copies.groupBy(*group, "ranking").agg(
        F.sum("_n").alias("_n"), F.max("_n").alias("_max_copies")
    )
    stats = per_rank.groupBy(*group).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.max("_max_copies").alias("_max_copies"),
        F.min("ranking").alias("_min_rank"),
        F.max("ranking").alias("_max_rank"),
        F.count("ranking").alias("_ranks"),
        F.sum(F.when(F.col("ranking").isNull(), F.col("_n")).otherwise(0)).alias("_null_ranks"),
    )
    m = F.col("row_count")
    ranks_ok = (
        (F.col("_null_ranks") == 0)
        & (F.col("_min_rank") == 1)
        & (F.col("_max_rank") == m)
        & (F.col("_ranks") == m)
    )
    problem = (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(~F.coalesce(F.col("model").isin(PUBLISHED_MODELS), F.lit(False)), F.lit("unknown_model"))
        .when(F.col("_max_copies") > 1, F.lit("repeated_row"))
        .when(~F.coalesce(ranks_ok, F.lit(False)), F.lit("rank_gap"))
        .when(m > k, F.lit("too_many"))
    )
    return (
        stats.select(*group, "row_count", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def snapshot_coverage(recs: DataFrame, active: DataFrame) -> DataFrame:
    """Per published date: listed advertisers, those served by each model, and those missing."""
    listed = active.select("advertiser_id").distinct()
    served = (
        active_only(
            recs.where(F.col("date").isNotNull() & F.col("model").isin(PUBLISHED_MODELS)), listed
        )
        .groupBy("date", "advertiser_id")
        .agg(
            F.max(F.col("model") == F.lit(MODEL_VIEWS)).alias("_v"),
            F.max(F.col("model") == F.lit(MODEL_CTR)).alias("_c"),
        )
        .groupBy("date")
        .agg(
            F.count_if("_v").alias("with_top_products"),
            F.count_if("_c").alias("with_top_ctr"),
            F.count(F.lit(1)).alias("_served"),
        )
    )
    dates = recs.where(F.col("date").isNotNull()).select("date").distinct()
    n_listed = listed.select(F.count(F.lit(1))).scalar()
    return dates.join(served, "date", "left").select(
        "date",
        n_listed.alias("listed"),
        F.coalesce("with_top_products", F.lit(0)).cast("bigint").alias("with_top_products"),
        F.coalesce("with_top_ctr", F.lit(0)).cast("bigint").alias("with_top_ctr"),
        (n_listed - F.coalesce("_served", F.lit(0))).cast("bigint").alias("missing"),
    )


def product_recommendation_frequency(recs: DataFrame) -> DataFrame:
    """How often, how highly and over which dates each product was recommended."""
    return (
        recs.where(F.col("date").isNotNull() & F.col("model").isin(PUBLISHED_MODELS))
        .groupBy("advertiser_id", "model", "product_id")
        .agg(
            F.count_distinct("date").alias("days"),
            F.min("ranking").alias("best_ranking"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def advertisers_missing_latest(recs: DataFrame, active: DataFrame) -> DataFrame:
    """Listed advertisers absent from the newest snapshot, with their last published date."""
    on_newest = recs.where(F.col("date") == newest_date(recs)).select("advertiser_id")
    last = (
        recs.where(F.col("date").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.max("date").alias("last_date"))
    )
    return (
        active.select("advertiser_id")
        .distinct()
        .join(on_newest, "advertiser_id", "left_anti")
        .join(last, "advertiser_id", "left")
        .select("advertiser_id", "last_date")
    )


def publish_preview(batch: DataFrame, recs: DataFrame) -> DataFrame:
    """Per date of a staged batch: stored rows it would remove, rows it would add, rows refused.

    Publishing replaces stored rows by date alone; a null date replaces
    nothing and its batch rows are refused.
    """
    staged = batch.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    stored = (
        recs.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    null_date = F.col("date").isNull()
    return staged.join(stored, "date", "left").select(
        "date",
        F.when(null_date, F.lit(0)).otherwise(F.coalesce("removed", F.lit(0))).cast("bigint").alias("removed"),
        F.when(null_date, F.lit(0)).otherwise(F.col("_n")).cast("bigint").alias("added"),
        F.when(null_date, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("refused"),
    )


def recommendations_json_feed(recs: DataFrame) -> DataFrame:
    """The newest snapshot as one JSON record per advertiser and model.

    Each record holds the advertiser, the model, the snapshot date and its
    ``{product_id, ranking}`` entries sorted by ranking then product id;
    repeated rows are kept and nulls are written as JSON null. The list of
    one advertiser and model is one snapshot's rows, bounded by the ranking
    cut of the job that published it.
    """
    newest = latest_snapshot(recs)
    grouped = newest.groupBy("advertiser_id", "model").agg(
        F.first("date").alias("date"),
        F.sort_array(F.collect_list(F.struct("ranking", "product_id"))).alias("_entries"),
    )
    entries = F.transform(
        "_entries", lambda e: F.struct(e["product_id"].alias("product_id"), e["ranking"].alias("ranking"))
    )
    record = json_record(
        F.col("advertiser_id"),
        F.col("model"),
        format_day("date").alias("date"),
        entries.alias("recommendations"),
    )
    return grouped.select("advertiser_id", "model", record.alias("record"))


def snapshot_sizes(recs: DataFrame) -> DataFrame:
    """Rows stored per snapshot date, advertiser and model label, repeats counted.

    The sizes a serving layer returns for each lookup; a healthy snapshot
    holds at most the ranking cut per advertiser and model.
    """
    return (
        recs.where(F.col("date").isNotNull())
        .groupBy("date", "advertiser_id", "model")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def recommendation_periods(recs: DataFrame) -> DataFrame:
    """Unbroken periods of calendar days on which each product was recommended.

    ``days`` counts them and ``best_ranking`` is the smallest ranking among them. A day
    without a snapshot ends a period. Null ids and labels are values like any other;
    rows without a date are left out, and repeated rows change nothing.
    """
    product = ["advertiser_id", "model", "product_id"]
    daily = recs.where(F.col("date").isNotNull()).groupBy(*product, "date").agg(F.min("ranking").alias("ranking"))
    # Within a period the date and the row number grow together.
    start = F.expr(f"date_sub(date, row_number() over (partition by {', '.join(product)} order by date))")
    return (
        daily.withColumn("period", start)
        .groupBy(*product, "period")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            F.min("ranking").alias("best_ranking"),
        )
        .drop("period")
    )


def serving_lists(recs: DataFrame, active: DataFrame, k: int = 20) -> DataFrame:
    """One list of up to ``k`` products per listed advertiser, merged from both models.

    Each advertiser is served from its own newest snapshot. Products are ordered by the
    better of their two places, then by the other one, then by id.
    """
    complete = F.col("date").isNotNull() & F.col("product_id").isNotNull() & F.col("ranking").isNotNull()
    usable = active_only(recs.where(complete & F.col("model").isin(PUBLISHED_MODELS)), active)
    newest = usable.groupBy("advertiser_id").agg(F.max("date").alias("date"))
    places = (
        usable.join(newest, ["advertiser_id", "date"])
        .groupBy("advertiser_id", "date", "product_id")
        .agg(*[F.min(F.when(F.col("model") == model, F.col("ranking"))).alias(model) for model in PUBLISHED_MODELS])
    )
    better = F.least(*PUBLISHED_MODELS)
    other = F.when(F.col(MODEL_VIEWS).isNotNull() & F.col(MODEL_CTR).isNotNull(), F.greatest(*PUBLISHED_MODELS))
    order = Window.partitionBy("advertiser_id").orderBy(better, other.asc_nulls_last(), "product_id")
    return places.withColumn("ranking", F.row_number().over(order)).where(F.col("ranking") <= k).select(
        "advertiser_id", "product_id", "ranking", "date"
    )


def write_serving_table(lists: DataFrame, path: str) -> None:
    """Write the lists sorted by advertiser, so a lookup reads only the part of a file that holds it."""
    lists.repartitionByRange("advertiser_id").sortWithinPartitions("advertiser_id", "ranking").write.mode(
        "overwrite"
    ).parquet(path)
