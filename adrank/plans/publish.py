"""Publishing to file tables: replace whole dates, append new keys, upsert by key.

The published recommendations table is Parquet partitioned by ``date``.
Writes go through Spark's commit protocol, so a lost executor only reruns
its tasks, and a rerun of a whole job rewrites the same partitions with the
same rows. Plain files give no isolation from concurrent readers and no
protection against two writers; run one writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from adrank import schemas
from adrank.functions.columns import date_value
from adrank.operators.ranking import top_k_within


# Rows of a stored table that one task sorts and writes.
ROWS_PER_WRITER = 500_000


def read_published(spark: SparkSession, path: str, schema=schemas.RECOMMENDATIONS) -> DataFrame:
    """Read a date-partitioned table; a null date comes back from its default partition."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_partitioned(
    df: DataFrame, path: str, partition: str = "date", mode: str = "overwrite", rows: int | None = None
):
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it holds.

    Every task sorts its rows to write them. With ``rows``, the row count of a stored
    ``df``, each gets a range of a bounded length. Otherwise the rebalance hint lets
    adaptive execution split a heavy date over several tasks and merge light ones,
    so file sizes stay even.
    """
    if rows is None:
        spread = df.hint("rebalance", partition)
    else:
        busy = min(df.sparkSession.sparkContext.defaultParallelism, rows // 50_000)
        others = [c for c in df.columns if c != partition]
        spread = df.repartitionByRange(max(1, busy, -(-rows // ROWS_PER_WRITER)), partition, *others)
    spread.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def import_published(df: DataFrame, path: str) -> None:
    """Lay an existing recommendations table out as the date-partitioned published table."""
    write_partitioned(df.select(*schemas.RECOMMENDATIONS.fieldNames()), path, rows=df.count())


def replace_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after replacing every non-null date of ``batch``, as one DataFrame.

    Stored rows of other dates (null dates included) stay, batch rows with a
    date are added, nothing is de-duplicated. The dates to drop are one row
    per batch date, so the anti join broadcasts them.
    """
    columns = stored.columns
    dated = batch.where(F.col("date").isNotNull()).select(*columns)
    dates = dated.select("date").distinct()
    kept = stored.join(dates, "date", "left_anti").select(*columns)
    return kept.unionByName(dated)


@dataclass
class PublishReport:
    """What a publish did: the dates it replaced and the rows it refused."""

    dates: list[dt.date] = field(default_factory=list)
    refused_rows: int = 0
    added_rows: int = 0


def stage(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` once to a new staging folder of this run and read it back.

    Later steps read the staged rows instead of recomputing the plan, and a
    failed step can be retried from them. Each attempt gets a folder of its own
    under ``path``, so a retry meets nothing of an earlier one.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def publish_by_date(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    staging: str,
    replace_dates=(),
    quarantine: str | None = None,
) -> PublishReport:
    """Replace every date the batch holds and keep all other dates.

    The batch is staged first, so the plan that computed it runs once. Rows
    with a null date are never published: they are written to
    ``quarantine`` when given and counted in the report. Dates in
    ``replace_dates`` are emptied even when the batch has no row for them.
    Replacement is by date alone, across advertisers and models, and
    repeated rows are kept as they are. Publishing the same batch again
    leaves the table unchanged.
    """
    staged = stage(spark, batch, staging, schemas.RECOMMENDATIONS)
    # One row per distinct date of the batch: bounded by the number of dates.
    summary = staged.groupBy("date").count().collect()
    present = sorted(r["date"] for r in summary if r["date"] is not None)
    refused_rows = sum(r["count"] for r in summary if r["date"] is None)
    if quarantine is not None:
        staged.where(F.col("date").isNull()).write.mode("overwrite").parquet(quarantine)

    dated_rows = sum(r["count"] for r in summary) - refused_rows
    write_partitioned(staged.where(F.col("date").isNotNull()), target, rows=dated_rows)
    missing = sorted({date_value(d) for d in replace_dates} - set(present))
    empty = staged.limit(0).drop("date")
    for day in missing:
        empty.write.mode("overwrite").parquet(f"{target}/date={day.isoformat()}")
    return PublishReport(
        dates=sorted(set(present) | set(missing)),
        refused_rows=refused_rows,
        added_rows=dated_rows,
    )


def publish_with_audit(spark: SparkSession, batch: DataFrame, target: str, staging: str, audit: str) -> DataFrame:
    """Publish ``batch`` by date and append what the run did to the table ``audit``; return that table.

    Runs are numbered from 1. The entry is written after the publish, so a run
    stopped in between leaves none and its retry is counted as the run.
    """
    dates = batch.where(F.col("date").isNotNull()).select("date").distinct()
    removed = read_published(spark, target).join(dates, "date", "left_semi").count()
    report = publish_by_date(spark, batch, target, staging)
    earlier = _read_or_create(spark, audit, schemas.PUBLISH_AUDIT).agg(F.max("run")).first()[0] or 0
    entry = (earlier + 1, report.dates, removed, report.added_rows, report.refused_rows)
    spark.createDataFrame([entry], schemas.PUBLISH_AUDIT).coalesce(1).write.mode("append").parquet(audit)
    return spark.read.schema(schemas.PUBLISH_AUDIT).parquet(audit)


def servable() -> Column:
    """Whether a published row has all its values and a known model label; never null."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.RECOMMENDATIONS.fieldNames()])
    return complete & F.col("model").isin(schemas.MODEL_VIEWS, schemas.MODEL_CTR)


def repaired(recs: DataFrame, k: int = 20) -> DataFrame:
    """The servable rows of a published table, each product once and rankings without gaps.

    A product keeps its smallest ranking per date, advertiser and model; the
    rankings are then numbered anew from 1 in their old order, ties to the
    smaller product id, and the first ``k`` stay. Repairing twice changes nothing.
    """
    group = ["date", "advertiser_id", "model"]
    once = recs.where(servable()).groupBy(*group, "product_id").agg((-F.min("ranking").cast("bigint")).alias("_score"))
    ranked = top_k_within(once, group, "_score", "product_id", k)
    return ranked.withColumn("ranking", F.col("ranking").cast("int")).select(*schemas.RECOMMENDATIONS.fieldNames())


def _read_or_create(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        stored = spark.read.schema(schema).parquet(path)
        stored.limit(0).collect()
        return stored
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        return spark.read.schema(schema).parquet(path)


def append_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    staging: str,
    keys: list[str],
    schema=schemas.BEST_PRODUCTS,
) -> DataFrame:
    """Append the batch rows whose key is not stored yet; return the refused rows.

    Stored rows always win, even when their values differ. The target is
    created when absent. A batch with a null or repeated key is refused
    whole, because appending it would break the key. Refused rows are
    written under ``staging`` before the append, so the report does not
    change once the new rows land. A stopped run can be repeated with the same
    ``staging``: the table ends up the same, and rows that the stopped run had
    already appended count as refused. The check and the append are two steps;
    run one writer per table.
    """
    columns = schema.fieldNames()
    staged = stage(spark, batch, f"{staging}/batch", schema)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = staged.groupBy(*keys).count().where((F.col("count") > 1) | null_key)
    if bad.limit(1).count():
        raise ValueError(f"batch has null or repeated keys {keys}")
    stored = _read_or_create(spark, target, schema)
    refused = stage(spark, staged.join(stored.select(*keys), keys, "left_semi"), f"{staging}/refused", schema)
    new_rows = staged.join(refused.select(*keys), keys, "left_anti").select(*columns)
    new_rows.write.mode("append").parquet(target)
    return refused


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    staging: str,
    keys: list[str],
    partition: str = "date",
) -> None:
    """Merge ``updates`` into a table partitioned by ``partition``, keyed by ``keys``.

    A key present in both takes the updated row, a new key is inserted and
    every other stored row stays. Only the partitions the updates touch are
    read and rewritten; the merged partitions are staged first because Spark
    cannot overwrite a path it is reading. Merging the same updates twice
    changes nothing.
    """
    if partition not in keys:
        raise ValueError("the partition column must be part of the key")
    columns = updates.columns
    fresh = stage(spark, updates, f"{staging}/updates", updates.schema)
    touched = fresh.select(partition).distinct()
    stored = spark.read.schema(fresh.schema).parquet(target).select(*columns)
    kept = stored.join(touched, partition, "left_semi").join(
        fresh.select(*keys), keys, "left_anti"
    )
    merged = stage(spark, kept.unionByName(fresh), f"{staging}/merged", fresh.schema)
    write_partitioned(merged, target, partition)
