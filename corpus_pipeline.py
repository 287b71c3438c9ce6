"""Turn raw documents into a training corpus in five stages.

Each stage takes the rows that the one before it kept and returns rows with the
same columns; the last adds the epoch that a row belongs to. Every stage's result
is written as Parquet and read again, so a stage can be rerun on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adrank.llm import contamination, jobs, mixing, near_duplicates, quality, secrets
from adrank.llm.blocks import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.accepted(docs, model, jobs.MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return _without(docs, classes.where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return _without(docs, contamination.contained_items(docs, jobs.read(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts, and correct the length column where there is one."""
    clean = secrets.redacted(docs, jobs.secret_model(docs))
    if "n_chars" not in docs.columns:
        return clean
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by the target weights of domains, languages and sources."""
    return mixing.mixed(docs, jobs.mixing_levels())


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't among the found ones; null ids stay."""
    ids = written(found.select(F.col("doc_id").alias("found_id")).distinct(), "found")
    return docs.join(ids, docs["doc_id"] == ids["found_id"], "left_anti")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
