"""One job per operator: ``job(spark, tables_dir)`` applies it to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from adrank.llm import (
    contamination,
    licences,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    vectors,
    warc,
)
from adrank.sources.tables import table_path

MIN_QUALITY = 0.3
QUALITY_FOLDS = 5

# The large crawl is one domain and the other sources are curated; languages and
# sources are weighted within them.
DOMAIN_WEIGHTS = {"crawl": 0.35, "curated": 0.65}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, mixing.REST: 0.15}
SOURCE_WEIGHTS = {**{f"src{i}": 1.0 for i in range(20)}, mixing.REST: 1.0}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fold that no quality label is learnt from."""
    return F.crc32(F.col(id).cast("string")) % QUALITY_FOLDS == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Fit the quality model on labelled documents outside the held-out fold.

    The labels are sampled first, so only the texts of the sample are moved.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out())
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
        .orderBy(F.xxhash64("labelled_id"))
        .limit(quality.MAX_TRAINING_ROWS)
    )
    texts = docs.select("doc_id", "text")
    labelled = texts.join(F.broadcast(known), texts["doc_id"] == known["labelled_id"])
    return quality.train(labelled.select("text", "label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and verdict, and whether its label was held out."""
    docs = read(spark, tables_dir, "documents")
    scored = quality.score(docs, quality_model(docs, read(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return contamination.contained_items(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    )


def secret_model(docs: DataFrame):
    """Character-pair ratios of random strings over the corpus's own tokens and identifiers made of its words."""
    return secrets.train(
        secrets.random_samples(docs.sparkSession), secrets.identifier_samples(docs), secrets.token_pairs(docs)
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts of the known kinds, a digest of these, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = secrets.secret_spans(docs, secret_model(docs))
    counts = [secrets.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.spans_text(secrets.base_spans(F.col("spans"))), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def mixing_levels() -> list[mixing.Level]:
    """Domain, language and source of a document, with the weights of their names."""
    return [
        (F.when(F.col("source") == "src0", "crawl").otherwise("curated"), DOMAIN_WEIGHTS),
        (F.col("lang"), LANGUAGE_WEIGHTS),
        (F.col("source"), SOURCE_WEIGHTS),
    ]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a training run reads, once per epoch, at the target weights."""
    return mixing.mixed(read(spark, tables_dir, "documents"), mixing_levels()).select(
        "doc_id", "lang", "source", "mix_epoch"
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to near-duplicates of its label, and its component."""
    return vectors.linked_vectors(read(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and what was removed."""
    return repeats.without_repeats(read(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices inside documents, by family."""
    docs = read(spark, tables_dir, "documents")
    return licences.licence_notices(docs, licences.train(docs))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index them, and look every page up again."""
    pages = read(spark, tables_dir, "pages")
    index = warc.build_index(warc.write_archives(pages))
    return warc.read_captures(pages, index).drop("payload", "url")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids.

    The tokenizer is ``word_bpe_49k.json`` of the folder in ``TOKENIZER_DIR`` unless another file is given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), file)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
