"""Benchmark items found inside documents, by containment search on MinHash sketches.

An item is the set of its runs of five words. Its sketch is the smallest of the
runs' hashes; items are partitioned by size, and each partition's sketches are
just long enough that a document holding the wanted share of an item's runs must
hold one of its sketch. Matching sketches against the runs of all documents
therefore finds every true match, however long the document is, and only the
found documents are compared with the items' whole run sets.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adrank.llm.blocks import written

RUN_WORDS = 5
CONTAINMENT = 0.8


def word_runs(text: Column, run_words: int = RUN_WORDS) -> Column:
    """Hashes of all runs of ``run_words`` words, in lower case and without punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    # The one-element array binds the word list, which would otherwise be split anew for each run.
    runs = F.transform(
        F.array(F.split(plain, " ")),
        lambda words: F.when(
            F.size(words) >= run_words,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - run_words),
                lambda at: F.xxhash64(*[words[at + F.lit(k)] for k in range(run_words)]),
            ),
        ),
    )
    return F.coalesce(runs[0], F.array().cast("array<bigint>"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``item_id``, ``containment``.

    ``containment`` is the share of the item's distinct five-word runs that occur
    anywhere in the document, ``containment`` (0.8) or more. Items under five
    words can't be told from ordinary prose and match nothing; nor do null or
    empty texts. Rows with a null id are left out, and rows that repeat an id
    count as one document or item. Other columns are ignored.
    """
    runs = (
        items.select(F.col(item_id).alias("item_id"), F.explode(word_runs(F.col(item_text))).alias("run"))
        .where("item_id is not null")
        .groupBy("item_id")
        .agg(F.array_sort(F.collect_set("run")).alias("runs"))
        .withColumn("size", F.size("runs"))
    )
    largest_of_partition = F.pow(F.lit(2.0), F.floor(F.log2("size")) + 1) - 1
    sketch_size = F.floor(largest_of_partition * F.lit(1 - containment) + F.lit(1e-9)).cast("int") + 1
    runs = written(runs.withColumn("sketch_size", F.least("size", sketch_size)), "item-runs")
    sketches = written(
        runs.select("item_id", F.explode(F.slice("runs", F.lit(1), F.col("sketch_size"))).alias("run"))
        .groupBy("run")
        .agg(F.collect_set("item_id").alias("item_ids")),
        "item-sketches",
    )
    texts = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    # The sketches are the smaller side: Spark sends them to every task while they are small, else it shuffles.
    found = written(
        texts.select("doc_id", F.explode(word_runs(F.col("text"))).alias("run"))
        .join(sketches, "run")
        .select("doc_id", F.explode("item_ids").alias("item_id"))
        .distinct(),
        "candidates",
    )
    held = (
        texts.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode(word_runs(F.col("text"))).alias("run"))
        .join(runs.select("item_id", F.explode("runs").alias("run")), "run")
        .distinct()
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("shared"))
    )
    return (
        held.join(found, ["doc_id", "item_id"], "left_semi")
        .join(runs.select("item_id", "size"), "item_id")
        .select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))
        .where(F.col("containment") >= containment)
    )
