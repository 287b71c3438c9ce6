"""Compare the members of groups of any size in blocks of bounded size.

A group is cut into chunks, and every pair of chunks becomes a block of its own,
so a group holding a large share of all rows is spread over many tasks, and no
task holds more than two chunks at a time. Pairs are compared inside the tasks;
what leaves them is up to the caller's function, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.session import new_work_dir

BLOCK = ["group", "left", "right"]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks it had.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, by: list[str], count: int) -> DataFrame:
    """About ``count`` rows that differ in ``by``, the same ones on every run.

    Only hashes are ranked to find the sample, so no task gathers whole texts from
    all others; rows equal in ``by`` count once.
    """
    rows = rows.withColumn("sample_order", F.xxhash64(*by))
    lowest = rows.select("sample_order").distinct().orderBy("sample_order").limit(count)
    last = lowest.agg(F.max("sample_order")).first()[0]
    return rows.where(F.col("sample_order") <= F.lit(last).cast("long")).dropDuplicates(["sample_order"])


def dealt(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Add the columns of ``BLOCK`` and ``chunk`` to the rows of a group.

    ``members`` has ``group``, ``id`` and the group's row count ``size``. Chunks hold
    about ``chunk_rows`` rows; a row goes to one block per chunk of its group.
    """
    chunks = F.ceil(F.col("size") / F.lit(chunk_rows)).cast("int")
    return (
        members.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("left", F.least("chunk", "other"))
        .withColumn("right", F.greatest("chunk", "other"))
        .drop("other", "size")
    )


def map_blocks(
    rows: DataFrame, work: Callable[[pa.Table], list[dict[str, np.ndarray]]], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each block, brought together by one shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in BLOCK])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            done = []
            for start, stop in zip(cuts, cuts[1:]):
                key = tuple(keys[:, start])
                if held and key != last:
                    done += work(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, stop - start))
                last = key
            yield from _batches(done)
        if held:
            yield from _batches(work(pa.Table.from_batches(held)))

    return rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(run, schema)


def _batches(parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.RecordBatch.from_pydict({k: np.concatenate([p[k] for p in parts]) for k in parts[0]})


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row number it can reach."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        best = best[best]
        if (best == label).all():
            return label
        label = best


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has two columns of longs. Each pass links every node's larger
    neighbours to its smallest one, then its smaller neighbours to the smallest
    of them; a few passes leave one star around each smallest node. Only edges
    are shuffled, and each pass is written out. Nodes without an edge are absent.
    """
    a, b = edges.columns
    edges = written(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges"
    )
    while True:
        # In a star every larger node has one edge, and its smaller end has none above.
        several = edges.groupBy("u").count().where("count > 1").select("u")
        chained = edges.select(F.col("v").alias("u")).join(edges.select("u"), "u", "left_semi")
        if several.union(chained).isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Minima are stored before they are joined, so that these joins can split a node with very many edges.
        nearest = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "nearest")
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large, "larger")
        lowest = written(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = written(small.where("u != v").distinct(), "edges")
