"""Near-duplicate vectors by lattice hashing, verified by cosine.

Unit vectors are projected at random to eight dimensions and decoded to the
nearest point of the E8 lattice; close vectors tend to share a point. Several
tables with projections of their own, and the best neighbouring cell of each
vector beside its own, keep the chance of missing a close pair small. Vectors
that share a cell are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.blocks import components, dealt, map_blocks, smallest_linked, written
from adrank.llm.words import mix

COSINE = 0.93
TABLES = 12
SCALE = 2.0
CHUNK_ROWS = 1024


def _nearest_in_d8(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, then fix an odd sum where it costs least."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.arange(len(x))
    step = np.where(off[rows, worst] >= 0, 1.0, -1.0)
    near[rows, worst] += np.where(near.sum(axis=1) % 2 != 0, step, 0.0)
    return near


def e8_cells(x: np.ndarray) -> np.ndarray:
    """The two nearest candidates of the lattice for each row, nearest first, doubled to integers.

    E8 is the even integer points together with the same points moved by one half
    in every coordinate; the nearest point of each part is a candidate.
    """
    parts = np.stack([_nearest_in_d8(x), _nearest_in_d8(x - 0.5) + 0.5])
    first = ((parts - x) ** 2).sum(axis=2).argmin(axis=0)
    rows = np.arange(len(x))
    return np.rint(2 * np.stack([parts[first, rows], parts[1 - first, rows]], axis=1)).astype(np.int64)


def cell_keys(unit: np.ndarray, tables: int = TABLES, scale: float = SCALE, seed: int = 5) -> np.ndarray:
    """Hashes of two cells per table for each unit vector."""
    pick = np.random.default_rng([seed, unit.shape[1]])
    keys = np.empty((len(unit), tables, 2), np.uint64)
    for t in range(tables):
        projection = pick.standard_normal((unit.shape[1], 8)) * (scale / np.sqrt(8))
        cells = e8_cells(unit @ projection).astype(np.uint64)
        key = np.full(cells.shape[:2], np.uint64(t + 1))
        for k in range(8):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
        keys[:, t] = key
    return keys.reshape(len(unit), 2 * tables)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = COSINE,
    tables: int = TABLES,
    scale: float = SCALE,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors of equal label are linked when their cosine is ``cosine`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the row of that id. Rows with a
    null label, and vectors that are null, empty, zero or hold a null or non-finite
    part, link with nothing; so do vectors of different lengths. Other columns are
    ignored. Ids are distinct integers.

    Equal vectors are compared once. Cells only decide which vectors are connected;
    the links are then counted between all vectors of a component, so a pair that no
    cell brought together still counts when other links connect it.
    """
    rows = vectors.select(
        F.col(id).cast("long").alias("id"), F.col(embedding).alias("embedding"), F.col(label).alias("label")
    )
    usable = F.expr(
        "label is not null and id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    copies = written(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("kind", F.xxhash64(F.col("label"), F.size("embedding"))),
        "distinct-vectors",
    )

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = cell_keys(_matrix(part.column("embedding")), tables, scale)
                kind = part.column("kind").to_numpy().view(np.uint64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "group": mix(keys ^ kind[:, None]).ravel().view(np.int64),
                        "id": np.repeat(part.column("id").to_numpy(), keys.shape[1]),
                    }
                )

    places = written(copies.select("id", "embedding", "kind").mapInArrow(cells, "group long, id long"), "cells")
    # Cells of the same members, which close vectors form in several tables, are compared once.
    shared = (
        places.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min("id").alias("lowest"))
        .where("size > 1")
        .groupBy("size", "members", "lowest")
        .agg(F.min("group").alias("group"))
        .select("group", "size")
    )

    def compare(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        unit, kind = _matrix(block.column("embedding")), block.column("kind").to_numpy()
        return block.column("id").to_numpy(), (unit @ unit.T >= cosine) & (kind[:, None] == kind[None, :])

    def connect(block: pa.Table) -> list[dict[str, np.ndarray]]:
        ids, linked = compare(block)
        first = smallest_linked(linked)
        moved = first != np.arange(len(ids))
        return [{"a": ids[moved], "b": ids[first[moved]]}] if moved.any() else []

    def count(block: pa.Table) -> list[dict[str, np.ndarray]]:
        ids, linked = compare(block)
        # A block of two chunks counts the pairs across them; those within a chunk have a block of their own.
        chunk = block.column("chunk").to_numpy()
        if block.column("left")[0].as_py() != block.column("right")[0].as_py():
            linked &= chunk[:, None] != chunk[None, :]
        np.fill_diagonal(linked, False)
        return [{"id": ids, "links": (linked @ block.column("copies").to_numpy()).astype(np.int64)}]

    members = dealt(places.join(shared, "group"), CHUNK_ROWS).join(copies.select("id", "embedding", "kind"), "id")
    joined = written(components(written(map_blocks(members, connect, "a long, b long"), "links")), "components")
    sizes = joined.groupBy("component").agg(F.count("*").alias("size"))
    groups = joined.join(sizes, "component").select(F.col("component").alias("group"), F.col("node").alias("id"), "size")
    counted = (
        map_blocks(dealt(groups, CHUNK_ROWS).join(copies.drop("label"), "id"), count, "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    found = (
        copies.join(joined.withColumnRenamed("node", "id"), "id", "left")
        .join(counted, "id", "left")
        .select(
            "label",
            "embedding",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked = rows.where(usable).join(found, ["label", "embedding"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return linked.union(alone).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
