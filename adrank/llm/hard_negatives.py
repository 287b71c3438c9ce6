"""Mine hard negatives: other-label vectors that score nearly as high as a positive.

Vectors are rounded to integers and scored exactly. The components of a candidate
are kept as bit planes: one byte holds the same binary digit of eight components.
For each eight components of an anchor, a table holds the sum of every subset of
them. A byte then looks up what its digits add to the inner product, and the
planes' sums are shifted into place and added.

Anchors and candidates meet in blocks of bounded size, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adrank.llm.blocks import map_blocks, written

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
SHARE = (30, 90)
BLOCK_ANCHORS = 1024
BLOCK_CANDIDATES = 4096
_STEP = 256


def bit_planes(values: np.ndarray, digits: int) -> np.ndarray:
    """Pack rows of integers in two's complement of ``digits`` digits, a byte per digit and eight components.

    The result has the axes row, group of eight components, digit. Missing components are 0.
    """
    rows, size = values.shape
    wide = np.zeros((rows, -(-size // 8) * 8), np.int64)
    wide[:, :size] = values
    planes = [np.packbits((wide >> digit & 1).astype(bool), axis=1, bitorder="little") for digit in range(digits)]
    return np.stack(planes, axis=2)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that ``bit_planes`` packed."""
    bits = np.unpackbits(planes[:, :, None], axis=2, bitorder="little").astype(np.int64)
    return (bits @ _weights(planes.shape[2])).reshape(len(planes), -1)


def _weights(digits: int) -> np.ndarray:
    """What each digit stands for; the highest is negative."""
    weights = np.int64(1) << np.arange(digits, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns), both given as bit planes."""
    values = from_planes(anchors)
    # Half the range is spare, so a table's sums and the shifted ones fit as well.
    bound = values.shape[1] * 4 ** (anchors.shape[2] - 1)
    kind = np.int32 if bound < 1 << 30 else np.int64
    tables = []
    for group in range(0, values.shape[1], 8):
        sums = np.zeros((1, len(values)), kind)
        for component in range(group, group + 8):
            sums = np.concatenate([sums, sums + values[:, component].astype(kind)])
        tables.append(sums)
    total = np.zeros((len(candidates), len(anchors)), kind)
    for start in range(0, len(candidates), _STEP):
        part, rows = total[start : start + _STEP], candidates[start : start + _STEP]
        for digit, weight in enumerate(_weights(anchors.shape[2])):
            plane = tables[0][rows[:, 0, digit]]
            for group in range(1, len(tables)):
                plane += tables[group][rows[:, group, digit]]
            part += plane * kind(weight)
    return total


def _first(score: np.ndarray, eligible: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each column's ``count`` highest eligible scores, with all that tie with the last."""
    low = np.iinfo(score.dtype).min
    held = np.where(eligible, score, low)
    if len(held) > count:
        eligible = eligible & (held >= np.partition(held, -count, axis=0)[-count])
    return np.nonzero(eligible)


def _shortened(columns: dict[str, np.ndarray], by: list[str], score: str, id: str, count: int) -> dict[str, np.ndarray]:
    """The first ``count`` rows per combination of ``by``, by falling score, then id."""
    order = np.lexsort([columns[id], -columns[score].astype(np.int64), *[columns[c] for c in reversed(by)]])
    columns = {name: values[order] for name, values in columns.items()}
    if not len(order):
        return columns
    new = np.ones(len(order), bool)
    new[1:] = np.any([columns[c][1:] != columns[c][:-1] for c in by], axis=0)
    begins = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(begins, np.diff([*begins, len(order)]))
    return {name: values[place < count] for name, values in columns.items()}


def _in_blocks(rows: DataFrame, anchors: DataFrame, by: str) -> DataFrame:
    """Bring every anchor together with every row that has the same ``by``.

    Both are cut into chunks of bounded size, and each pair of chunks is a block.
    """
    sizes = written(
        rows.groupBy(by).agg(F.count("*").alias("_rows")).join(
            anchors.groupBy(by).agg(F.count("*").alias("_anchors")), by
        ),
        "block-sizes",
    )
    chunks = {"left": F.ceil(F.col("_anchors") / BLOCK_ANCHORS), "right": F.ceil(F.col("_rows") / BLOCK_CANDIDATES)}

    def dealt(members: DataFrame, own: str, other: str) -> DataFrame:
        return members.join(sizes, by).select(
            F.xxhash64(by).alias("group"),
            F.pmod(F.xxhash64("id"), chunks[own]).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), chunks[other].cast("int") - 1)).alias(other),
            *members.columns,
        )

    asked = dealt(anchors.withColumn("anchor", F.lit(True)), "left", "right")
    among = dealt(rows.withColumn("anchor", F.lit(False)), "right", "left")
    return asked.unionByName(among, allowMissingColumns=True)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    share: tuple[int, int] = SHARE,
) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    ``anchors`` is a condition on ``vectors``. Each component is multiplied by ``scale``
    and rounded down; a score is the inner product of these integers. Higher scores
    come first, then smaller ids. An anchor's positives are its first ``positives``
    other rows of the same label. The negatives of a positive are the first
    ``negatives`` rows of other labels whose score is between the two percentages
    ``share`` of the positive's score, both included; a negative score has none.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Rows take no part if their id, label or
    vector is null, or if a component is null or not finite. Of rows with the same
    id one counts, that with the smallest label. Vectors are compared with those of
    their own length. Other columns are ignored. Ids are integers, and scores must
    fit into 64 bits: larger components raise an error.
    """
    usable = F.expr(
        "id is not null and label is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(
        F.col(id).cast("long").alias("id"),
        F.col(label).alias("label"),
        F.col(embedding).cast("array<double>").alias("embedding"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    ).where(usable)
    widest = F.max(F.greatest(F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))))
    largest, size = rows.agg(widest, F.max(F.size("embedding"))).first()
    bound = int((largest or 0) * scale) + 1
    digits = bound.bit_length() + 1
    if (size or 0) * 4**digits >= 1 << 63:
        raise ValueError(f"scores of components up to {largest} do not fit into 64 bits")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                values = part.column("embedding").flatten().to_numpy().reshape(len(part), size)
                planes = bit_planes(np.floor(values * scale).astype(np.int64), digits)
                packed = pa.array([row.tobytes() for row in planes], pa.binary())
                yield part.drop_columns("embedding").append_column("planes", packed).append_column(
                    "size", pa.array(np.full(len(part), size, np.int32))
                )

    schema = rows.drop("embedding").schema.add("planes", "binary").add("size", "integer")
    one = F.min(F.struct("label", "planes", "size", "is_anchor")).alias("row")
    rows = written(rows.mapInArrow(pack, schema).groupBy("id").agg(one).select("id", "row.*"), "planes")
    asked = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def sides(block: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
        """The block's anchors, its other rows, and the scores."""
        is_anchor = block.column("anchor")
        both = [block.filter(is_anchor), block.filter(pa.compute.invert(is_anchor))]
        planes = [
            np.frombuffer(b"".join(t.column("planes").to_pylist()), np.uint8).reshape(len(t), -1, digits) for t in both
        ]
        if not len(both[0]) or not len(both[1]) or not planes[0].shape[1]:
            return *both, np.zeros((len(both[1]), len(both[0])), np.int64)
        return *both, scores(*planes)

    def find_positives(block: pa.Table) -> list[dict[str, np.ndarray]]:
        ours, others, score = sides(block)
        own, ids = ours.column("id").to_numpy(), others.column("id").to_numpy()
        row, column = _first(score, ids[:, None] != own, positives)
        found = {"anchor_id": own[column], "positive_id": ids[row], "positive_score": score[row, column].astype(np.int64)}
        return [_shortened(found, ["anchor_id"], "positive_score", "positive_id", positives)]

    def find_negatives(block: pa.Table) -> list[dict[str, np.ndarray]]:
        ours, others, score = sides(block)
        own, ids = ours.column("id").to_numpy(), others.column("id").to_numpy()
        labels = pa.chunked_array([*ours.column("label").chunks, *others.column("label").chunks])
        codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
        other_label = codes[len(ours) :, None] != codes[: len(ours)]
        lists = ours.column("positives").to_pylist()
        parts = []
        for nth in range(positives):
            has = np.array([len(p) > nth for p in lists], bool)
            if not has.any():
                break
            ids_p, scores_p = (
                np.array([p[nth][name] if len(p) > nth else 0 for p in lists], np.int64)
                for name in ("positive_id", "positive_score")
            )
            # Bounds on the score itself: divided by 100 upwards and downwards.
            low, high = -(-share[0] * scores_p // 100), share[1] * scores_p // 100
            row, column = _first(score, other_label & has & (score >= low) & (score <= high), negatives)
            found = {
                "anchor_id": own[column],
                "positive_id": ids_p[column],
                "positive_score": scores_p[column],
                "negative_id": ids[row],
                "negative_score": score[row, column].astype(np.int64),
            }
            parts.append(_shortened(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives))
        return parts

    alike = F.xxhash64("label", "size")
    same = map_blocks(
        _in_blocks(rows.withColumn("kind", alike), asked.withColumn("kind", alike), "kind"),
        find_positives,
        "anchor_id long, positive_id long, positive_score long",
    )
    nearest = same.withColumn(
        "place", F.expr("row_number() over (partition by anchor_id order by positive_score desc, positive_id)")
    ).where(F.col("place") <= positives)
    chosen = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")
    )
    asked = written(asked.join(chosen, "id"), "anchors")
    found = map_blocks(
        _in_blocks(rows, asked, "size"),
        find_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.expr("row_number() over (partition by anchor_id, positive_id order by negative_score desc, negative_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
