"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is the sequence of its runs of five words, each labelled with how often it
has occurred before. For each of several random orders, the texts' smallest
labelled runs, kept in text order, form one key: texts share a key when they have
the same smallest runs in the same order, which follows edit similarity rather
than mere overlap. Texts sharing a key are compared in full: their words are
aligned within a band around the diagonal, and two texts are linked when the
aligned words make up 0.8 or more of all words of both.

Groups of texts that share a key can be very large. A large group is compared in
chunks first, and then only those of its texts that are still apart from most
others are compared with all of it, so work grows with the group, not its square,
as long as most of its texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.blocks import BLOCK, components, map_blocks, written
from adrank.llm.words import Tokens, mix, ngrams, slices, tokens

RUN_WORDS = 5
SIMILARITY = 0.8
ORDERS = 24
PICKED = 3
CHUNK_ROWS = 512
MATRIX_COLUMNS = 4096

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def labelled(runs: Tokens) -> Tokens:
    """Add occurrence numbers to the hashes, so none repeats in a text."""
    owner = np.repeat(np.arange(len(runs.bounds) - 1), np.diff(runs.bounds))
    order = np.lexsort((runs.hashes, owner))
    same = (np.diff(runs.hashes[order]) == 0) & (np.diff(owner[order]) == 0)
    if not same.any():
        return runs
    place = np.arange(len(order))
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), place, 0))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = (place - first).astype(np.uint64)
    return Tokens(np.where(occurrence > 0, mix(runs.hashes + occurrence * _SEEDS[0]), runs.hashes), runs.bounds)


def order_keys(runs: Tokens, orders: int = ORDERS, picked: int = PICKED) -> np.ndarray:
    """One row per text and one column per random order; texts without words get zeros."""
    hashes, bounds = runs
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    keys = np.zeros((len(counts), orders), np.uint64)
    if not len(full):
        return keys
    starts, sizes = bounds[:-1][full], counts[full]
    for t in range(orders):
        rank = (hashes ^ _SEEDS[t]) * _SEEDS[t + orders]
        rank ^= rank >> np.uint64(32)
        places = np.full((len(full), picked), len(hashes))
        for k in range(picked):
            lowest = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            text = np.searchsorted(starts, at, side="right") - 1
            live = rank[at] != _NONE
            places[text[live], k] = at[live]
            rank[at] = _NONE
        places.sort(axis=1)
        key = np.full(len(full), _SEEDS[t])
        for k in range(picked):
            there = places[:, k] < len(hashes)
            key = mix(key * _SEEDS[0] + np.where(there, hashes[np.minimum(places[:, k], len(hashes) - 1)], np.uint64(0)))
        keys[full, t] = key
    return keys


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Share of all words of two texts that a banded alignment matches in order.

    The band is as wide as the insertions and deletions that ``similarity`` allows.
    Common beginnings and ends match as they are. Between them the longest common
    subsequence is found word by word: an integer has a 0 for each place of ``a`` at
    which it grows, and a word's places in ``a`` are the bits of another.
    """
    total, band = len(a) + len(b), int((1 - similarity) / (1 + similarity) * (len(a) + len(b))) + 1
    matched = 0
    for way in (1, -1):
        first, second = a[::way][: len(b)], b[::way][: len(a)]
        same = len(first) if (first == second).all() else int((first != second).argmax())
        matched += same
        a, b = (x[same:] if way == 1 else x[: len(x) - same] for x in (a, b))
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everywhere, window = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    still = everywhere
    for j, word in enumerate(b.tolist()):
        if word in places:
            near = window << j - band if j > band else window >> band - j
            grown = still & places[word] & near
            still = ((still + grown) | (still - grown)) & everywhere
    matched += len(a) - still.bit_count()
    return matched / (total - matched) if total else 0.0


def _overlaps(runs: Tokens) -> np.ndarray:
    """Exact counts of shared words for every two texts of a block, in strips of columns."""
    n = len(runs.bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(runs.bounds))
    _, column, seen = np.unique(runs.hashes, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + MATRIX_COLUMNS]))
        strip = np.zeros((n, MATRIX_COLUMNS), np.float32)
        strip[owner[part], column[part] - start] = 1
        total += strip @ strip.T
    return total


def _links(ids: np.ndarray, parts: np.ndarray, words: Tokens, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all texts of a block which alignments connect; those of equal ``parts`` are connected already."""
    bounds = words.bounds
    sizes = np.diff(bounds)
    # No alignment matches more words than two texts share in any order.
    shared = _overlaps(labelled(words))
    share = shared / np.maximum(sizes[:, None] + sizes[None, :] - shared, 1)
    x, y = np.nonzero(np.triu((share >= similarity - 1e-6) & (parts[:, None] != parts[None, :]), 1))
    best = np.argsort(-share[x, y], kind="stable")
    pairs = zip(x[best].tolist(), y[best].tolist())
    _, first_of, part = np.unique(parts, return_index=True, return_inverse=True)
    root = first_of[part].tolist()

    def find(k):
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    found = []
    for x, y in pairs:
        a, b = find(x), find(y)
        if a != b:
            first, second = (words.hashes[bounds[k] : bounds[k + 1]] for k in (x, y))
            if aligned_share(first, second, similarity) >= similarity:
                root[a] = b
                found.append((int(ids[x]), int(ids[y])))
    return found


def _chunked(members: DataFrame) -> DataFrame:
    """Deal every group into blocks of about ``CHUNK_ROWS`` texts; its lowest id goes to each of them.

    Chunks differ from group to group, so texts that share several keys meet others each time.
    """
    chunks = F.ceil(F.col("size") / F.lit(CHUNK_ROWS)).cast("int")
    own = F.array(F.pmod(F.xxhash64("id", "group"), chunks).cast("int"))
    blocks = F.when(F.col("id") == F.col("lowest"), F.sequence(F.lit(0), chunks - 1)).otherwise(own)
    return members.select("group", "id", "size", F.col("id").alias("part"), F.explode(blocks).alias("left")).withColumn(
        "right", F.col("left")
    )


def _still_apart(members: DataFrame, known: DataFrame) -> DataFrame:
    """Blocks that compare the texts outside a large group's main part with all texts of the group.

    A part is a component of ``known``, and the main part of a group holds most of its
    texts. Two texts of the main part need no comparison, so they get no common block
    of their own, and a group of one part gets none at all.
    """
    placed = written(
        members.where(F.col("size") > CHUNK_ROWS)
        .join(known.withColumnRenamed("node", "id"), "id", "left")
        .select("group", "id", F.coalesce("component", "id").alias("part")),
        "parts",
    )
    mains = written(
        placed.groupBy("group", "part")
        .agg(F.count("*").alias("n"))
        .groupBy("group")
        .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("total"))
        .where("total > main.n")
        .select(
            "group",
            F.col("main.part").alias("main"),
            F.ceil((F.col("total") - F.col("main.n")) / F.lit(CHUNK_ROWS)).cast("int").alias("others"),
            F.ceil(F.col("main.n") / F.lit(CHUNK_ROWS)).cast("int").alias("mains"),
        ),
        "main-parts",
    )
    apart, spread = F.col("part") != F.col("main"), F.xxhash64("id")
    return (
        placed.join(mains, "group")
        .withColumn("chunk", F.when(apart, F.pmod(spread, "others")).otherwise(F.col("others") + F.pmod(spread, "mains")))
        .withColumn("last", F.when(apart, F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1)
        .select("group", "id", "part", F.col("chunk").cast("int").alias("chunk"), F.explode(F.expr("sequence(0, last)")).alias("with"))
        .select("group", "id", "part", F.least("chunk", "with").alias("left"), F.greatest("chunk", "with").alias("right"))
    )


def near_duplicate_classes(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    orders: int = ORDERS,
    picked: int = PICKED,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id among the documents connected by links, and
    ``kept`` marks the document of that id. Exact copies are joined first and
    compared once. Texts shorter than five words are one run of all their words.
    Null, empty and wordless texts are classes of their own, rows with a null id
    have a null class and are kept, and a repeated id counts as one document with
    several rows. Other columns of ``docs`` are ignored. Ids are integers.
    """
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                runs = labelled(ngrams(tokens(piece.column("text")), RUN_WORDS))
                keys = order_keys(runs, orders, picked).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, orders, dtype=np.int32), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("digest"), pa.array(np.diff(runs.bounds) > 0), lists],
                    ["doc_id", "digest", "has_words", "keys"],
                )

    sketches = written(
        texts.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(
            sketch, "doc_id long, digest binary, has_words boolean, keys array<long>"
        ),
        "sketches",
    )
    known = sketches.where("has_words and doc_id is not null")
    firsts = written(
        known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("keys").alias("keys")), "distinct-texts"
    )
    places = firsts.select(F.explode("keys").alias("group"), F.col("first").alias("id"))
    # Groups of the same members, which most copies form under several orders, are compared once.
    groups = (
        places.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min("id").alias("lowest"))
        .where("size > 1")
        .groupBy("size", "members", "lowest")
        .agg(F.min("group").alias("group"))
    )
    members = written(places.join(groups, "group"), "members")

    def compare(block: pa.Table) -> list[dict[str, np.ndarray]]:
        ids, chosen = np.unique(block.column("id").to_numpy(), return_index=True)
        if len(ids) < 2:
            return []
        words = tokens(block.column("text").take(pa.array(chosen)).combine_chunks())
        parts = block.column("part").to_numpy()[chosen]
        found = np.array(_links(ids, parts, words, similarity), np.int64).reshape(-1, 2)
        return [{"a": found[:, 0], "b": found[:, 1]}]

    def compared(rows: DataFrame) -> DataFrame:
        return written(map_blocks(rows, compare, "a long, b long"), "links")

    # All texts are shuffled once. Those that share a key are stored with their blocks, for both comparisons.
    blocks = _chunked(members).groupBy("id").agg(
        F.max("size").alias("largest"), F.collect_list(F.struct(*BLOCK, "part")).alias("blocks")
    )
    grouped = written(texts.select(F.col("doc_id").alias("id"), "text").join(blocks, "id"), "grouped-texts")
    links = compared(grouped.select("id", "text", F.inline("blocks")))
    large = grouped.where(F.col("largest") > CHUNK_ROWS).select("id", "text")
    if not large.isEmpty():
        known_parts = components(links)
        links = known_parts.union(compared(_still_apart(members, known_parts).join(large, "id")))
    # A repeated id ties the exact-copy groups of its texts together.
    copies = known.join(firsts.select("digest", "first"), "digest").select("doc_id", "first")
    joined = components(links.union(copies.where("doc_id != first")))
    classes = sketches.select("doc_id").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return classes.select(
        "doc_id",
        F.coalesce("component", "doc_id").alias("class_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
