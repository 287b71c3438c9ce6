"""Passages that repeat across documents, found by hashing paragraphs.

Texts are cut into short paragraphs that end where their words say so, wherever
the lines break, so a copied passage is cut alike in every document. Equal hashes
are grouped over the whole corpus, and all but the earliest occurrence are
repeats. A run of repeats is then extended word by word while the earlier document
goes on alike, and removed where the whole has a least length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.blocks import written
from adrank.llm.words import Tokens, mix, placed_words, range_digests, slices, tokens

MIN_WORDS = 50
LEAST_WORDS = 6


def paragraphs(words: Tokens, span: int) -> Tokens:
    """Cut texts into paragraphs: ``bounds`` are places of words, ``hashes`` the first bound of each text.

    Among any ``span`` neighbouring words of a text, a paragraph ends at the one whose
    hash, taken with the next word's, is lowest. So two texts that share twice as many
    words have at least one whole paragraph in common.
    """
    hashes, bounds = words
    count = len(hashes)
    order = mix(hashes + np.roll(hashes, -1) * np.uint64(3))
    order[bounds[1:][np.diff(bounds) > 0] - 1] = 0  # a text's last word always ends one
    ends = np.zeros(count + 1, bool)
    if count:
        padded = np.concatenate([order, np.full(span - 1, ~np.uint64(0))])
        lowest = np.lib.stride_tricks.sliding_window_view(padded, span).argmin(axis=1)
        ends[np.arange(count) + lowest + 1] = True
    ends[bounds] = True
    cuts = np.flatnonzero(ends)
    return Tokens(np.searchsorted(cuts, bounds), cuts)


def _around(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """The hashes of up to ``reach`` words before or after the asked places of each document."""
    for batch in batches:
        for piece in slices(batch, "text"):
            hashes, bounds = tokens(piece.column("text"))
            short = hashes.astype("<u4")
            rows = [(i, a["place"], a["before"]) for i, asked in enumerate(piece.column("asked").to_pylist()) for a in asked]
            found = []
            for i, place, before in rows:
                own = short[bounds[i] : bounds[i + 1]]
                found.append((own[max(place - reach, 0) : place] if before else own[place : place + reach]).tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "source_id": piece.column("source_id").take(pa.array([i for i, *_ in rows], pa.int64())),
                    "source_place": pa.array([place for _, place, _ in rows], pa.int32()),
                    "before": pa.array([before for *_, before in rows], pa.bool_()),
                    "around": pa.array(found, pa.binary()),
                }
            )


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences begin with in common."""
    size = min(len(a), len(b))
    different = a[:size] != b[:size]
    return int(different.argmax()) if different.any() else size


def _passages(words: np.ndarray, runs: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Extend each run by what its source has around it, join those that touch, and keep the long ones."""
    found: list[tuple[int, int]] = []
    for run in runs:
        first, last = run["first"], run["last"]
        first -= _alike(words[:first][::-1], np.frombuffer(run["before"], "<u4")[::-1])
        last += _alike(words[last:], np.frombuffer(run["after"], "<u4"))
        if last - first >= min_words:
            found.append((first, last))
    joined: list[tuple[int, int]] = []
    for first, last in sorted(found):
        if joined and first <= joined[-1][1]:
            first, last = joined[-1][0], max(last, joined.pop()[1])
        joined.append((first, last))
    return joined


def without_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", rank: str | None = None, min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeats, and ``removed``.

    A passage of ``min_words`` words or more goes if a document that comes earlier, by
    ``rank`` (the id unless given), then id, or an earlier part of the same one has it
    too. Of the documents that share a paragraph of it, the earliest one is compared, so a
    passage may stay whose whole length only a later one has. Case, punctuation and spacing don't count. ``removed`` lists what went by
    start and end, as code points of the original text with the end exclusive, and its
    words; an end lies where the next word begins. Null texts stay null and empty ones
    empty. Rows with a null id stay as they are and are no one's original. Ids are
    distinct; a row that occurs twice is treated like one, and both stay. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.col(rank or id).alias("rank"))
    span = max(min_words // 2, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = tokens(piece.column("text"))
                firsts, cuts = paragraphs(words, span)
                text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                # A digest has 64 bits: equal ones of different words are found out where runs are extended.
                # Short paragraphs take the next words with them, since two or three words repeat by chance.
                stops = np.minimum(np.maximum(cuts[1:], cuts[:-1] + LEAST_WORDS), words.bounds[1:][text])
                digest = range_digests(words.hashes, cuts[:-1], stops)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": piece.column("doc_id").take(pa.array(text)),
                        "rank": piece.column("rank").take(pa.array(text)),
                        "nth": (np.arange(len(text)) - firsts[text]).astype(np.int32),
                        "place": (cuts[:-1] - words.bounds[text]).astype(np.int32),
                        "words": np.diff(cuts).astype(np.int32),
                        "digest": digest.view(np.int64),
                    }
                )

    schema = texts.select("doc_id", "rank").schema
    for name, kind in (("nth", "integer"), ("place", "integer"), ("words", "integer"), ("digest", "long")):
        schema = schema.add(name, kind)
    units = written(texts.where("doc_id is not null").mapInArrow(cut, schema), "paragraphs")
    # Counts and earliest places are combined before the shuffle, so a common paragraph costs each task one
    # row. They are stored before the join, so that its shuffle can split a common paragraph over tasks.
    repeated = written(
        units.groupBy("digest")
        .agg(F.min(F.struct("rank", "doc_id", "place")).alias("source"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "source"),
        "repeated",
    )
    repeats = units.join(repeated, "digest").where(F.struct("rank", "doc_id", "place") != F.col("source")).select(
        "doc_id", "nth", "place", "words", F.col("source.doc_id").alias("source_id"),
        (F.col("place") - F.col("source.place")).alias("shift"),
    )
    neighbours = F.expr("nth - dense_rank() over (partition by doc_id, source_id, shift order by nth)")
    runs = written(
        repeats.withColumn("run", neighbours)
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("place").alias("first"), F.max(F.col("place") + F.col("words")).alias("last"))
        .drop("run"),
        "runs",
    )
    edges = F.array(
        F.struct((F.col("first") - F.col("shift")).alias("place"), F.lit(True).alias("before")),
        F.struct((F.col("last") - F.col("shift")).alias("place"), F.lit(False).alias("before")),
    )
    asked = runs.select("source_id", F.explode(edges).alias("edge")).groupBy("source_id").agg(F.collect_set("edge").alias("asked"))
    # Repeats grow with the corpus, so both sides are dealt by document at every size.
    sources = texts.select("doc_id", "text").join(asked.hint("merge"), F.col("doc_id") == F.col("source_id"))
    schema = runs.select("source_id").schema.add("source_place", "integer").add("before", "boolean").add("around", "binary")
    around = sources.select("source_id", "text", "asked").mapInArrow(lambda batches: _around(batches, min_words), schema)
    # Stored before the joins, so that these can split the edges that many copies share.
    around = written(around.dropDuplicates(["source_id", "source_place", "before"]), "around")
    extended = runs
    for edge, before in (("first", True), ("last", False)):
        words = around.where(F.col("before") == before).select(
            "source_id", F.col("source_place").alias(f"source_{edge}"), F.col("around").alias("before" if before else "after")
        )
        extended = extended.withColumn(f"source_{edge}", F.col(edge) - F.col("shift")).join(words, ["source_id", f"source_{edge}"])
    extended = extended.groupBy(F.col("doc_id").alias("repeat_id")).agg(
        F.collect_list(F.struct("first", "last", "before", "after")).alias("runs")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                (hashes, bounds), starts = placed_words(piece.column("text"))
                short = hashes.astype("<u4")
                kept, removed = [], []
                for i, (text, runs) in enumerate(zip(piece.column("text").to_pylist(), piece.column("runs").to_pylist())):
                    spans = _passages(short[bounds[i] : bounds[i + 1]], runs, min_words) if runs else []
                    points = [*starts[bounds[i] : bounds[i + 1]].tolist(), len(text)] if spans else []
                    removed.append([{"start": points[a], "end": points[b], "words": b - a} for a, b in spans])
                    if spans:
                        outer = zip([0, *(points[b] for _, b in spans)], [*(points[a] for a, _ in spans), len(text)])
                        text = "".join(text[a:b] for a, b in outer)
                    kept.append(text)
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int64())]))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": piece.column("doc_id"), "text": pa.array(kept, pa.string()), "removed": pa.array(removed, kind)}
                )

    found = texts.select("doc_id", "text").join(extended.hint("merge"), F.col("doc_id") == F.col("repeat_id"), "left")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id {id_type}, text string, removed array<struct<start:int,end:int,words:bigint>>"
    )
