"""Text quality: logistic regression over hashed word n-grams, trained with FTRL.

The model is a dense vector of 2^bits weights and a bias. A text's features are
its single tokens and token pairs, hashed to slots; punctuation runs are tokens
of their own, and a token equal to the one before it counts as a repeat mark, so
stuttering text is recognised whatever the word is. A text's value in a slot is
its count there over the square root of the text's token count, and its score is
the sparse dot product of these values with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.blocks import sampled
from adrank.llm.words import CLASSES_WITH_PUNCTUATION, Tokens, ngrams, slices, tokens

MAX_TRAINING_ROWS = 20_000
SHARDS = 8
BITS = 18

_REPEAT = np.uint64(0x5245504541542121)


class Model(NamedTuple):
    """Weights by slot and the bias of the logistic score."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all n-grams, their texts' bounds, and each text's scale."""
    words = tokens(texts, CLASSES_WITH_PUNCTUATION)
    hashes, bounds = words
    lengths = np.diff(bounds)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][lengths > 0]] = False
    marked = Tokens(np.where(again, _REPEAT, hashes), bounds)
    pairs = ngrams(marked, 2)
    size = lengths + np.diff(pairs.bounds)
    ends = np.concatenate([[0], np.cumsum(size)])
    slots = np.empty(ends[-1], np.int64)
    shift = np.uint64(64 - bits)
    for part, before in ((marked, np.zeros(len(size), np.int64)), (pairs, lengths)):
        counts = np.diff(part.bounds)
        place = np.arange(len(part.hashes)) + np.repeat(ends[:-1] + before - part.bounds[:-1], counts)
        slots[place] = (part.hashes >> shift).astype(np.int64)
    return slots, ends, 1 / np.sqrt(np.maximum(lengths, 1))


def _probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def _follow_the_leader(
    texts: pa.Array, labels: np.ndarray, bits: int, epochs: int, alpha: float, beta: float, l1: float, l2: float
) -> Model:
    """One pass of FTRL-proximal updates per epoch over the rows in their order."""
    size = (1 << bits) + 1  # the last slot is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rows = []
    for piece in slices(pa.RecordBatch.from_arrays([texts, pa.array(labels)], ["text", "label"]), "text"):
        slots, ends, scale = _features(piece.column("text"), bits)
        for i, label in enumerate(piece.column("label").to_pylist()):
            at, counts = np.unique(slots[ends[i] : ends[i + 1]], return_counts=True)
            at, x = np.append(at, size - 1).astype(np.int32), np.append(counts * scale[i], 1.0)
            rows.append((at, x.astype(np.float32), label))
    for _ in range(epochs):
        for at, x, label in rows:
            w = weights(at)
            g = (_probability(w @ x) - label) * x
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    w = weights(np.arange(size))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "label",
    max_rows: int = MAX_TRAINING_ROWS,
    shards: int = SHARDS,
    bits: int = BITS,
    epochs: int = 3,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> Model:
    """Fit the model on at most ``max_rows`` rows with a label of 0 or 1.

    Rows equal in text and label count once. The sample is dealt to ``shards`` groups,
    each group is fitted on its own, and the fitted weights are averaged: what
    reaches the driver is ``shards`` weight vectors, whatever the table's size.
    Rows with a null label are left out, null texts count as empty, and without
    any labelled row every score is one half.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    sample = sampled(rows.where("label in (0, 1)"), ["text", "label"], max_rows).withColumn(
        "shard", F.pmod("sample_order", F.lit(shards))
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("sample_order")
        model = _follow_the_leader(
            pa.array(group["text"], pa.string()), group["label"].to_numpy(), bits, epochs, alpha, beta, l1, l2
        )
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias], "rows": [len(group)]})

    parts = sample.groupBy("shard").applyInPandas(fit, "weights binary, bias double, rows long").collect()
    if not parts:
        return Model(np.zeros(1 << bits, np.float32), 0.0)
    shares = np.array([p["rows"] for p in parts], float)
    shares /= shares.sum()
    stacked = np.stack([np.frombuffer(p["weights"], np.float32) for p in parts])
    return Model((shares @ stacked).astype(np.float32), float(shares @ [p["bias"] for p in parts]))


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    slots, ends, scale = _features(texts, len(model.weights).bit_length() - 1)
    sums = np.concatenate([[0.0], np.cumsum(model.weights[slots], dtype=np.float64)])
    return _probability((sums[ends[1:]] - sums[ends[:-1]]) * scale + model.bias)


def score(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the chance that its label is 1.

    Whole texts are scored. An empty or null text has no features and gets the
    score of the bias. Other columns of ``docs`` are ignored; repeated ids give
    one row each.
    """
    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                scores = pa.array(_scores(piece.column("text"), model))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), scores], ["doc_id", "score"])

    return rows.mapInArrow(apply, rows.select("doc_id").schema.add("score", "double"))


def accepted(docs: DataFrame, model: Model, min_score: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``min_score`` or more, with all their columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                yield piece.filter(pa.array(_scores(piece.column(text), model) >= min_score))

    return docs.mapInArrow(apply, docs.schema)
