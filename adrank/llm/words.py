"""Word and n-gram hashes of whole Arrow string columns, computed with numpy.

A task receives Arrow batches; the texts of a slice are hashed together with a
few array operations instead of a Python loop over words. Slices are cut by
bytes, so memory stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_classes() -> np.ndarray:
    """0 for blanks, 1 for letters, digits and every non-ASCII byte, 2 for punctuation."""
    classes = np.full(256, 2, np.uint8)
    classes[:33] = 0
    classes[127] = 0
    classes[128:] = 1
    for first, last in ("09", "AZ", "az"):
        classes[ord(first) : ord(last) + 1] = 1
    return classes


CLASSES_WITH_PUNCTUATION = _byte_classes()
WORD_CLASSES = np.where(CLASSES_WITH_PUNCTUATION == 1, 1, 0).astype(np.uint8)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.cumprod(factors, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Tokens(NamedTuple):
    """Hashes of all tokens; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose texts hold about ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Runs(NamedTuple):
    """Bytes of all texts, and where their tokens start and stop; text ``i`` owns tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def _runs(texts: pa.Array, classes: np.ndarray, lower: bool) -> Runs:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if lower:
        texts = pc.utf8_lower(texts)
    count = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + count + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if count else (0, 0)
    if first == last:
        none = np.empty(0, np.int64)
        return Runs(np.empty(0, np.uint8), np.zeros(count + 1, np.int64), none, none, np.zeros(count + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    edges = offsets - first
    kind = classes[data]
    begins = np.empty(len(kind), bool)
    begins[0] = True
    np.not_equal(kind[1:], kind[:-1], out=begins[1:])
    begins[edges[:-1][edges[:-1] < len(kind)]] = True
    starts = np.flatnonzero(begins)
    stops = np.append(starts[1:], len(kind))
    real = kind[starts] != 0
    starts, stops = starts[real], stops[real]
    return Runs(data, edges, starts, stops, np.searchsorted(starts, edges).astype(np.int64))


def _hashes(runs: Runs) -> np.ndarray:
    data, _, starts, stops, _ = runs
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def tokens(texts: pa.Array, classes: np.ndarray = WORD_CLASSES, lower: bool = True) -> Tokens:
    """Hash every token of every text; a token is a longest run of bytes of one class.

    Null texts have no tokens. Case is folded first unless ``lower`` is false.
    """
    runs = _runs(texts, classes, lower)
    return Tokens(_hashes(runs), runs.bounds)


def placed_words(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """The hashed words of every text, and the code point of its text at which each begins."""
    runs = _runs(texts, WORD_CLASSES, True)
    points = np.concatenate([[0], np.cumsum((runs.data & 0xC0) != 0x80)])
    origin = np.repeat(points[runs.edges[:-1]], np.diff(runs.bounds))
    return Tokens(_hashes(runs), runs.bounds), points[runs.starts] - origin


def ngrams(words: Tokens, n: int) -> Tokens:
    """Hashes of all runs of ``n`` tokens; a shorter text has one run of all its tokens."""
    hashes, bounds = words
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    total = np.zeros(len(hashes), np.uint64)
    for j in range(n):
        part = np.zeros(len(hashes), np.uint64)
        if j < len(hashes):
            same = owner[j:] == owner[: len(owner) - j]
            part[: len(hashes) - j] = np.where(same, hashes[j:], np.uint64(0))
        total = total * _BASE + part
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], lengths)
    return Tokens(
        mix(total[place < np.repeat(counts, lengths)]), np.concatenate([[0], np.cumsum(counts)])
    )


def sequence_digests(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each text's whole token sequence."""
    hashes, bounds = words
    return tuple(range_digests(values, bounds[:-1], bounds[1:]) for values in (hashes, mix(hashes + _BASE)))


def range_digests(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of the tokens from each start to its stop; ranges may overlap."""
    power, inverse = _powers_up_to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts])
