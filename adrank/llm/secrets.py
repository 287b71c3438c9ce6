"""Secrets in texts: known patterns, and random strings told apart by Markov models.

Two character models are counted, one from random strings and one from ordinary
tokens: those of all texts, and identifiers made of their words. A stretch of a long
token is reported when it is far likelier under the first: the log-likelihood ratio
of its character pairs exceeds a bound.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adrank.llm.blocks import sampled

KINDS = ("assign", "access", "hex", "random")
MIN_RATIO = 12.0
SAMPLE_DOCS = 100
SAMPLE_STRINGS = 20_000

# Patterns of the known kinds, each with the group whose length counts and its least length.
PATTERNS = (
    (
        re.compile(
            r"(?i:password|passwd|secret|token|api_?key)"
            r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            re.ASCII,
        ),
        1,
        12,
    ),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
LEAST_RANDOM = 20
_TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")
_SEPARATORS = "/_-="

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_NO_LETTERS = string.digits + "+/_=-"

SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_samples(spark: SparkSession, count: int = SAMPLE_STRINGS, seed: int = 17) -> DataFrame:
    """``sample`` strings drawn evenly from the alphabets that keys and tokens use."""
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits + "-_",
        string.digits + "abcdef",
        string.ascii_uppercase + string.digits,
    ]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for i in batch.column("id").to_pylist():
                pick = random.Random(seed * 1_000_003 + i)
                made.append("".join(pick.choices(alphabets[i % len(alphabets)], k=32)))
            yield pa.RecordBatch.from_pydict({"sample": pa.array(made, pa.string())})

    return spark.range(count).mapInArrow(draw, "sample string")


def identifier_samples(docs: DataFrame, text: str = "text", max_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``sample`` identifiers: neighbouring words of at most ``max_docs`` texts, joined as code joins them."""
    words = (
        sampled(docs.select(F.col(text).alias("text")).where("text is not null"), ["text"], max_docs)
        .select(F.filter(F.split("text", r"[^A-Za-z]+"), lambda w: w != "").alias("w"))
        .select(F.explode(F.arrays_zip(F.col("w").alias("a"), F.expr("slice(w, 2, size(w))").alias("b"))).alias("p"))
        .select(F.lower("p.a").alias("a"), F.lower("p.b").alias("b"))
        .where("b is not null")
    )
    return words.select(
        F.explode(
            F.array(
                F.concat_ws("_", "a", "b"),
                F.concat("a", F.initcap("b")),
                F.concat("a", "b"),
                F.upper(F.concat_ws("_", "a", "b")),
                F.upper(F.concat("a", "b")),
                F.concat_ws("-", "a", "b"),
                F.concat_ws("/", "a", "b"),
            )
        ).alias("sample")
    )


def token_pairs(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token character follows each other one in all texts: ``a``, ``b`` and ``n``.

    Characters are given by their codes. Secrets of the known kinds are left out.
    """
    place = np.full(256, -1)
    place[list(_ALPHABET.encode())] = np.arange(len(_ALPHABET))
    codes = np.frombuffer(_ALPHABET.encode(), np.uint8).astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(codes) ** 2, np.int64)
        for batch in batches:
            for value in batch.column("text"):
                plain = value.as_py() or ""
                for pattern, group, least in PATTERNS:
                    plain = pattern.sub(lambda m: " " if m.end(group) - m.start(group) >= least else m.group(), plain)
                at = place[np.frombuffer(plain.encode(), np.uint8)]
                first, second = at[:-1], at[1:]
                both = (first >= 0) & (second >= 0)
                total += np.bincount(first[both] * len(codes) + second[both], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": codes[seen // len(codes)], "b": codes[seen % len(codes)], "n": total[seen]})

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "a int, b int, n long")
    return counts.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _pair_counts(samples: DataFrame) -> np.ndarray:
    """How often each ASCII character follows each other one; 128 x 128 at most."""
    pairs = (
        samples.select(F.explode(F.expr("transform(sequence(1, greatest(length(sample) - 1, 1)), i -> substr(sample, i, 2))")).alias("pair"))
        .where("length(pair) = 2")
        .groupBy(F.ascii("pair").alias("a"), F.ascii(F.substring("pair", 2, 1)).alias("b"))
        .count()
        .where("a < 128 and b < 128")
    )
    counts = np.zeros((128, 128))
    for a, b, n in pairs.collect():
        counts[a, b] = n
    return counts


def train(
    random_strings: DataFrame, identifiers: DataFrame, pairs: DataFrame | None = None, smoothing: float = 0.5
) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random strings over ordinary tokens.

    The first two tables have a column ``sample``; null samples count for nothing.
    ``pairs``, as ``token_pairs`` gives them, weigh as much as the identifiers. Two
    characters that aren't letters, as in rules, table borders and dates, never
    speak for a random string. Only counts of character pairs reach the driver.
    """
    ordinary = _pair_counts(identifiers)
    if pairs is not None:
        real = np.zeros((128, 128))
        for a, b, n in pairs.select("a", "b", "n").collect():
            real[a, b] = n
        # The larger evidence keeps its counts, and the other one is raised to its weight.
        most = max(real.sum(), ordinary.sum())
        ordinary = sum(counts * (most / max(counts.sum(), 1)) for counts in (real, ordinary))
    alphabet = np.array(list(_ALPHABET.encode()))
    ratios = np.zeros((128, 128))
    for sign, counts in ((1, _pair_counts(random_strings)), (-1, ordinary)):
        counts = counts[np.ix_(alphabet, alphabet)] + smoothing
        ratios[np.ix_(alphabet, alphabet)] += sign * np.log(counts / counts.sum(axis=1, keepdims=True))
    plain = np.ix_(list(_NO_LETTERS.encode()), list(_NO_LETTERS.encode()))
    ratios[plain] = np.minimum(ratios[plain], 0)
    return ratios


def random_stretches(token: str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[tuple[int, int]]:
    """Where a token is random: stretches of ``LEAST_RANDOM`` characters or more, by start and end.

    The ratios of the character pairs are summed along the token. A stretch begins where
    the sum last was 0, and ends at its peak once the sum has fallen by ``min_ratio``; its
    peak has to reach that too. It then takes in the rest of its name between separators.
    """
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    gains = ratios[codes[:-1], codes[1:]]
    sums = np.cumsum(gains)
    if (sums - np.minimum(np.minimum.accumulate(sums), 0)).max(initial=0) < min_ratio:
        return []
    found = []
    total = peak = 0.0
    start = end = 0
    for i, gain in enumerate([*gains.tolist(), -np.inf]):
        total += gain
        if total > peak:
            peak, end = total, i + 2
        elif peak >= min_ratio and total < peak - min_ratio:
            found.append((start, end))
            total, peak, start = 0.0, 0.0, i + 1
        elif total <= 0 and peak < min_ratio:
            total, peak, start = 0.0, 0.0, i + 1
    whole = []
    for start, end in found:
        while start < end and token[start] in _SEPARATORS:
            start += 1
        while start and token[start - 1] not in _SEPARATORS:
            start -= 1
        while end < len(token) and token[end - 1] not in _SEPARATORS and token[end] not in _SEPARATORS[:-1]:
            end += 1
        if whole and start <= whole[-1][1]:
            start = whole.pop()[0]
        whole.append((start, end))
    return [(start, end) for start, end in whole if end - start >= LEAST_RANDOM]


def find(text: str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[tuple[int, str, int]]:
    """All spans of a text as (start, kind, end) in code points, by start, then kind."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), kind, m.end()))
    known: list[list[int]] = []
    for start, _, end in sorted(found):
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    passed = 0
    for m in _TOKEN.finditer(text):
        for start, end in random_stretches(m.group(), ratios, min_ratio):
            start, end = start + m.start(), end + m.start()
            while passed < len(known) and known[passed][1] <= start:
                passed += 1
            # What known spans leave of the stretch is reported.
            for first, last in takewhile(lambda span: span[0] < end, islice(known, passed, None)):
                if start < first:
                    found.append((start, 3, first))
                start = last
            if start < end:
                found.append((start, 3, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def secret_spans(docs: DataFrame, ratios: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of kind, start and end.

    Spans count code points of the whole text and leave out their end. Known kinds
    may overlap each other; ``random`` spans overlap none of them. Null and empty
    texts have no spans. Other columns are ignored, and repeated ids give one row
    each.
    """
    schema = docs.select(F.col(id).alias("doc_id")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": s, "end": e} for s, k, e in find(t.as_py() or "", ratios)]
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, f"{schema.simpleString()[7:-1].replace(':', ' ')}, spans {SPANS}"
    )


def redacted(docs: DataFrame, ratios: np.ndarray, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret of ``text`` replaced by ``mark``.

    Overlapping spans become one mark. Null texts stay null.
    """

    def clean(value: str | None) -> str | None:
        spans = find(value, ratios) if value else []
        if not spans:
            return value
        parts, last = [], 0
        for start, _, end in spans:
            if start >= last:
                parts += [value[last:start], mark]
            last = max(last, end)
        return "".join([*parts, value[last:]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(scan, docs.schema)


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def base_spans(spans: Column) -> Column:
    """The spans of the known kinds alone."""
    return F.filter(spans, lambda s: s["kind"] != KINDS[3])


def spans_text(spans: Column) -> Column:
    """Spans as one text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
