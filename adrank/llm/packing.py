"""Pack tokenized documents into sequences of a fixed size with little room to spare.

Documents are cut only where they exceed a sequence. How the pieces fit together
depends on their lengths alone, and there are only as many lengths as a sequence
has tokens. So the packing is planned once per combination of lengths, from the
number of pieces of each length, and every piece then looks its place up. The
plan stays this small however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from adrank.llm.blocks import written
from adrank.llm.words import slices

SEQUENCE_TOKENS = 4096
END_ID = 1
REMEMBERED_WORDS = 600_000
SLICE_BYTES = 1 << 21


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space.

    The ids of a text are then those of its words in turn, so each distinct word
    is encoded once and remembered. Names of special tokens inside a text are
    ordinary text.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        found = [self._recent.get(w) or self._older.get(w) for w in words]
        new = [w for w, ids in zip(words, found) if ids is None]
        if new:
            # One call for all words stays in this thread; a batch would start more beside other tasks.
            encoded = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            data = np.array(encoded.ids, "<u4").tobytes()
            ends = 4 * np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(new)))
            fresh = iter([data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())])
            found = [next(fresh) if ids is None else ids for ids in found]
        if len(self._recent) + len(words) > REMEMBERED_WORDS:
            self._recent, self._older = {}, self._recent
        self._recent.update(zip(words, found))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        known = self._ids_of(words.dictionary.to_pylist())
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        starts = np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        lengths = sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(ends[-1]) + np.repeat(starts[word] - ends[:-1], lengths)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return np.frombuffer(b"".join(known), "<u4")[places], np.diff(ends[bounds])


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python process, so later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id: str = "doc_id",
    text: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    A document is its token ids followed by ``end_id``, cut into pieces of ``size``
    ids; the last may be shorter. ``ids`` holds them as little-endian unsigned 32-bit
    integers, ``piece`` counts from 0, and ``start`` counts the document's ids before
    it. Null and empty texts have the end id only. Rows count singly: repeated rows and
    ids, and rows with a null id, are documents of their own. Other columns are ignored.

    The driver reads the tokenizer's file and sends it to the tasks. It must drop
    white space, so that no id spans two words.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, counts = encoder.encode(pc.fill_null(part.column("text"), ""))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                pieces = -(-counts // size)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(counts[doc] - piece * size, size)
                ends = np.cumsum(length) * 4
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(doc)),
                        "piece": piece.astype(np.int32),
                        "start": piece * size,
                        "length": length,
                        "ids": pa.array([data[e - 4 * n : e] for e, n in zip(ends.tolist(), length.tolist())], pa.binary()),
                    }
                )

    texts = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    schema = texts.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long")
    return texts.mapInArrow(cut, schema.add("ids", "binary"))


class Plan(NamedTuple):
    """Where the pieces of each length go, in the order of their numbers.

    Entry ``i`` covers pieces of one length: from number ``first[i]`` on, each of a run
    of sequences that begins with ``sequence[i]`` takes ``per[i]`` of them at ``offset[i]``.
    """

    length: np.ndarray
    first: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of the pieces with these lengths and numbers."""
        entry = np.searchsorted(_key(self.length, self.first), _key(length, number), "right") - 1
        nth, slot = np.divmod(number - self.first[entry], self.per[entry])
        return self.sequence[entry] + nth, self.offset[entry] + slot * length


def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Length and number in one integer; there may be 2^48 pieces of one length."""
    return (length << 48) | number


def _best_two(free: np.ndarray, room: int) -> tuple[int, int]:
    """The two free lengths with the largest sum within ``room``; zeros if there are none."""
    lengths = np.flatnonzero(free[:room])
    if not len(lengths):
        return 0, 0
    longest = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    partner = longest[np.minimum(room - lengths, lengths - (free[lengths] < 2))]
    best = np.where(partner > 0, lengths + partner, 0).argmax()
    return (int(lengths[best]), int(partner[best])) if partner[best] else (0, 0)


def packing_plan(counts: np.ndarray) -> Plan:
    """Plan sequences of ``len(counts) - 1`` tokens for ``counts[n]`` pieces of each length ``n``.

    A sequence is filled greedily, longest piece first. If room is left, its smallest
    piece gives way to the two unpacked pieces that fill the widened gap best, where
    these fill more of it. The same combination is then repeated while its pieces last.
    """
    size = len(counts) - 1
    left = counts.astype(np.int64)
    taken = np.zeros_like(left)
    entries = []
    sequence = 0
    while left.any():
        longest = np.maximum.accumulate(np.where(left > 0, np.arange(size + 1), 0))
        used: dict[int, int] = {}
        gap, length = size, int(longest[size])
        while length:
            used[length] = min(gap // length, int(left[length]))
            gap -= used[length] * length
            length = int(longest[min(gap, length - 1)])
        if gap:
            smallest = min(used)
            free = left.copy()
            free[list(used)] -= list(used.values())
            pair = _best_two(free, gap + smallest)
            if sum(pair) > smallest:
                used[smallest] -= 1
                for length in pair:
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        repeats = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            entries.append((length, taken[length], n, sequence, offset))
            offset += n * length
            taken[length] += n * repeats
            left[length] -= n * repeats
        sequence += repeats
    columns = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return Plan(*columns)


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset`` in sequences of ``size`` tokens at most.

    ``length`` holds a piece's tokens, from 1 to ``size``. The pieces of a sequence
    follow each other from offset 0 without gaps. All columns stay, those called
    ``sequence_id`` or ``offset`` excepted. An empty table stays empty.
    """
    # Pieces of one length are numbered task by task, so even a length that most pieces have is spread out.
    pieces = written(
        pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces"
    ).withColumn("_task", F.shiftright("_row", 33))
    found = written(pieces.groupBy("length", "_task").agg(F.count("*").alias("_count")), "lengths")
    counts = np.zeros(size + 1, np.int64)
    for length, count in found.groupBy("length").agg(F.sum("_count")).collect():
        counts[length] = count
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.places(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = found.select(
        "length", "_task", F.expr("sum(_count) over (partition by length order by _task) - _count").alias("_before")
    )
    number = F.expr("row_number() over (partition by length, _task order by _row) - 1 + _before")
    numbered = pieces.join(before, ["length", "_task"]).withColumn("_number", number)
    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*[c for c in pieces.columns if c not in ("_row", "_task")], "_place.*")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence, in the form of the pieces' ``ids``, and the pieces' lengths in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda all, ids: F.concat(all, ids))
    return packed_pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"), F.col("parts.length").alias("lengths")
    )
