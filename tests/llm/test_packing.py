"""Packing: ids as the tokenizer gives them, whole documents back, and few sequences."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adrank.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_come_back_whole(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choices(["Ab,c's", "naïve", "12 x", "été\n", "(un)known"], k=pick.randint(1, 80))) for _ in range(60)]
    rows = [(i, t, 7, 8) for i, t in enumerate([*texts, None, "", " \t\n", "<|endoftext|>", "x" * 3000])]
    rows += [(1, texts[1], 7, 8), (None, texts[2], 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids int").repartition(3)
    found = packing.packed(packing.token_pieces(docs, TOKENIZER, size=64), 64).toPandas()

    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows[:-2]}
    for doc_id, pieces in found.dropna(subset="doc_id").groupby("doc_id"):
        if doc_id == 1:
            assert len(pieces) == 2 * -(-len(expected[1]) // 64)  # a repeated row is a document of its own
            continue
        pieces = pieces.sort_values("piece")
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == expected[doc_id]
        assert (pieces["length"] == [len(ids) // 4 for ids in pieces["ids"]]).all()
        assert (pieces["start"] == 64 * pieces["piece"]).all() and (pieces["length"][:-1] == 64).all()
    assert found["doc_id"].isna().sum() == -(-len(expected[2]) // 64)

    found = found.sort_values(["sequence_id", "offset"])
    by_sequence = found.groupby("sequence_id")["length"]
    assert (by_sequence.cumsum() - found["length"] == found["offset"]).all() and by_sequence.sum().max() <= 64


def test_sequences_join_their_pieces(spark):
    docs = spark.createDataFrame([(i, "a b c " * i) for i in range(40)], "doc_id long, text string")
    pieces = packing.packed(packing.token_pieces(docs, TOKENIZER, size=50), 50)
    joined = packing.sequences(pieces).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(3 * i + 1 for i in range(40))
    assert all(sum(r.lengths) == len(r.ids) // 4 <= 50 for r in joined)


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(packing.token_pieces(docs, TOKENIZER)).count() == 0


def test_the_smallest_piece_gives_way_to_two():
    # Greedily, 6 + 3 leaves 1 of 10 free; 2 + 2 in place of the 3 fills it.
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    plan = packing.packing_plan(counts)
    sequence, offset = plan.places(np.array([6, 2, 2, 3]), np.array([0, 0, 1, 0]))
    assert sequence.tolist() == [0, 0, 0, 1] and sorted(offset[:3]) == [0, 6, 8]


@pytest.mark.parametrize("seed", range(4))
def test_plans_place_every_piece_once(seed):
    pick = np.random.default_rng(seed)
    lengths = np.sort(np.minimum(pick.geometric(0.02 * (seed + 1), 5000), 256))
    number = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
    sequence, offset = packing.packing_plan(np.bincount(lengths, minlength=257)).places(lengths, number)
    order = np.lexsort([offset, sequence])
    ends = (offset + lengths)[order]
    first = np.diff(sequence[order], prepend=-1) > 0
    assert (offset[order][first] == 0).all() and (offset[order][~first] == ends[:-1][~first[1:]]).all()
    assert ends.max() <= 256
    assert len(np.unique(sequence)) <= -(-lengths.sum() // 256) + 1
