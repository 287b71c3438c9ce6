"""Group spelling variants: words one letter apart, of which one is far more common.

Vocabulary words that differ by one letter agree in one of their halves, so they
are compared only where they share a half. There the words are kept as bitsets,
one for each place and letter, with a bit for each word that has the letter in
that place. Reading a word letter by letter, a few operations on these bitsets
tell which of all the others match it so far without a difference, with one
letter replaced, or with one letter more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.blocks import dealt, map_blocks, written

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
BLOCK_WORDS = 2048


def corpus_words(docs: DataFrame, id: str = "doc_id", text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """One row per occurrence of a word in a text: ``doc_id`` and ``word``.

    Words are the longest runs of ``LETTERS`` with ``min_letters`` letters or more;
    only A to Z are lower-cased. Null and empty texts have none. Ids may repeat or be
    null. Other columns are ignored.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    words = docs.select(F.col(id).alias("doc_id"), F.explode(runs).alias("word"))
    # lower() would change letters beyond Z too, and translate() is slow, so each does its part.
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.length("word") == F.octet_length("word")
    return words.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())))


def _near(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words of ``length`` letters are one letter away from which words, as places in the list.

    All words have ``length`` letters or one more. The second of a pair has as many
    letters as the first, one of them replaced, or one letter more.
    """
    letters = np.array(words, f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    width = -(-len(words) // 64) * 64

    def bits(rows: np.ndarray) -> np.ndarray:
        wide = np.zeros((*rows.shape[:-1], width), bool)
        wide[..., : rows.shape[-1]] = rows
        return np.packbits(wide, axis=-1, bitorder="little").view(np.uint64)

    def index(place: int) -> np.ndarray:
        """The words that have each letter in this place."""
        return bits(codes[:, place] == np.arange(len(alphabet))[:, None])

    short = letters[:, length] == 0
    asked = np.flatnonzero(short)
    exact = np.full((len(asked), width // 64), ~np.uint64(0))
    replaced, longer = np.zeros_like(exact), np.zeros_like(exact)
    here = index(0)
    for place in range(length):
        ahead = index(place + 1)
        letter = codes[asked, place]
        longer = (longer | exact) & ahead[letter]
        match = here[letter]
        replaced = (replaced & match) | (exact & ~match)
        exact = exact & match
        here = ahead
    found = (replaced & bits(short)) | ((longer | exact) & bits(~short))
    first, second = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))
    return asked[first], second


def near_words(vocabulary: DataFrame) -> DataFrame:
    """The words one letter away from each ``word``: ``word``, ``near`` and the count ``near_n``, once each.

    Two words are near if one becomes the other by inserting, deleting or replacing
    one code point. ``vocabulary`` has distinct words of two letters or more and
    their counts ``n``.
    """
    buckets = max(1, vocabulary.count() // BLOCK_WORDS)
    # A pair is found under the length of its shorter word, by the half before or after the difference.
    halves = vocabulary.select(
        F.col("word").alias("id"), "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    ).withColumn("half", F.expr("explode(array('<' || left(id, length div 2), '>' || right(id, length - length div 2)))"))
    places = written(
        halves.select("id", "n", "length", F.xxhash64("length", F.pmod(F.xxhash64("half"), F.lit(buckets))).alias("group"))
        .distinct(),
        "halves",
    )
    sizes = written(
        places.groupBy("group").agg(F.count("*").alias("size"))
        .where("size > 1").select("group", "size"),
        "sizes",
    )

    def compare(block: pa.Table) -> list[dict[str, np.ndarray]]:
        words = block.column("id").to_pylist()
        first, second = _near(words, block.column("length")[0].as_py())
        words, counts = np.array(words, object), block.column("n").to_numpy()
        # Words of equal length find each other; a longer one is found by the shorter only.
        grown = np.array([len(w) for w in words[second]], np.int64) > np.array([len(w) for w in words[first]], np.int64)
        a, b = np.concatenate([first, second[grown]]), np.concatenate([second, first[grown]])
        return [{"word": words[a], "near": words[b], "near_n": counts[b]}] if len(a) else []

    members = dealt(places.join(sizes, "group"), BLOCK_WORDS)
    return map_blocks(members, compare, "word string, near string, near_n long").distinct()


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """One row per frequent word with the more common word that it is a variant of.

    ``words`` has a row per occurrence of a ``word``. Those of ``min_letters`` letters
    or more that occur ``min_count`` times or more (``n``) are compared. ``n_near``
    counts the words one letter away. ``form`` is the most common of them (the first
    in code-point order if several are), with its count ``form_n``, if it is
    ``ratio`` times as common as the word or more; else both are null. ``root`` is the
    word reached by following forms to the last, the word itself if it has none.
    Null words don't count. Other columns are ignored.
    """
    vocabulary = written(
        words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count),
        "vocabulary",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    found = written(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` through its ``form`` to the last one, its ``root``.

    Counts grow with every step, so there are no circles. Each pass doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = written(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots"
        )
