"""Spelling variants against a plain comparison of all words."""

import random

from adrank.llm import spelling


def one_letter_apart(a, b):
    """Whether inserting, deleting or replacing one letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    found = {}
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_letter_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
        found[word] = (n, len(near))
    rows = set()
    for word, (n, near) in found.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, near, counts.get(forms.get(word))))
    return rows


def test_variants_match_a_plain_comparison(spark):
    pick = random.Random(3)
    # Few letters, so that many words are near each other in every place.
    words = {"".join(pick.choices("abé", k=pick.choice([6, 6, 7, 7, 8, 9]))) for _ in range(700)}
    words |= {"x" * n for n in range(6, 12)} | {"x" * 300, "x" * 299 + "y"}
    counts = {w: pick.choice([5, 6, 25, 30, 150, 800]) for w in words}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [("abcdefg", 1)] * 4 + [("short", 1)] * 9 + [(None, 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"))
    assert {tuple(r) for r in found.collect()} == expected(counts)


def test_a_large_vocabulary_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 40)
    pick = random.Random(4)
    counts = {"".join(pick.choices("ab", k=pick.choice([8, 9]))): 5 for _ in range(400)}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = {(a, b, 5) for a in counts for b in counts if one_letter_apart(a, b)}
    found = spelling.near_words(vocabulary).collect()
    assert {tuple(r) for r in found} == pairs and len(found) == len(pairs)


def test_words_of_texts(spark):
    texts = ["Thousands×of ÉCOLES, abcde; ABCDEF" + "g" * 5000, None, "", "a1b2c3", "naïveté_naïveté"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling.corpus_words(docs).collect()]
    # The sign × lies between the letters À and ÿ and counts as one.
    assert found == [(0, "thousands×of"), (0, "Écoles"), (0, "abcdef" + "g" * 5000), (4, "naïveté"), (4, "naïveté")]


def test_an_empty_table_has_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
