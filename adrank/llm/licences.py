"""Licence notices in texts: a trained classifier, confirmed by templates.

Two logistic regressions over hashed words and word pairs do the work. The first
tells licences from ordinary text and runs over the whole corpus as a sum of
weights; the second names the family of what the first one found. They are trained
on notices of each family and on a bounded sample of the corpus's own sentences.
Every sentence is scored in overlapping windows of a few words, so a notice is
found wherever it stands in a text, and only the words around it are named.
The least probability of a licence is calibrated on sentences not trained on, which
are counted while the corpus is scored. A family is confirmed when the notice cites
one of its names, or when enough of the words and word pairs that tell licences
apart are that family's; otherwise the licence is unknown.

Everything here is built from DataFrame and Spark ML operations.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from adrank.llm.blocks import sampled, written

UNKNOWN = "unknown"
SAMPLE_TEXTS = 300
FALSE_ALARMS = 0.001
CONFIRMED_SHARE = 0.5
LEAST_SHARE = 0.2
# Probabilities that the bound is chosen from, ever closer to 1.
BOUNDS = [1 - 0.5 * 10 ** (-i / 12) for i in range(73)]
SLOTS = 1 << 12
WINDOW = 8
STEP = 2
# Words kept after the last known pair: the name of a licence that isn't listed may stand there.
NAME_WORDS = 3

# Names under which notices cite each family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause license"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL version 3", "GPL-3.0 license"],
    "lgpl": ["GNU Lesser General Public License, version 3", "GNU LGPL version 2.1", "LGPL-2.1 license"],
    "mit": ["MIT License", "MIT license terms", "Expat MIT License"],
    "mpl": ["Mozilla Public License, version 2.0", "MPL 2.0", "Mozilla Public License 2.0"],
}

# Sentences that notices are made of, around a licence's name.
PHRASES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under {}.",
    "This file is distributed under the terms of the {}.",
    "This program is free software; you can redistribute it under the terms of the {}.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "The contents of this file are subject to the {}.",
    "You may not use this file except in compliance with the {}.",
    "License: {}",
]

# Sentences of the licences themselves that name no licence.
SENTENCES = {
    "apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."
    ],
    "gpl": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ],
}


class Model(NamedTuple):
    """Weights by slot and bias of the first regression, the second one, and hashes of the texts trained on."""

    weights: list[float]
    bias: float
    families: LogisticRegressionModel
    trained: list[int]


def _notices() -> list[tuple[str, str]]:
    named = [(f, p.format(name)) for f, names in NAMES.items() for name, p in product(names, PHRASES)]
    return named + [(f, s) for f, own in SENTENCES.items() for s in own]


def _words(text: Column) -> Column:
    """Words in lower case; punctuation parts them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Each word with the one after it, as texts; the last word stands alone."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.concat_ws(" ", words[i], F.get(words, i + 1)))


def _terms(words: Column) -> Column:
    """Single words and word pairs as texts."""
    return F.concat(words, _pairs(words))


def _slots(words: Column, i: Column) -> tuple[Column, Column]:
    """Slots of the word at a place and of the pair that starts there."""
    return (
        F.pmod(F.xxhash64(words[i]), F.lit(SLOTS)).cast("int"),
        F.pmod(F.xxhash64(words[i], F.lit(1), F.get(words, i + 1)), F.lit(SLOTS)).cast("int"),
    )


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="slots", outputCol="features", numFeatures=2 * SLOTS).transform(rows)


def _features(pieces: DataFrame) -> DataFrame:
    """Add ``features``, how often each slot occurs in ``words``."""
    slots = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array(*_slots(F.col("words"), i)).cast("array<string>")
        )
    )
    return _hashed(pieces.withColumn("slots", slots))


def _starts(words: Column) -> Column:
    """Places from 1 at which windows start; the last window reaches the end."""
    return F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW + STEP, F.lit(1)), F.lit(STEP))


def _chances(words: Column, weights: list[float], bias: float) -> Column:
    """Probability of a licence in each window: the logistic function of its summed weights."""
    table = F.lit(weights)

    def scores(words):
        def score(i):
            one, pair = _slots(words, i)
            return table[one] + table[pair]

        return F.transform(F.sequence(F.lit(0), F.size(words) - 1), score)

    def windows(scores):
        return F.transform(
            _starts(scores),
            lambda at: 1 / (1 + F.exp(-F.aggregate(F.slice(scores, at, WINDOW), F.lit(bias), lambda total, x: total + x))),
        )

    # One-element arrays bind the words and their scores, which would otherwise be computed for each use.
    return F.transform(F.transform(F.array(words), scores), windows)[0]


def _runs(chances: Column, least: float) -> Column:
    """First and last window of each run of overlapping windows that reach the bound."""
    hits = F.filter(F.transform(chances, lambda c, i: F.when(c >= least, i)), lambda i: i.isNotNull())

    def add(runs, i):
        last = F.get(runs, F.size(runs) - 1)
        joined = F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(F.struct(last["first"].alias("first"), i.alias("last"))))
        apart = F.concat(runs, F.array(F.struct(i.alias("first"), i.alias("last"))))
        return F.when((F.size(runs) > 0) & ((i - last["last"]) * STEP < WINDOW), joined).otherwise(apart)

    return F.aggregate(hits, F.array().cast("array<struct<first: int, last: int>>"), add)


def _trimmed(words: Column, pairs: Column) -> Column:
    """The words from the first known pair to a few after the last one; none without a pair."""
    known = F.transform(_pairs(words), lambda p: F.array_contains(pairs, p))
    first = F.array_position(known, True).cast("int")
    last = F.size(words) - F.array_position(F.reverse(known), True).cast("int") + 2
    return F.when(first > 0, F.slice(words, first, last + NAME_WORDS - first + 1))


def _sentences(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Sentences with words: ``doc_id``, ``line`` (from 0) and ``sentence``. They end with their line."""
    return (
        docs.select(F.col(id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "paragraph"))
        .select("doc_id", "line", F.explode(F.split("paragraph", r"(?<=[.!?;])\s+")).alias("sentence"))
        .where(F.col("sentence").rlike(r"[\p{L}\p{N}]"))
    )


def _ordinary(sentence: Column) -> Column:
    """Whether a sentence neither names a listed licence nor has a word that licences use."""
    names = {r"[^\p{L}\p{M}\p{N}]+".join(re.findall(r"\w+", n.lower())) for own in NAMES.values() for n in own}
    return ~F.lower(sentence).rlike("licen[cs]e|warrant|redistribut|\\b(?:" + "|".join(sorted(names)) + ")\\b")


def _listed(spark: SparkSession, rows: list[tuple[str, str]], first: str, second: str) -> DataFrame:
    """A small table from literals."""
    structs = [F.struct(F.lit(a).alias(first), F.lit(b).alias(second)) for a, b in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _template_terms(spark: SparkSession) -> DataFrame:
    """Each family's word pairs and words (``template``), and what these say for the family (``weights``).

    A term counts by the number of families that use it, and not at all if most do.
    """
    terms = (
        _listed(spark, _notices(), "family", "notice")
        .select("family", _words(F.col("notice")).alias("words"))
        .select("family", F.explode(_terms(F.col("words"))).alias("term"))
        .distinct()
    )
    users = terms.groupBy("term").agg(F.count("*").alias("users"))
    weight = F.when(F.col("users") <= len(NAMES) / 2, 1 / F.col("users")).otherwise(0.0)
    return (
        terms.join(users, "term")
        .groupBy("family")
        .agg(F.collect_list("term").alias("template"), F.collect_list(weight).alias("each"))
        .select("family", "template", F.map_from_arrays("template", "each").alias("weights"))
    )


def _cites(notice: Column, family: Column) -> Column:
    """Whether a notice's words hold one of the family's names as a whole."""
    names = {f: "|".join(" ".join(re.findall(r"\w+", n.lower())) for n in own) for f, own in NAMES.items()}
    return reduce(lambda a, b: a | b, [(family == f) & notice.rlike(f"\\b({n})\\b") for f, n in names.items()])


def _known_pairs() -> list[str]:
    """Word pairs of all notices."""
    found = set()
    for _, notice in _notices():
        words = re.findall(r"[^\W_]+", notice.lower())
        found.update(map(" ".join, zip(words, words[1:])))
    return sorted(found)


def train(docs: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Fit the classifier on the notices and the sentences of at most half of ``sample_texts`` texts.

    Sentences that cite a licence are left out of the ordinary class.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    sample = sampled(texts, ["text"], sample_texts).where("sample_order % 2 = 0")
    ordinary = written(
        _sentences(sample, "sample_order", "text")
        .where(_ordinary(F.col("sentence")))
        .select("doc_id", _words(F.col("sentence")).alias("words"))
        .select(
            "doc_id",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(WINDOW)), lambda at: F.slice("words", at, WINDOW))
            ).alias("words"),
        ),
        "ordinary-sentences",
    )
    notices = _listed(spark, _notices(), "family", "notice")
    number = F.array_position(F.array(*map(F.lit, sorted(NAMES))), F.col("family")) - 1
    whole = notices.select("notice", number.cast("double").alias("family"), _words(F.col("notice")).alias("words"))
    # Long notices are met in windows. Those of a named notice count where they hold more than common words.
    parts = whole.select(
        "notice", F.explode(F.transform(_starts(F.col("words")), lambda at: F.slice("words", at, WINDOW))).alias("words")
    ).where(F.col("notice").isin(sum(SENTENCES.values(), [])) | ~_ordinary(F.array_join("words", " ")))
    known = (
        whole.select("words", F.lit(1.0).alias("label"), "family")
        .unionByName(parts.select("words", F.lit(1.0).alias("label")), allowMissingColumns=True)
        .unionByName(ordinary.select("words", F.lit(0.0).alias("label")), allowMissingColumns=True)
    )
    # The training set is bounded, and one small partition spares a shuffle of gradients per step.
    known = written(_features(known).select("label", "family", "features").coalesce(1), "licence-training")
    first = LogisticRegression(maxIter=40, regParam=1e-4).fit(known)
    families = LogisticRegression(labelCol="family", maxIter=20, regParam=1e-4, family="multinomial").fit(
        known.where("family is not null")
    )
    # One row per slot shows which coefficient belongs to it.
    single = _hashed(spark.range(SLOTS).select("id", F.array(F.col("id").cast("string")).alias("slots")))
    coefficients = first.coefficients.toArray()
    weights = [float(coefficients[r["features"].indices[0]]) for r in single.orderBy("id").select("features").collect()]
    # At most as many as the sample has texts.
    trained = [r["doc_id"] for r in ordinary.select("doc_id").distinct().collect()]
    return Model(weights, first.intercept, families, trained)


def _scored(docs: DataFrame, model: Model, id: str, text: str, false_alarms: float) -> tuple[DataFrame, float]:
    """Score every sentence once: those that may hold a notice, and the least probability of one.

    About the share ``false_alarms`` of the ordinary sentences outside the training
    texts reaches that probability. They are counted by bounds while the table is written.
    """
    keyed = docs.select(F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text")).alias("key"), F.col(text).alias("text"))
    rows = (
        _sentences(keyed, "key", "text")
        .withColumn("words", _words(F.col("sentence")))
        .withColumn("chances", _chances(F.col("words"), model.weights, model.bias))
        .withColumn("chance", F.array_max("chances"))
    )
    ordinary = (F.col("chance") >= BOUNDS[0]) & _ordinary(F.col("sentence")) & ~F.col("doc_id.text").isin(model.trained)
    place = F.when(ordinary, F.floor(-12 * F.log10((1 - F.col("chance")) * 2)))
    counts = Observation()
    counted = rows.withColumn("place", place).observe(
        counts, F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("place") >= i).alias(f"n{i}") for i in range(len(BOUNDS))]
    )
    likely = counted.where(F.col("chance") >= BOUNDS[0])
    found = written(likely.select(F.col("doc_id.id").alias("doc_id"), "line", "words", "chances"), "likely-notices")
    allowed = false_alarms * counts.get["all"]
    return found, next((b for i, b in enumerate(BOUNDS) if counts.get[f"n{i}"] <= allowed), BOUNDS[-1])


def licence_notices(
    docs: DataFrame,
    model: Model,
    id: str = "doc_id",
    text: str = "text",
    confirmed_share: float = CONFIRMED_SHARE,
    least_share: float = LEAST_SHARE,
    false_alarms: float = FALSE_ALARMS,
) -> DataFrame:
    """One row per licence notice, wherever it stands in a line.

    Columns are ``doc_id``, ``line`` (from 0), ``family``, ``probability``,
    ``template_share``, the share of the notice's words and word pairs that the
    family's notices hold, and ``notice``, its words in lower case. A sentence has
    several rows where ordinary words part its notices. Words whose share is below
    ``least_share`` state no licence. A licence is ``unknown`` if it cites no name of the
    likeliest family, and less than ``confirmed_share`` of what tells licences apart speaks for it.
    About the share ``false_alarms`` of ordinary sentences may pass for notices. Texts without a notice, null and empty ones have no rows; repeated
    rows are reported each. Other columns are ignored.
    """
    pairs = F.array(*map(F.lit, _known_pairs()))
    likely, least = _scored(docs, model, id, text, false_alarms)
    found = (
        likely.withColumn("runs", _runs(F.col("chances"), F.lit(least)))
        .where(F.size("runs") > 0)
        .select("doc_id", "line", "words", F.explode("runs").alias("run"))
        .withColumn(
            "words",
            F.slice("words", F.col("run.first") * STEP + 1, (F.col("run.last") - F.col("run.first")) * STEP + WINDOW),
        )
        .select("doc_id", "line", _trimmed(F.col("words"), pairs).alias("words"))
        .where("words is not null")
        .withColumn("chance", F.array_max(_chances(F.col("words"), model.weights, model.bias)))
        .where(F.col("chance") >= least)
    )
    named = model.families.transform(_features(found)).select(
        "doc_id",
        "line",
        F.col("chance").alias("probability"),
        F.array_join("words", " ").alias("notice"),
        _terms(F.col("words")).alias("terms"),
        F.array(*map(F.lit, sorted(NAMES)))[F.col("prediction").cast("int")].alias("likely"),
    )
    # One row for each of the families listed above.
    templates = F.broadcast(_template_terms(docs.sparkSession))
    terms = F.array_distinct("terms")
    share = F.size(F.array_intersect("terms", "template")) / F.size(terms)
    agreeing = F.aggregate(terms, F.lit(0.0), lambda total, term: total + F.coalesce(F.col("weights")[term], F.lit(0.0)))
    differing = F.size(F.array_except("terms", "template"))
    confirmed = _cites(F.col("notice"), F.col("likely")) | (F.try_divide(agreeing, agreeing + differing) >= confirmed_share)
    return (
        named.join(templates, F.col("likely") == F.col("family"))
        .withColumn("template_share", share)
        .where(F.col("template_share") >= least_share)
        .select(
            "doc_id",
            "line",
            F.when(confirmed, F.col("likely")).otherwise(UNKNOWN).alias("family"),
            "probability",
            "template_share",
            "notice",
        )
    )
