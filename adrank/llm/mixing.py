"""Mix sources to target weights under a token budget.

The budget flows down a tree of domains, languages and sources by weight. A node
that can't use its share, even when its texts are repeated for several epochs,
leaves the rest to its siblings, and only what no sibling can take goes to its
parent's siblings. Each source's share is a prefix of its token stream: epochs
follow one another, each in a random order of its own, fixed by the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adrank.llm.blocks import written

REST = "*"
MAX_EPOCHS = 4
BUCKET_BITS = 16

Level = tuple[Column, dict[str, float]]


def _path(levels: list[Level]) -> Column:
    """A row's leaf: its value at each level, or the rest where the value isn't declared."""
    return F.array(
        *[F.when(value.isin([n for n in names if n != REST]), value).otherwise(REST) for value, names in levels]
    )


def shares(amount: float, weights: list[float], room: list[float]) -> list[float]:
    """Split an amount by weight; what exceeds a member's room goes to the others."""
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while open_ and amount > 1e-6:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if amount * weights[i] / total >= room[i]]
        if not full:
            for i in open_:
                given[i] = amount * weights[i] / total
            break
        for i in full:
            given[i] = room[i]
        amount -= sum(room[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return given


def budgets(
    tokens: dict[tuple[str, ...], int], weights: list[dict[str, float]], budget: float, max_epochs: int = MAX_EPOCHS
) -> dict[tuple[str, ...], float]:
    """Each leaf's tokens to take, from the tokens it has."""

    def usable(paths):
        return [p for p in paths if all(names.get(n, 0) > 0 for n, names in zip(p, weights))]

    def divide(paths, depth, amount):
        if depth == len(weights):
            return {paths[0]: amount}
        children: dict[str, list] = {}
        for path in paths:
            children.setdefault(path[depth], []).append(path)
        room = [max_epochs * sum(tokens[p] for p in own) for own in children.values()]
        given = shares(amount, [weights[depth][n] for n in children], room)
        return {p: x for own, part in zip(children.values(), given) for p, x in divide(own, depth + 1, part).items()}

    paths = sorted(usable(tokens))
    return divide(paths, 0, min(budget, max_epochs * sum(tokens[p] for p in paths))) if paths else {}


def mixed(
    docs: DataFrame,
    levels: list[Level],
    budget: float | None = None,
    id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """The selected rows of ``docs``, once per epoch that takes them, with ``mix_epoch``.

    ``levels`` gives, from the root down, a column of ``docs`` and its names'
    weights; ``"*"`` stands for every other value and null, which have no share
    without it. The declared names bound the number of leaves, and only the
    leaves' token totals reach the driver. ``budget`` counts blank-separated
    words and is the corpus's own total unless given. A document is taken when
    its epoch's order reaches it before the share is used up, so a leaf exceeds
    its share by less than one document; rows that repeat an id enter together.
    Null and empty texts hold no tokens and come with whole epochs, or with the
    part of one that reaches them. An existing ``mix_epoch`` column is replaced.
    """
    docs = docs.drop("mix_epoch")
    weights = [names for _, names in levels]
    counted = written(
        docs.select(
            _path(levels).alias("path"),
            F.col(id).cast("string").alias("key"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        ),
        "token-counts",
    )
    have = {tuple(r["path"]): r["n"] for r in counted.groupBy("path").agg(F.sum("tokens").alias("n")).collect()}
    plan = budgets(have, weights, sum(have.values()) if budget is None else budget, max_epochs)
    taken = []
    for path, share in plan.items():
        whole = min(int(share // have[path]), max_epochs) if have[path] else 1
        rest = share - whole * have[path] if whole < max_epochs else 0
        taken.append((list(path), whole, float(rest if rest > 1e-6 else 0)))
    spark = docs.sparkSession
    leaves = spark.createDataFrame(taken, "path array<string>, whole int, rest double")

    def order(key: Column) -> Column:
        return F.xxhash64(key, F.lit(seed), F.col("whole"))

    # The part of the last epoch: first the range of the order in which the share ends, then the place in it.
    last = counted.join(F.broadcast(leaves.where("rest > 0")), "path").select(
        "path", "rest", "tokens", order(F.col("key")).alias("place")
    )
    last = last.withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS))
    ends = (
        last.groupBy("path", "rest", "bucket")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.expr("sum(tokens) over (partition by path order by bucket) - tokens"))
        .where("before < rest")
        .groupBy("path")
        .agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("end"))
        .select("path", "end.*")
    )
    cuts = (
        last.join(F.broadcast(ends), ["path", "bucket"])
        .groupBy("path", "rest", "before", "place")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("reached", F.expr("before + sum(tokens) over (partition by path order by place) - tokens"))
        .where("reached < rest")
        .groupBy("path")
        .agg(F.max("place").alias("cut"))
    )
    # One row per declared leaf, so the table is as small as the declaration.
    leaves = leaves.join(written(cuts, "cuts"), "path", "left").select(
        F.col("path").alias("mix_path"), F.col("whole"), F.col("cut")
    )
    chosen = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _path(levels).alias("path"), docs[id].cast("string").alias("key"))
    epochs = F.col("whole") + F.coalesce((order(F.col("key")) <= F.col("cut")).cast("int"), F.lit(0))
    return (
        chosen.join(F.broadcast(leaves), F.col("path") == F.col("mix_path"))
        .withColumn("epochs", epochs)
        .where("epochs > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
        .select("row.*", F.col("epoch").alias("mix_epoch"))
    )
