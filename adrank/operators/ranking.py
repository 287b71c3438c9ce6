"""Ranking within groups: top-k lists, single winners and ties at the maximum.

Ties always go to the smaller tie-break value in binary (byte) order, so the
result does not depend on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tie_break: str,
    name: str = "ranking",
) -> DataFrame:
    """Number rows from 1 within each group by descending score, never sharing a rank."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(tie_break).asc())
    return df.withColumn(name, F.row_number().over(order))


def top_k_within(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tie_break: str,
    k: int,
    name: str = "ranking",
) -> DataFrame:
    """Keep ranks 1 to ``k`` within each group, or fewer rows where a group is smaller.

    ``row_number`` compared with a literal lets Spark add a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most ``k``
    rows per group: a group holding a third of the data costs no more to
    move than any other.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return rank_within(df, group, score, tie_break, name).where(F.col(name) <= F.lit(k))


def best_within(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tie_break: str,
) -> DataFrame:
    """One row per group: the highest score, ties to the smallest tie-break value.

    Written as one aggregate of ``min(struct(-score, tie_break))``, which
    combines partially inside each task, with no join back to the group maximum.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(tie_break).alias("tie")))
    return df.groupBy(*group).agg(best.alias("_best")).select(
        *group,
        F.col("_best.tie").alias(tie_break),
        (-F.col("_best.neg")).alias(score),
    )


def rows_at_group_max(df: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Keep every row whose score equals its group's maximum, ties included.

    The maximum is a partial aggregate (one row per group) joined back on the
    group key, rather than a window that would gather a whole group, however
    large, into one task.
    """
    maxima = df.groupBy(*group).agg(F.max(score).alias("_max"))
    return (
        df.join(maxima, list(group), "inner")
        .where(F.col(score) == F.col("_max"))
        .drop("_max")
    )
