"""Exact quantiles and modes per group without gathering a group into one task.

A mergeable sketch first narrows each group down to a short range of values
that surely holds the wanted rank.  Rows below that range are only counted;
the few inside are counted value by value, and their running totals give the
exact answer.  Hot groups and hot values thus cost a row per partition.
Everything is one lazy plan that reads its input twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is at most 1 / ACCURACY; the range reaches ten times as far.
ACCURACY = 10_000
MARGIN = 10 / ACCURACY


def same_group(left: str, right: str, groups: Sequence[str]) -> Column:
    """Whether two rows belong to the same group; NULL keys are equal."""
    cond = F.lit(True)
    for g in groups:
        cond = cond & F.col(f"{left}.`{g}`").eqNullSafe(F.col(f"{right}.`{g}`"))
    return cond


def exact_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float, name: str) -> DataFrame:
    """``groups`` + ``name``: the ``q`` quantile of the non-null numbers in ``value``.

    It is interpolated between the two nearest ranks, as SQL's
    ``percentile_cont`` does.  A group without values has no row.
    """
    keys = [F.col(f"`{g}`") for g in groups]
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).where("__v IS NOT NULL")
    near = F.percentile_approx("__v", [max(q - MARGIN, 0.0), min(q + MARGIN, 1.0)], ACCURACY)
    ranges = rows.groupBy(*keys).agg(F.count("*").alias("__n"), near.alias("__near"))
    found = rows.alias("r").join(ranges.alias("g"), same_group("r", "g", groups)).where(F.col("__v") <= F.col("__near")[1])
    # NULL stands for all values below the range, and comes first
    inside = F.when(F.col("__v") >= F.col("__near")[0], F.col("__v"))
    counts = (found.groupBy(*[F.col(f"r.`{g}`") for g in groups], "__n", inside.alias("__v")).agg(F.count("*").alias("__c")))
    up_to = F.sum("__c").over(Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.lit(q) * (F.col("__n") - 1)
    at = lambda rank: F.max(F.when((rank < F.col("__up_to")) & (rank >= F.col("__up_to") - F.col("__c")), F.col("__v")))
    picked = (counts.withColumns({"__up_to": up_to, "__place": place}).groupBy(*keys)
              .agg(at(F.floor("__place")).alias("__low"), at(F.ceil("__place")).alias("__high"), F.first("__place").alias("__place")))
    share = F.col("__place") - F.floor("__place")
    return picked.select(*keys, (F.col("__low") + (F.col("__high") - F.col("__low")) * share).alias(name))


def most_frequent(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """``groups`` + ``name``: the most frequent non-null ``value``, of equally frequent ones the greatest."""
    keys = [F.col(f"`{g}`") for g in groups]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(F.count("*").alias("__c"))
    return counts.groupBy(*keys).agg(F.max(F.struct("__c", "__v"))["__v"].alias(name))
