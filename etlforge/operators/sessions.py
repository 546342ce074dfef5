"""Gap-based sessions: a new session starts after a pause longer than a gap.

Rows are first cut into fixed time buckets per key and sessionised inside
each (key, bucket); the resulting segments, at most a few per bucket, are
then joined across bucket edges.  A key with a third of all rows is spread
over its buckets instead of landing in one task.  Narrow buckets bound what
one task holds of a busy key; the price is more segment rows for keys with
sparse activity, which the second, much narrower pass absorbs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.functions.time import MICROS_PER_MINUTE


def gap_sessions(df: DataFrame, key: str, ts: str, gap_micros: int,
                 counts: Mapping[str, Column] | None = None,
                 bucket_micros: int = 5 * MICROS_PER_MINUTE,
                 copies_share: str | None = None) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``,
    ``n_rows`` and, for each ``name: condition`` in ``counts``, the number of
    rows where the condition is true.

    A pause of exactly ``gap_micros`` continues a session; longer starts one.

    With ``copies_share`` naming an id column whose equal values mark
    identical copies, each copy is counted once.  Copies share key and time,
    so they meet in the same window partition next to each other; skipping
    them there saves a separate shuffle to deduplicate.
    """
    counts = dict(counts or {})
    us = F.unix_micros(F.col(ts))
    rows = df.select(
        F.col(key), F.col(ts), us.alias("__us"),
        (us - F.pmod(us, F.lit(bucket_micros))).alias("__bucket"),
        (F.col(copies_share) if copies_share else F.lit(None)).alias("__id"),
        *[F.when(cond, 1).otherwise(0).alias(f"__c_{name}") for name, cond in counts.items()])

    w = Window.partitionBy(key, "__bucket").orderBy("__us", "__id")
    prev = F.lag("__us").over(w)
    rows = rows.withColumn("__new", F.when(prev.isNull() | (F.col("__us") - prev > gap_micros), 1)
                           .otherwise(0))
    if copies_share:
        is_copy = F.coalesce((F.lag("__id").over(w) == F.col("__id")) & (prev == F.col("__us")),
                             F.lit(False))
        rows = rows.withColumn("__one", F.when(is_copy, 0).otherwise(1))
    else:
        rows = rows.withColumn("__one", F.lit(1))
    rows = rows.withColumn("__seg", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segments = rows.groupBy(key, "__bucket", "__seg").agg(
        F.min("__us").alias("__start"), F.max("__us").alias("__end"),
        F.sum("__one").alias("n_rows"),
        *[F.sum(F.col(f"__c_{name}") * F.col("__one")).alias(name) for name in counts])

    w2 = Window.partitionBy(key).orderBy("__start")
    prev_end = F.lag("__end").over(w2)
    segments = segments.withColumn(
        "__new", F.when(prev_end.isNull() | (F.col("__start") - prev_end > gap_micros), 1)
        .otherwise(0))
    segments = segments.withColumn("__sid", F.sum("__new").over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return segments.groupBy(key, "__sid").agg(
        F.timestamp_micros(F.min("__start")).alias("session_start"),
        F.timestamp_micros(F.max("__end")).alias("session_end"),
        F.sum("n_rows").alias("n_rows"),
        *[F.sum(name).alias(name) for name in counts],
    ).drop("__sid")
