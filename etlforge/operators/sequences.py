"""Ordered per-key scans that stay balanced when one key is huge.

A window partitioned by a key sends all of that key's rows to one task; if
one customer or order holds a third of the data, that task holds a third of
the data.  These operators split each key's rows into buckets of a column
that grows with the ordering (a month, an hour, a range of sequence numbers),
scan inside each (key, bucket) and then carry the state across buckets using
a per-bucket summary, which has one row per non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.session import saved


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right
    renamed = {c: f"__k_{i}" for i, c in enumerate(cols)}
    for c, tmp in renamed.items():
        r = r.withColumnRenamed(c, tmp)
    cond = None
    for c, tmp in renamed.items():
        term = left[c].eqNullSafe(r[tmp])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*renamed.values())


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket: Column, carry: Sequence[str] = (),
                 running_sums: Sequence[str] = ()) -> DataFrame:
    """Per key, in ``order``, add to every row:

    * ``seq``: 1-based position of the row within its key;
    * ``prev_<c>`` for each ``c`` in ``carry``: ``c`` of the previous row,
      NULL on the key's first row;
    * ``running_<s>`` for each ``s`` in ``running_sums``: the sum of non-null
      ``s`` over this and all earlier rows, NULL while all are NULL.

    ``order`` must be a total order within a key, and ``bucket`` must never
    decrease along it.
    """
    keys, order = list(keys), list(order)
    b = "__bucket"
    data = df.withColumn(b, bucket)
    w_local = Window.partitionBy(*keys, b).orderBy(*order)
    w_upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("__lpos", F.row_number().over(w_local))
    for c in carry:
        local = local.withColumn(f"__lprev_{c}", F.lag(c).over(w_local))
    for s in running_sums:
        local = local.withColumn(f"__lcum_{s}", F.sum(s).over(w_upto))

    order_key = F.struct(*[F.col(c) for c in order])
    summary = data.groupBy(*keys, b).agg(
        F.count(F.lit(1)).alias("__bn"),
        *[F.max_by(F.col(c), order_key).alias(f"__blast_{c}") for c in carry],
        *[F.sum(s).alias(f"__bsum_{s}") for s in running_sums],
    )
    w_b = Window.partitionBy(*keys).orderBy(b)
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__boff", F.coalesce(F.sum("__bn").over(w_before), F.lit(0)))
    for c in carry:
        summary = summary.withColumn(f"__bprev_{c}", F.lag(f"__blast_{c}").over(w_b))
    for s in running_sums:
        summary = summary.withColumn(f"__bcum_{s}", F.sum(f"__bsum_{s}").over(w_before))
    summary = summary.drop("__bn", *[f"__blast_{c}" for c in carry],
                           *[f"__bsum_{s}" for s in running_sums])

    out = _null_safe_join(local, summary, [*keys, b])
    first_in_bucket = F.col("__lpos") == 1
    out = out.withColumn("seq", (F.col("__boff") + F.col("__lpos")).cast("int"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col(f"__bprev_{c}"))
                             .otherwise(F.col(f"__lprev_{c}")))
    for s in running_sums:
        lc, bc = F.col(f"__lcum_{s}"), F.col(f"__bcum_{s}")
        out = out.withColumn(f"running_{s}", F.when(lc.isNull() & bc.isNull(), F.lit(None))
                             .otherwise(F.coalesce(lc, F.lit(0)) + F.coalesce(bc, F.lit(0))))
    helper = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helper)


def numbered(df: DataFrame, order: str, name: str, after: int = 0) -> DataFrame:
    """``df`` with the numbers after ``after`` in the column ``name``, without gaps, in the order of a column.

    Rows are dealt by ranges and numbered range by range; only the ranges'
    sizes are put together.  The rows are written once, so that a lost
    executor cannot number them anew.
    """
    ranged = (df.repartitionByRange(order).withColumn("__range", F.spark_partition_id())
              .withColumn("__place", F.row_number().over(Window.partitionBy("__range").orderBy(order))).transform(saved, "numbered-rows"))
    sizes = ranged.groupBy("__range").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))  # one row a range
    starts = sizes.select("__range", F.coalesce(before, F.lit(0)).alias("__before"))
    return ranged.join(F.broadcast(starts), "__range").select(
        (F.col("__before") + F.col("__place") + F.lit(after)).cast("long").alias(name), *df.columns)
