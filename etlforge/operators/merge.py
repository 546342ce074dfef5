"""Merging a change feed into a snapshot table.

For each key the change with the greatest sequence number decides: a delete
removes the row, an insert or update replaces it with the change's
after-image.  The latest change per key is found with a ``max_by`` aggregate,
which combines partially before the shuffle, so a key changed millions of
times costs one row per input partition.  Applying the result again with the
same changes gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from etlforge.session import saved


def latest_changes(changes: DataFrame, key: str, seq: str) -> DataFrame:
    """One row per key: the change with the greatest ``seq``.

    Repeated deliveries of one change are identical, so they cannot change
    which row wins.
    """
    cols = [c for c in changes.columns if c != key]
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("__last"))
    return latest.select(key, *[F.col(f"__last.{c}").alias(c) for c in cols])


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str, seq: str,
                  op: str, value_columns: Sequence[str],
                  changed_at: str | None = None, updated_at: str | None = None,
                  delete_op: str = "delete") -> DataFrame:
    """The snapshot after the changes, with the snapshot's columns.

    ``value_columns`` are copied from the winning change (NULLs included);
    ``updated_at`` of a changed row becomes the change's ``changed_at``.
    """
    latest = latest_changes(changes.select(key, seq, op, *value_columns,
                                           *([changed_at] if changed_at else [])),
                            key, seq)
    s, c = snapshot.alias("s"), latest.alias("c")
    joined = s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"), "full")
    changed = F.col(f"c.{key}").isNotNull()
    out = []
    for col in snapshot.columns:
        if col == key:
            out.append(F.coalesce(F.col(f"s.{key}"), F.col(f"c.{key}")).alias(key))
        elif col in value_columns:
            out.append(F.when(changed, F.col(f"c.{col}")).otherwise(F.col(f"s.{col}")).alias(col))
        elif updated_at and col == updated_at and changed_at:
            out.append(F.when(changed, F.col(f"c.{changed_at}"))
                       .otherwise(F.col(f"s.{col}")).alias(col))
        else:
            out.append(F.col(f"s.{col}").alias(col))
    deleted = changed & (F.col(f"c.{op}") == F.lit(delete_op))
    return joined.where(~deleted).select(*out)


# ---------------------------------------------------------------- a merged table

def touched_keys(df: DataFrame, column: str) -> list:
    """The distinct partition keys a batch of changes touches.

    Only these keys come back to the driver (a short list of numbers, not
    rows), so that reading the existing table prunes every other partition.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def _bucket(key_col, width: int):
    return F.floor(key_col / F.lit(width)).cast("long")


def begin_table(spark: SparkSession, target: str) -> None:
    """Give a table just written an identity of its own, so that it takes no merge staged for an older one."""
    spark.range(1).select(F.lit(uuid.uuid4().hex).alias("table_id")).write.mode("overwrite").parquet(f"{target}/_identity")


def table_identity(spark: SparkSession, target: str) -> str | None:
    """The identity that ``begin_table`` gave the table; NULL where there is no such table."""
    row = _marker(spark, f"{target}/_identity", "table_id string")
    return row["table_id"] if row else None


def init_merged_table(snapshot: DataFrame, target: str, key: str,
                      bucket_width: int = 100_000) -> None:
    """Write the starting table a change feed is merged into.

    Rows are partitioned by ranges of ``key`` (changes mostly touch recent
    keys, so a batch rewrites few partitions) and carry two hidden columns:
    ``_seq``, the change that last set the row, and ``_deleted``, a tombstone
    that keeps an older change from bringing a deleted row back.
    """
    (snapshot.select(*snapshot.columns, F.lit(None).cast("long").alias("_seq"),
                     F.lit(False).alias("_deleted"),
                     _bucket(F.col(key), bucket_width).alias("bucket"))
     .write.mode("overwrite").partitionBy("bucket").parquet(target))
    begin_table(snapshot.sparkSession, target)


def merge_into_table(changes: DataFrame, target: str, staging: str, key: str, seq: str,
                     op: str, value_columns: Sequence[str], changed_at: str,
                     updated_at: str, bucket_width: int = 100_000,
                     delete_op: str = "delete") -> None:
    """Merge a batch of changes into a table written by ``init_merged_table``.

    Per key the change with the greatest ``seq`` is compared with the row's
    ``_seq``; only a newer change replaces it (a delete leaves a tombstone).
    Only the partitions the batch touches are read and rewritten: the merged
    partitions go to ``staging`` first and then replace their partitions in
    ``target``.  A run that stops in between is finished from ``staging`` by
    the next one, so keep one staging folder per table.  Merging the same
    changes twice gives the same table.
    """
    spark = changes.sparkSession
    finish_merge(spark, target, staging)
    latest = latest_changes(changes, key, seq).withColumn(
        "bucket", _bucket(F.col(key), bucket_width)).persist()  # used twice below
    old = spark.read.parquet(target).where(F.col("bucket").isin(touched_keys(latest, "bucket")))
    table_columns = [c for c in old.columns if c not in ("_seq", "_deleted", "bucket")]
    o, c = old.alias("o"), latest.alias("c")
    joined = o.join(c, F.col(f"o.{key}") == F.col(f"c.{key}"), "full")
    newer = F.col(f"c.{seq}").isNotNull() & (
        F.col("o._seq").isNull() | (F.col(f"c.{seq}") > F.col("o._seq")))
    out = []
    for col in table_columns:
        if col == key:
            out.append(F.coalesce(F.col(f"o.{key}"), F.col(f"c.{key}")).alias(key))
        elif col in value_columns:
            out.append(F.when(newer, F.col(f"c.{col}")).otherwise(F.col(f"o.{col}")).alias(col))
        elif col == updated_at:
            out.append(F.when(newer, F.col(f"c.{changed_at}")).otherwise(F.col(f"o.{col}"))
                       .alias(col))
        else:
            out.append(F.col(f"o.{col}").alias(col))
    merged = joined.select(
        *out,
        F.when(newer, F.col(f"c.{seq}")).otherwise(F.col("o._seq")).alias("_seq"),
        F.when(newer, F.col(f"c.{op}") == delete_op).otherwise(F.col("o._deleted"))
        .alias("_deleted"),
        F.coalesce(F.col("o.bucket"), F.col("c.bucket")).alias("bucket"))
    _stage(merged, target, staging)
    latest.unpersist()
    finish_merge(spark, target, staging)


def _stage(merged: DataFrame, target: str, staging: str) -> None:
    """Write the new partitions, with the identities of this merge and of the table it is for."""
    table_id = table_identity(merged.sparkSession, target)
    (merged.withColumns({"merge_id": F.lit(uuid.uuid4().hex), "table_id": F.lit(table_id).cast("string")})
     .write.mode("overwrite").parquet(staging))


def _marker(spark: SparkSession, path: str, schema: str) -> Row | None:
    """The first row of what lies complete at ``path``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return None
    return spark.read.schema(schema).parquet(path).first()


def finish_merge(spark: SparkSession, target: str, staging: str, partition: str = "bucket") -> None:
    """Move a completely staged merge into the table, unless that was done.

    The staged copy holds every row of the partitions it touches, so it also
    mends a table whose partitions a stopped run has left half replaced.  A
    merge staged for an earlier table in the same place is left alone.
    """
    staged = _marker(spark, staging, "merge_id string, table_id string")
    if staged is None or staged["table_id"] != table_identity(spark, target):
        return
    applied = _marker(spark, f"{staging}-applied", "merge_id string")
    if applied and applied["merge_id"] == staged["merge_id"]:
        return
    # Rebalancing gathers a partition's rows, and splits a large partition over several tasks
    (spark.read.parquet(staging).drop("merge_id", "table_id").hint("rebalance", F.col(partition)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(target))
    spark.range(1).select(F.lit(staged["merge_id"]).alias("merge_id")).write.mode("overwrite").parquet(f"{staging}-applied")


def read_merged_table(spark, target: str) -> DataFrame:
    """The table's current rows: tombstones and hidden columns removed."""
    df = spark.read.parquet(target)
    return df.where(~F.col("_deleted")).drop("_seq", "_deleted", "bucket")


def add_missing_rows(rows: DataFrame, target: str, staging: str, key: str, partition: str) -> None:
    """Add the rows whose ``key`` a partitioned table lacks; rewrite only their partitions.

    ``rows`` has the table's columns, and a key always falls in the same
    partition.  Copies within ``rows`` count once.  Adding the same rows again
    changes no file, and a run that stops is finished by the next one from
    ``staging`` (one such folder per table).
    """
    spark = rows.sparkSession
    finish_merge(spark, target, staging, partition)
    archive = spark.read.schema(rows.schema).parquet(target)
    there = archive.where(F.col(partition).isin(touched_keys(rows, partition)))
    fresh = rows.dropDuplicates([key]).join(there.select(key), key, "left_anti").select(rows.columns).transform(saved, "new-rows")
    touched = touched_keys(fresh, partition)
    if touched:
        merged = archive.where(F.col(partition).isin(touched)).unionByName(fresh)
        _stage(merged, target, staging)
        finish_merge(spark, target, staging, partition)
