"""Incremental versions of the log, sales and order jobs.

Each reads a folder where Parquet files land, with a declared schema (never
inferred), keeps its progress in a checkpoint folder and writes to a target
with exactly-once semantics: the file sink records committed files in its
own log, and the ``foreachBatch`` writers overwrite a partition named by the
micro-batch id, so a batch replayed after a failure replaces its own output.
Event-time state (deduplication, windows, sessions) is bounded by a
watermark and dropped once the watermark passes it.

Every ``start_*`` function returns the running ``StreamingQuery``; with
``available_now=True`` it processes what has landed and stops.
"""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from etlforge.operators.dedupe import dedupe_by_key
from etlforge.operators.merge import (init_merged_table, merge_into_table,
                                      read_merged_table, touched_keys)

APP_LOGS_SCHEMA = (
    "log_id BIGINT, logged_at TIMESTAMP, ingested_at TIMESTAMP, service STRING, host STRING, "
    "method STRING, path STRING, status_code INT, latency_ms DOUBLE, customer_id BIGINT, "
    "request_body STRING, response_body STRING")
STORE_TXNS_SCHEMA = (
    "transaction_id BIGINT, product_id BIGINT, store_id INT, quantity INT, "
    "sales_amount DECIMAL(12,2), currency STRING, channel STRING, transaction_date DATE, "
    "loaded_at TIMESTAMP")
TILL_SALES_SCHEMA = (
    "sale_id BIGINT, store_id INT, sold_at TIMESTAMP, landed_at TIMESTAMP, sales_amount DECIMAL(12,2)")
ORDER_UPDATES_SCHEMA = (
    "change_seq BIGINT, order_id BIGINT, op STRING, changed_at TIMESTAMP, customer_id BIGINT, "
    "order_date DATE, order_status STRING, total_amount DECIMAL(12,2), payment_method STRING")

# Extracted errors: requests without their bodies
ERROR_LOGS_SCHEMA = (
    "log_id BIGINT, logged_at TIMESTAMP, ingested_at TIMESTAMP, service STRING, host STRING, "
    "method STRING, path STRING, status_code INT, latency_ms DOUBLE, customer_id BIGINT, is_error BOOLEAN")

LOG_LATENESS = "72 hours"
TILL_LATENESS = "2 hours"
SESSION_GAP = "30 minutes"


def landed_files(spark: SparkSession, folder: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _start(stream: DataFrame, checkpoint: str, available_now: bool, mode: str = "append",
           target: str | None = None, batch_writer=None, name: str | None = None
           ) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    if name:
        writer = writer.queryName(name)
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    return writer.format("parquet").start(target)


def _unique_logs(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Landed logs, each request once: copies are dropped while the
    watermark still holds their id."""
    logs = landed_files(spark, source, APP_LOGS_SCHEMA, max_files)
    return logs.withWatermark("logged_at", LOG_LATENESS).dropDuplicatesWithinWatermark(["log_id"])


# ---------------------------------------------------------------- tables with one row per id

# Ids that share a partition
ID_BUCKET = 1 << 20
PARTITIONS = ("id_bucket", "load_id", "batch_id")


def _begin_table(spark: SparkSession, target: str, schema: StructType) -> None:
    """Make sure that the table at ``target`` can be read; its rows stay."""
    schema = StructType(schema.fields).add("id_bucket", "long").add("load_id", "string").add("batch_id", "long")
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*PARTITIONS).parquet(target)


def _insert_new(rows: DataFrame, target: str, key: str, load_id: str, batch_id: int) -> None:
    """Add the rows whose ``key`` the table lacks, one for each key.

    The table is partitioned by ranges of 2^20 ids, by load and by
    micro-batch.  A batch is deduplicated, then anti-joined with the rows of
    the id ranges it touches, whichever load wrote them.  New rows go to a
    staging folder and then replace the batch's own partitions, so a replayed
    batch rewrites exactly its own rows.
    """
    spark = rows.sparkSession
    fresh = dedupe_by_key(rows, [key]).withColumn("id_bucket", F.floor(F.col(key) / F.lit(ID_BUCKET)))
    own = (F.col("load_id") == load_id) & (F.col("batch_id") == batch_id)
    known = StructType([rows.schema[key]]).add("id_bucket", "long").add("load_id", "string").add("batch_id", "long")
    present = (spark.read.schema(known).parquet(target)
               .where(~own & F.col("id_bucket").isin(touched_keys(fresh, "id_bucket"))).select("id_bucket", key))
    fresh = fresh.join(present, ["id_bucket", key], "left_anti").withColumns(
        {"load_id": F.lit(load_id), "batch_id": F.lit(batch_id).cast("long")})
    staging = f"{target}-staging/load_id={load_id}/batch_id={batch_id}"
    fresh.write.mode("overwrite").parquet(staging)
    # Rebalancing gathers the rows of a partition, and splits a large one over several tasks
    (spark.read.schema(fresh.schema).parquet(staging).hint("rebalance", F.col("id_bucket")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(target))


def _load_id(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def start_insert(stream: DataFrame, target: str, key: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Add each row of a stream to a table unless its ``key`` is there already.

    No row is too late: copies are found in the table, not in state that a
    watermark bounds.  ``read_partitioned_table`` reads the table.
    """
    _begin_table(stream.sparkSession, target, stream.schema)
    return _start(stream, checkpoint, available_now, batch_writer=lambda batch, batch_id: _insert_new(
        batch, target, key, _load_id(checkpoint), batch_id))


# ---------------------------------------------------------------- logs

def start_error_log_extract(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True, max_files: int | None = None
                            ) -> StreamingQuery:
    """Requests with status >= 400, each once however late, bodies removed,
    flagged at 500, added to a table (see ``start_insert``)."""
    logs = landed_files(spark, source, APP_LOGS_SCHEMA, max_files)
    errors = (logs.where(F.col("status_code") >= 400)
              .drop("request_body", "response_body")
              .withColumn("is_error", F.col("status_code") >= 500))
    return start_insert(errors, target, "log_id", checkpoint, available_now)


def start_dedupe_app_logs(spark: SparkSession, source: str, target: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None
                          ) -> StreamingQuery:
    """Every request once, however late it or its copies arrive, added to a
    table (see ``start_insert``)."""
    logs = landed_files(spark, source, APP_LOGS_SCHEMA, max_files)
    return start_insert(logs, target, "log_id", checkpoint, available_now)


def start_error_counts_per_minute(spark: SparkSession, source: str, target: str,
                                  checkpoint: str, available_now: bool = True,
                                  max_files: int | None = None) -> StreamingQuery:
    """Requests and server errors per service and one-minute event-time window.

    Append mode writes each window once, when the watermark (72 hours behind
    the latest event seen) passes its end.
    """
    logs = _unique_logs(spark, source, max_files)
    counts = logs.groupBy("service", F.window("logged_at", "1 minute")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status_code") >= 500, 1)).alias("n_errors"))
    out = counts.select("service", F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "n_requests", "n_errors")
    return _start(out, checkpoint, available_now, target=target)


def start_customer_sessions(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True, max_files: int | None = None
                            ) -> StreamingQuery:
    """Sessions per customer with a 30-minute inactivity gap; each closed
    session is written once, when the watermark passes its end."""
    logs = _unique_logs(spark, source, max_files).where(F.col("customer_id").isNotNull())
    sessions = logs.groupBy("customer_id", F.session_window("logged_at", SESSION_GAP)).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status_code") >= 500, 1)).alias("n_errors"),
        F.max("logged_at").alias("session_end"))
    out = sessions.select("customer_id", F.col("session_window.start").alias("session_start"),
                          "session_end", "n_requests", "n_errors")
    return _start(out, checkpoint, available_now, target=target)


# ---------------------------------------------------------------- sales

def start_hourly_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Revenue and sales per store and UTC hour of sale, from tills; each hour is written once.

    A sale counts when it lands within ``TILL_LATENESS`` after it was made, and
    not before (a clock running ahead).  Files arrive in landing order, so the
    watermark, one second behind that bound, never drops a sale that counts.
    """
    sales = landed_files(spark, source, TILL_SALES_SCHEMA, max_files)
    delay = F.col("landed_at") - F.col("sold_at")
    sales = (sales.where(delay.between(F.expr("INTERVAL 0 SECONDS"), F.expr(f"INTERVAL {TILL_LATENESS}")))
             .withWatermark("sold_at", f"{TILL_LATENESS} 1 second")
             .dropDuplicatesWithinWatermark(["sale_id"]))
    hourly = sales.groupBy("store_id", F.window("sold_at", "1 hour")).agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
    out = hourly.select("store_id", F.col("window.start").alias("hour_start"), "revenue", "n_sales")
    return _start(out, checkpoint, available_now, target=target)


# What Spark says of files without a sound Parquet footer
BROKEN_FILE = ("is not a Parquet file", "can not read FileMetaData")
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _has_schema(spark: SparkSession, path: str, wanted: str) -> bool:
    """Whether a file is Parquet with just the wanted columns and types, in any order.

    Any other trouble, such as a store that does not answer, is raised.
    """
    try:
        found = spark.read.parquet(path).schema
    except Py4JJavaError as error:
        if any(sign in str(error) for sign in BROKEN_FILE):
            return False
        raise
    return sorted(found.simpleString()[7:-1].split(",")) == sorted(
        StructType.fromDDL(wanted).simpleString()[7:-1].split(","))


def start_store_txns_load(spark: SparkSession, source: str, target: str, rejects: str,
                          checkpoint: str, available_now: bool = True,
                          max_files: int = 1000) -> StreamingQuery:
    """Insert newly landed sales into the clean table, each transaction once.

    The stream carries file names.  A file with a broken footer or a missing,
    extra or wrongly typed column is listed in ``rejects`` before any of its
    rows is read; the others are read with the declared schema.  A file that
    cannot be reached fails its batch, which the next start tries again.  A micro-batch looks up the
    schemas of at most ``max_files`` files.

    New rows are added as in ``start_insert``.
    """
    _begin_table(spark, target, StructType.fromDDL(STORE_TXNS_SCHEMA))
    files = (spark.readStream.schema(FILE_SCHEMA).format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("maxFilesPerTrigger", str(max_files)).load(source).select("path"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good, bad = [], []
        for row in batch.collect():
            (good if _has_schema(session, row["path"], STORE_TXNS_SCHEMA) else bad).append(row["path"])
        (session.createDataFrame([(path,) for path in bad], "source_file STRING")
         .write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}"))
        if good:
            _insert_new(session.read.schema(STORE_TXNS_SCHEMA).parquet(*good), target, "transaction_id", _load_id(checkpoint), batch_id)

    return _start(files, checkpoint, available_now, batch_writer=write_batch)


def read_partitioned_table(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """A table written by ``foreachBatch`` partitions, with only the columns
    of ``schema`` (partition columns dropped); it may hold no rows."""
    return spark.read.schema(schema).parquet(target).select(*StructType.fromDDL(schema).fieldNames())


# ---------------------------------------------------------------- orders

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "total_amount",
                 "payment_method", "updated_at")
ORDER_VALUES = ("customer_id", "order_date", "order_status", "total_amount", "payment_method")


def init_order_table(snapshot: DataFrame, target: str, bucket_width: int = 100_000) -> None:
    """Write the starting order table: the snapshot, with no change applied."""
    init_merged_table(snapshot.select(*ORDER_COLUMNS), target, "order_id", bucket_width)


def merge_order_changes(batch: DataFrame, target: str, staging: str,
                        bucket_width: int = 100_000) -> None:
    """Merge one batch of order changes into the order table (see
    ``etlforge.operators.merge.merge_into_table``)."""
    merge_into_table(batch, target, staging, key="order_id", seq="change_seq", op="op",
                     value_columns=ORDER_VALUES, changed_at="changed_at",
                     updated_at="updated_at", bucket_width=bucket_width)


def start_order_merge(spark: SparkSession, source: str, target: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None,
                      bucket_width: int = 100_000) -> StreamingQuery:
    """Merge the change feed into the order table as it lands, one
    micro-batch at a time.  ``init_order_table`` must have written the
    starting table first."""
    changes = landed_files(spark, source, ORDER_UPDATES_SCHEMA, max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_order_changes(batch, target, f"{target}-staging", bucket_width)

    return _start(changes, checkpoint, available_now, batch_writer=write_batch)


def read_order_table(spark: SparkSession, target: str) -> DataFrame:
    """The current orders: tombstones and hidden columns removed."""
    return read_merged_table(spark, target).select(*ORDER_COLUMNS)
