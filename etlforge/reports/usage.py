"""Service usage kept as small summaries that can be merged, instead of counted anew from all logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.functions.time import utc_date
from etlforge.reports.common import table
from etlforge.session import scratch_path

# Size of a latency sketch: with 2,000 values its rank error is about 0.15 %.
LATENCY_VALUES = 2000
# Size of a customer sketch: 2^16 hashes give a standard error of about 0.4 %.
CUSTOMER_HASHES = 16


def summarise_days(logs: DataFrame, folder: str) -> None:
    """Write the usage summaries of every service for all UTC days of ``logs``.

    Other days' summaries stay as they are.  ``usage`` has the requests and a
    sketch of the latencies; ``customers`` has exact sets of customer ids, as
    bitmaps of 32,768 ids each.  Rows with an equal ``log_id`` are copies.
    """
    unique = logs.select("log_id", "service", utc_date("logged_at").alias("day"), "customer_id", "latency_ms").dropDuplicates(["log_id"])
    usage = unique.groupBy("day", "service").agg(
        F.count("*").alias("n_requests"), F.kll_sketch_agg_double("latency_ms", F.lit(LATENCY_VALUES)).alias("latencies"),
        F.count("latency_ms").alias("n_latencies"))
    customers = (logs.where("customer_id IS NOT NULL")
                 .groupBy(utc_date("logged_at").alias("day"), "service", F.bitmap_bucket_number("customer_id").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("ids")))
    for name, summary in (("usage", usage), ("customers", customers)):
        (summary.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{folder}/{name}"))


def refresh_usage(logs: DataFrame, folder: str, arrived: DataFrame) -> None:
    """Bring the summaries up to date with newly ``arrived`` log rows, late ones included.

    Only the days that these rows belong to are read from ``logs`` (all rows
    so far) and written again.
    """
    days = [r.day for r in arrived.select(utc_date("logged_at").alias("day")).distinct().collect()]
    if days:
        summarise_days(logs.where(utc_date("logged_at").isin(days)), folder)


def weekly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, exact distinct customers and latency percentiles per service and week, from the daily summaries alone."""
    week = F.date_trunc("week", "day").cast("date").alias("week_start")
    usage = spark.read.parquet(f"{folder}/usage").groupBy("service", week).agg(
        F.sum("n_requests").alias("n_requests"),
        F.kll_merge_agg_double(F.when(F.col("n_latencies") > 0, F.col("latencies")), F.lit(LATENCY_VALUES)).alias("latencies"),
        F.sum("n_latencies").alias("n_latencies"))
    buckets = spark.read.parquet(f"{folder}/customers").groupBy("service", week, "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    customers = buckets.groupBy("service", "week_start").agg(F.sum(F.bitmap_count("ids")).alias("n_customers"))
    known = F.col("n_latencies") > 0
    percentile = lambda p: F.when(known, F.kll_sketch_get_quantile_double("latencies", F.lit(p)))
    return usage.join(customers, ["service", "week_start"], "left").select(
        "service", "week_start", "n_requests", F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
        percentile(0.5).alias("p50"), percentile(0.95).alias("p95"), percentile(0.99).alias("p99"))


def service_usage_rollup(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily usage summaries of every service, and the weekly figures they give."""
    folder = folder or scratch_path(spark, "service-usage")
    summarise_days(table(spark, tables_dir, "app_logs"), folder)
    return weekly_usage(spark, folder)


def service_customer_overlap(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Customers that each two services share or do not share, estimated from one stored sketch a service."""
    folder = folder or scratch_path(spark, "service-customers")
    (table(spark, tables_dir, "app_logs").groupBy("service").agg(F.theta_sketch_agg("customer_id", CUSTOMER_HASHES).alias("customers"))
     .write.mode("overwrite").parquet(folder))
    kept = spark.read.parquet(folder)
    first, second = (kept.select(F.col("service").alias(f"service_{side}"), F.col("customers").alias(side)) for side in "ab")
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    # The result has a row for each pair of the few services
    return first.join(second, F.col("service_a") < F.col("service_b")).select(
        "service_a", "service_b", estimate(F.theta_intersection("a", "b")).alias("approx_both"),
        estimate(F.theta_difference("a", "b")).alias("approx_only_a"), estimate(F.theta_difference("b", "a")).alias("approx_only_b"))
