"""Customers, orders and request logs for analysts, under pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.reports.common import table
from etlforge.sources.endpoints import resolve_secret

EXPORTED = {
    "customers": ("shoppers", ("customer_segment", "country_code")),
    "orders": ("shop_orders", ("order_date", "order_status", "total_amount", "payment_method")),
    "requests": ("app_logs", ("logged_at", "service", "method", "status_code", "latency_ms"))}


def pseudonym(spark: SparkSession, column: str, secret: str) -> Column:
    """A keyed digest (HMAC-SHA-256) of an id; NULL stays NULL.

    The key travels beside the query, so that no plan or log shows it.
    """
    key = spark.sparkContext.broadcast(secret.encode())

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        coded = ids.dictionary_encode()
        names = pa.array([hmac.new(key.value, str(i).encode(), hashlib.sha256).hexdigest() for i in coded.dictionary.to_pylist()], pa.string())
        return names.take(coded.indices)

    return digest(column)


def export_under_pseudonyms(spark: SparkSession, tables_dir: str, folder: str, secret: str) -> DataFrame:
    """Write the tables of ``EXPORTED`` below ``folder``, and count each customer's rows in them.

    ``secret`` may be a reference such as ``${EXPORT_KEY}`` to the environment.
    With the same secret a customer has the same pseudonym in all tables and
    all exports.  Log rows with an equal ``log_id`` are copies.
    """
    key = resolve_secret(secret, "secret")
    if not key:
        raise ValueError("an export needs a secret")
    written = {}
    for name, (source, columns) in EXPORTED.items():
        rows = table(spark, tables_dir, source)
        if source == "app_logs":
            rows = rows.select("log_id", "customer_id", *columns).dropDuplicates(["log_id"])
        rows.select(pseudonym(spark, "customer_id", key).alias("pseudonym"), *columns).write.mode("overwrite").parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}").where("pseudonym IS NOT NULL")
    counts = [written[name].groupBy("pseudonym").agg(F.count("*").alias(f"n_{name}")) for name in ("orders", "requests")]
    return (written["customers"].join(counts[0], "pseudonym", "full").join(counts[1], "pseudonym", "full")
            .select("pseudonym", "customer_segment", "country_code",
                    *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_orders", "n_requests")]))
