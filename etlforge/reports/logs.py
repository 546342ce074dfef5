"""Reports over HTTP request logs shipped to object storage.

Logs arrive out of event-time order and some rows are shipped twice
(identical copies sharing ``log_id``).  Reports that count requests
deduplicate on ``log_id`` first; reports about stored rows do not.  Days,
hours and minutes are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions import json as js
from etlforge.functions.text import count_emails, mask_emails
from etlforge.functions.time import (MICROS_PER_HOUR, MICROS_PER_MINUTE, seconds_between,
                                     utc_date, utc_floor)
from etlforge.operators.dedupe import dedupe_by_key
from etlforge.operators.quantiles import exact_quantile
from etlforge.operators.sessions import gap_sessions
from etlforge.plans.job import build
from etlforge.reports.common import replace_table, table, table_endpoint
from etlforge.session import saved
from etlforge.sources.io import read_matching

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


def unique_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs with re-shipped copies removed: one row per log_id."""
    return dedupe_by_key(table(spark, tables_dir, "app_logs"), ["log_id"])


def _logs_job(tables_dir: str, *steps: dict) -> dict:
    return {"source": table_endpoint(tables_dir, "app_logs"), "transforms": list(steps)}


# ---------------------------------------------------------------- aggregates

def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored log rows per status code."""
    return build(spark, _logs_job(tables_dir, {
        "type": "groupby_agg", "groupby_cols": ["status_code"],
        "aggregations": {"log_id": "count"}}))


STATUS_CODE_COUNTS_SQL = """
SELECT status_code, count(log_id) AS log_id_count FROM app_logs GROUP BY status_code
"""


def service_latency_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency per service over stored rows."""
    return build(spark, _logs_job(tables_dir, {
        "type": "groupby_agg", "groupby_cols": ["service"],
        "aggregations": {"latency_ms": "avg"}}))


SERVICE_LATENCY_AVG_SQL = """
SELECT service, avg(latency_ms) AS latency_ms_avg FROM app_logs GROUP BY service
"""


def service_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct customers calling each service."""
    return build(spark, _logs_job(tables_dir, {
        "type": "groupby_agg", "groupby_cols": ["service"],
        "aggregations": {"customer_id": "count_distinct"}}))


SERVICE_DISTINCT_CUSTOMERS_SQL = """
SELECT service, count(DISTINCT customer_id) AS customer_id_count_distinct
FROM app_logs GROUP BY service
"""


def daily_distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per UTC day (HyperLogLog++, 1% RSD)."""
    logs = table(spark, tables_dir, "app_logs")
    return logs.groupBy(utc_date("logged_at").alias("day")).agg(
        F.approx_count_distinct("customer_id", 0.01).alias("customer_id_approx_count_distinct"))


def service_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation, population variance and exact median latency per service.

    The median is computed by ``exact_quantile``, which selects it from counts of
    values instead of gathering a service's values in one task.
    """
    logs = table(spark, tables_dir, "app_logs").select("service", "latency_ms")
    spread = logs.groupBy("service").agg(
        F.stddev_samp("latency_ms").alias("latency_ms_stddev"),
        F.var_pop("latency_ms").alias("latency_ms_var_pop"))
    median = exact_quantile(logs, ["service"], "latency_ms", 0.5, "latency_ms_median")
    return spread.join(median, spread["service"].eqNullSafe(median["service"]), "left").select(
        spread["service"], "latency_ms_stddev", "latency_ms_var_pop", "latency_ms_median")


SERVICE_LATENCY_STATS_SQL = """
SELECT service, stddev_samp(latency_ms) AS latency_ms_stddev,
       var_pop(latency_ms) AS latency_ms_var_pop,
       quantile_cont(latency_ms, 0.5) AS latency_ms_median
FROM app_logs GROUP BY service
"""


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 latency per service (rank error 1/10000)."""
    logs = unique_logs(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    agg = logs.groupBy("service").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10000).alias("p"))
    return agg.select("service", "n_values", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def weekly_distinct_customers_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per ISO week, merged from stored daily sketches.

    One HyperLogLog sketch per UTC day is written as a table, so any range of
    days can be re-aggregated later by merging sketches without rescanning.
    """
    logs = table(spark, tables_dir, "app_logs")
    daily = logs.groupBy(utc_date("logged_at").alias("day")).agg(
        F.hll_sketch_agg("customer_id", 14).alias("sketch"))
    stored = saved(daily, "daily_customer_sketches")
    week_start = F.date_sub(F.col("day"), F.weekday(F.col("day")))
    weekly = stored.groupBy(week_start.alias("week_start")).agg(
        F.hll_union_agg("sketch").alias("sketch"))
    return weekly.select("week_start",
                         F.hll_sketch_estimate("sketch").alias("approx_customers"))


def error_rate_by_service_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, server errors and error rate per service and UTC hour."""
    logs = unique_logs(spark, tables_dir)
    agg = logs.groupBy("service", utc_floor("logged_at", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status_code") >= 500, 1)).alias("n_errors"))
    return agg.withColumn("error_rate", F.col("n_errors") / F.col("n_requests"))


ERROR_RATE_BY_SERVICE_HOUR_SQL = """
WITH l AS (SELECT DISTINCT * FROM app_logs)
SELECT service, date_trunc('hour', logged_at) AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE status_code >= 500) AS n_errors,
       count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate
FROM l GROUP BY 1, 2
"""


def late_log_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and UTC day: rows, rows over an hour late, worst delay."""
    logs = unique_logs(spark, tables_dir)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("logged_at")
    return logs.groupBy("service", utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(delay_us > MICROS_PER_HOUR, 1)).alias("n_late"),
        F.max(seconds_between("logged_at", "ingested_at")).alias("max_delay_seconds"))


LATE_LOG_ARRIVALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM app_logs)
SELECT service, CAST(logged_at AS DATE) AS day, count(*) AS n_total,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(logged_at) > 3600000000) AS n_late,
       max(CAST(floor((epoch_us(ingested_at) - epoch_us(logged_at)) / 1000000) AS BIGINT))
         AS max_delay_seconds
FROM l GROUP BY 1, 2
"""


def dedupe_app_logs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean log table: one row per request."""
    return replace_table(unique_logs(spark, tables_dir), "clean_app_logs", target)


DEDUPE_APP_LOGS_SQL = "SELECT DISTINCT * FROM app_logs"


# ---------------------------------------------------------------- text and JSON

def log_contact_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bodies with email addresses masked, and the number masked."""
    logs = unique_logs(spark, tables_dir)
    return logs.select("log_id", mask_emails(F.col("request_body")).alias("request_body_redacted"),
                       count_emails(F.col("request_body")).alias("n_redacted"))


LOG_CONTACT_REDACTION_SQL = """
WITH l AS (SELECT DISTINCT log_id, request_body FROM app_logs)
SELECT log_id,
  regexp_replace(request_body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}', '<email>', 'g')
    AS request_body_redacted,
  CAST(coalesce(len(regexp_extract_all(request_body,
       '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')), 0) AS INTEGER) AS n_redacted
FROM l
"""


def log_path_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request paths without query string, split into non-empty segments."""
    logs = table(spark, tables_dir, "app_logs")
    path_only = F.substring_index(F.col("path"), "?", 1)
    segments = F.filter(F.split(path_only, "/"), lambda s: s != "")
    return logs.select("log_id", path_only.alias("path_only"), segments.alias("segments")).select(
        "log_id", "path_only", "segments", F.size("segments").alias("n_segments"),
        F.get("segments", 0).alias("first_segment"))


LOG_PATH_SEGMENTS_SQL = """
WITH l AS (SELECT log_id, split_part(path, '?', 1) AS path_only FROM app_logs),
s AS (SELECT log_id, path_only, list_filter(string_split(path_only, '/'), lambda x: x <> '') AS segments
      FROM l)
SELECT log_id, path_only, segments, CAST(len(segments) AS INTEGER) AS n_segments,
       segments[1] AS first_segment
FROM s
"""


def log_body_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields pulled from JSON request and response bodies of every stored row."""
    logs = table(spark, tables_dir, "app_logs")
    req = js.parse(F.col("request_body"))
    resp = js.parse(F.col("response_body"))
    items = js.array_field(req, "$.items")
    return logs.select(
        "log_id",
        F.try_variant_get(req, "$.request_id", "string").alias("request_id"),
        F.when(items.isNotNull(), F.size(items)).alias("n_items"),
        F.try_variant_get(req, "$.contact", "string").alias("contact"),
        F.try_variant_get(resp, "$.code", "int").alias("error_code"))


LOG_BODY_JSON_FIELDS_SQL = """
WITH l AS (SELECT log_id, try_cast(request_body AS JSON) AS rq,
                  try_cast(response_body AS JSON) AS rs FROM app_logs)
SELECT log_id, json_extract_string(rq, '$.request_id') AS request_id,
       CASE WHEN json_type(rq, '$.items') = 'ARRAY'
            THEN CAST(json_array_length(rq, '$.items') AS INTEGER) END AS n_items,
       json_extract_string(rq, '$.contact') AS contact,
       TRY_CAST(json_extract(rs, '$.code') AS INTEGER) AS error_code
FROM l
"""


def log_body_items_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each request body's ``items`` array."""
    logs = table(spark, tables_dir, "app_logs").where(F.col("request_body").isNotNull())
    items = js.array_field(js.parse(F.col("request_body")), "$.items")
    exploded = logs.select("log_id", F.explode(items).alias("item"))
    return exploded.select(
        "log_id", F.try_variant_get("item", "$.sku", "bigint").alias("sku"),
        F.try_variant_get("item", "$.qty", "int").alias("qty"))


LOG_BODY_ITEMS_EXPLODE_SQL = """
WITH l AS (SELECT log_id, try_cast(request_body AS JSON) AS j FROM app_logs),
i AS (SELECT log_id, unnest(CAST(json_extract(j, '$.items') AS JSON[])) AS item FROM l
      WHERE json_type(j, '$.items') = 'ARRAY')
SELECT log_id, TRY_CAST(json_extract(item, '$.sku') AS BIGINT) AS sku,
       TRY_CAST(json_extract(item, '$.qty') AS INTEGER) AS qty
FROM i
"""


def log_bodies_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop step: remove both bodies (and an absent column, ignored)."""
    return build(spark, _logs_job(tables_dir, {
        "type": "drop_column", "columns": ["request_body", "response_body", "trace_id"]}))


LOG_BODIES_DROP_SQL = """
SELECT log_id, logged_at, ingested_at, service, host, method, path, status_code, latency_ms,
       customer_id FROM app_logs
"""


# ---------------------------------------------------------------- sessions and rankings

def customer_request_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of API activity per customer (pauses over 30 minutes split).

    Re-shipped copies are skipped inside the sessionising window rather than
    by a separate deduplication, which would shuffle every log row once more.
    """
    logs = table(spark, tables_dir, "app_logs").where(F.col("customer_id").isNotNull())
    sessions = gap_sessions(logs, "customer_id", "logged_at", SESSION_GAP_MICROS,
                            counts={"n_errors": F.col("status_code") >= 500},
                            copies_share="log_id")
    return sessions.select("customer_id", "session_start", "session_end",
                           F.col("n_rows").alias("n_requests"), "n_errors")


CUSTOMER_REQUEST_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT log_id, customer_id, logged_at, status_code FROM app_logs
           WHERE customer_id IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(logged_at) - epoch_us(lag(logged_at) OVER w) <= 1800000000
                     THEN 0 ELSE 1 END AS new_session
      FROM l WINDOW w AS (PARTITION BY customer_id ORDER BY logged_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY logged_at, log_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
       count(*) AS n_requests, count(*) FILTER (WHERE status_code >= 500) AS n_errors
FROM s GROUP BY customer_id, sid
"""


def normalised_path(path: F.Column) -> F.Column:
    """Path without query string, lower-cased, one trailing '/' removed
    unless the path is '/'."""
    p = F.lower(F.substring_index(path, "?", 1))
    return F.when((p != "/") & p.endswith("/"),
                  F.substring(p, F.lit(1), F.length(p) - 1)).otherwise(p)


def slow_paths_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten normalised paths with the highest mean latency (20+ requests).

    Ordering with a limit plans as a per-partition top-k followed by one
    merge of at most ten rows per partition.
    """
    logs = unique_logs(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    per_path = logs.groupBy(normalised_path(F.col("path")).alias("path")).agg(
        F.avg("latency_ms").alias("mean_latency_ms"), F.count(F.lit(1)).alias("n_requests"))
    order = [F.col("mean_latency_ms").desc(), F.col("path").asc()]
    top = per_path.where(F.col("n_requests") >= 20).orderBy(*order).limit(10)
    # ten rows at most: numbering them in one partition is free
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "path", "mean_latency_ms", "n_requests")


SLOW_PATHS_TOP10_SQL = """
WITH l AS (SELECT DISTINCT log_id, path, latency_ms FROM app_logs WHERE latency_ms IS NOT NULL),
n AS (SELECT CASE WHEN p <> '/' AND suffix(p, '/') THEN p[1:length(p) - 1] ELSE p END AS path,
             latency_ms
      FROM (SELECT lower(split_part(path, '?', 1)) AS p, latency_ms FROM l)),
a AS (SELECT path, avg(latency_ms) AS mean_latency_ms, count(*) AS n_requests FROM n
      GROUP BY path HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY mean_latency_ms DESC, path) AS INTEGER) AS rank,
       path, mean_latency_ms, n_requests
FROM a ORDER BY mean_latency_ms DESC, path LIMIT 10
"""


def error_impact_on_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, how many customers with and without server errors ordered in the 30 days after.

    The days start after the UTC date of a customer's last request.  Requests
    are reduced to one row per customer and orders to one per customer and
    date before they meet, so a busy customer costs no more than others.
    """
    seen = table(spark, tables_dir, "app_logs").groupBy("customer_id").agg(
        F.coalesce(F.max(F.col("status_code") >= 500), F.lit(False)).alias("had_error"),
        utc_date(F.max("logged_at")).alias("last_day"))
    segment = F.lower(F.trim("customer_segment"))
    customers = table(spark, tables_dir, "shoppers").select(
        "customer_id", F.when(segment != "", segment).alias("segment")).join(seen, "customer_id")
    days = table(spark, tables_dir, "shop_orders").select("customer_id", "order_date").distinct()
    after = F.datediff("order_date", "last_day").between(1, 30)
    ordered = customers.join(days, "customer_id", "left").groupBy("customer_id", "segment", "had_error").agg(
        F.coalesce(F.max(after), F.lit(False)).alias("ordered"))
    return ordered.groupBy("segment", "had_error").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("ordered").alias("n_ordered")).withColumn(
        "order_rate", F.col("n_ordered") / F.col("n_customers"))


ERROR_IMPACT_ON_ORDERS_SQL = """
WITH seen AS (SELECT customer_id, coalesce(bool_or(status_code >= 500), false) AS had_error,
                     CAST(max(logged_at) AS DATE) AS last_day
              FROM app_logs WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT nullif(lower(trim(customer_segment)), '') AS segment, had_error,
             EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = s.customer_id
                     AND o.order_date BETWEEN last_day + 1 AND last_day + 30) AS ordered
      FROM seen JOIN shoppers s USING (customer_id))
SELECT segment, had_error, count(*) AS n_customers, count(*) FILTER (WHERE ordered) AS n_ordered,
       count(*) FILTER (WHERE ordered) / count(*) AS order_rate
FROM c GROUP BY segment, had_error
"""


def unresolved_failure_contacts(spark: SparkSession, tables_dir: str, shoppers: dict) -> DataFrame:
    """Customers whose last request to a service failed, with their names and emails.

    ``shoppers`` is the customer table's database endpoint; only the listed
    customers' rows leave the database.
    """
    logs = table(spark, tables_dir, "app_logs").where("customer_id IS NOT NULL").select(
        "service", "customer_id", "log_id", "logged_at", F.struct("logged_at", "log_id").alias("moment"),
        F.coalesce(F.col("status_code") >= 500, F.lit(False)).alias("failed"))
    last = logs.groupBy("service", "customer_id").agg(
        F.max("moment").alias("last"), F.max(F.when(~F.col("failed"), F.col("moment"))).alias("last_sound"))
    open_ends = last.where("last_sound IS NULL OR last > last_sound").drop("last")
    failing = (logs.where("failed").join(open_ends, ["service", "customer_id"]).where("last_sound IS NULL OR moment > last_sound")
               .groupBy("service", "customer_id").agg(
                   F.count_distinct("log_id").alias("n_failures"), F.min("logged_at").alias("failing_since"),
                   F.max("logged_at").alias("last_failed_at")).transform(saved, "open-failures"))
    people = read_matching(shoppers, failing, {"customer_id": "customer_id"}).select("customer_id", "customer_name", "email")
    return failing.join(people, "customer_id", "left").select(
        "service", "customer_id", "n_failures", "failing_since", "last_failed_at", "customer_name", "email")


UNRESOLVED_FAILURE_CONTACTS_SQL = """
WITH l AS (SELECT DISTINCT service, customer_id, log_id, logged_at, coalesce(status_code >= 500, false) AS failed
           FROM app_logs WHERE customer_id IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER (
                    PARTITION BY service, customer_id ORDER BY logged_at DESC, log_id DESC) AS sound_since FROM l)
SELECT r.service, r.customer_id, count(*) AS n_failures, min(r.logged_at) AS failing_since,
       max(r.logged_at) AS last_failed_at, any_value(s.customer_name) AS customer_name, any_value(s.email) AS email
FROM r LEFT JOIN shoppers s ON s.customer_id = r.customer_id
WHERE r.sound_since = 0 GROUP BY 1, 2
"""
