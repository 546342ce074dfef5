"""Jobs whose steps hand Spark functions through by name or SQL text.

A grouping step accepts any one-argument aggregate by name, and filter and
add-column steps accept any Spark SQL expression, including window functions,
generators and higher-order array functions.  These jobs exercise those
families on the order, sales and log tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlforge.operators import steps as st
from etlforge.plans.job import build
from etlforge.reports.common import table, table_endpoint


def _job(tables_dir: str, source: str, *steps: dict) -> dict:
    return {"source": table_endpoint(tables_dir, source), "transforms": list(steps)}


def agg_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of latency per service: population deviation, sample variance,
    skewness and excess kurtosis (population moments), over stored rows."""
    logs = table(spark, tables_dir, "app_logs")
    return st.groupby_agg(logs, ["service"], [
        ("latency_ms", "stddev_pop"), ("latency_ms", "var_samp"),
        ("latency_ms", "skewness"), ("latency_ms", "kurtosis")])


AGG_STATISTICS_SQL = """
WITH m AS (SELECT service, avg(latency_ms) AS mu, var_pop(latency_ms) AS vp FROM app_logs
           GROUP BY service)
SELECT l.service, stddev_pop(latency_ms) AS latency_ms_stddev_pop,
       var_samp(latency_ms) AS latency_ms_var_samp,
       CASE WHEN any_value(vp) > 0
            THEN avg(power(latency_ms - mu, 3)) / power(any_value(vp), 1.5) END
         AS latency_ms_skewness,
       CASE WHEN any_value(vp) > 0
            THEN avg(power(latency_ms - mu, 4)) / power(any_value(vp), 2) - 3 END
         AS latency_ms_kurtosis
FROM app_logs l JOIN m ON l.service = m.service
WHERE latency_ms IS NOT NULL
GROUP BY l.service
"""


def agg_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: the channels and currency codes it sells in, as stored,
    each sorted.  Both sets are bounded by the few values a column holds, so
    a product with a third of all sales still gathers only a handful of
    values (``collect_set`` also combines partially before the shuffle)."""
    return build(spark, _job(
        tables_dir, "store_txns",
        {"type": "groupby_agg", "groupby_cols": ["product_id"],
         "aggregations": {"channel": "collect_set", "currency": "collect_set"}},
        {"type": "add_column", "name": "channel_collect_set",
         "expression": "array_sort(channel_collect_set)"},
        {"type": "add_column", "name": "currency_collect_set",
         "expression": "array_sort(currency_collect_set)"}))


AGG_COLLECT_SQL = """
SELECT product_id, coalesce(list_sort(list_distinct(list(channel))), []) AS channel_collect_set,
       coalesce(list_sort(list_distinct(list(currency))), []) AS currency_collect_set
FROM store_txns GROUP BY product_id
"""


def agg_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: distinct products sold and the sum of distinct quantities."""
    txns = table(spark, tables_dir, "store_txns")
    return st.groupby_agg(txns, ["store_id"], [("product_id", "count_distinct"),
                                               ("quantity", "sum_distinct")])


AGG_DISTINCT_SQL = """
SELECT store_id, count(DISTINCT product_id) AS product_id_count_distinct,
       sum(DISTINCT quantity) AS quantity_sum_distinct
FROM store_txns GROUP BY store_id
"""


def agg_other_unary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales channel: overflow-safe sum and mean, bitwise OR of
    quantities, whether every row has a currency, and returns counted."""
    return build(spark, _job(
        tables_dir, "store_txns",
        {"type": "add_column", "name": "has_currency", "expression": "currency IS NOT NULL"},
        {"type": "add_column", "name": "is_return", "expression": "quantity < 0"},
        {"type": "add_column", "name": "amount", "expression": "sales_amount"},
        {"type": "groupby_agg", "groupby_cols": ["channel"],
         "aggregations": {"sales_amount": "try_sum", "amount": "try_avg",
                          "quantity": "bit_or", "has_currency": "bool_and",
                          "is_return": "count_if"}}))


AGG_OTHER_UNARY_SQL = """
SELECT channel, sum(sales_amount) AS sales_amount_try_sum,
       CAST(avg(sales_amount) AS DECIMAL(16,6)) AS amount_try_avg,
       bit_or(quantity) AS quantity_bit_or, bool_and(currency IS NOT NULL) AS has_currency_bool_and,
       count(*) FILTER (WHERE quantity < 0) AS is_return_count_if
FROM store_txns GROUP BY channel
"""


def expr_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest order, by a ranking window in an add-column
    step and a filter on the rank.  Spark turns the rank filter into a limit
    per window group applied before the shuffle."""
    return build(spark, _job(
        tables_dir, "shop_orders",
        {"type": "filter", "condition": "customer_id IS NOT NULL"},
        {"type": "add_column", "name": "rn",
         "expression": ("row_number() OVER (PARTITION BY customer_id "
                        "ORDER BY order_date DESC NULLS LAST, order_id DESC)")},
        {"type": "filter", "condition": "rn = 1"},
        {"type": "select", "columns": ["customer_id", "order_id", "order_date",
                                       "total_amount"]}))


EXPR_WINDOW_SQL = """
SELECT customer_id, order_id, order_date, total_amount FROM shop_orders
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY order_date DESC NULLS LAST, order_id DESC) = 1
"""


def expr_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each request body, by a generator in an
    add-column step."""
    return build(spark, _job(
        tables_dir, "app_logs",
        {"type": "add_column", "name": "item",
         "expression": ("explode(from_json(request_body, "
                        "'items ARRAY<STRUCT<sku: BIGINT, qty: INT>>').items)")},
        {"type": "select", "columns": ["log_id", "item.sku", "item.qty"]}))


EXPR_EXPLODE_SQL = """
WITH l AS (SELECT log_id, try_cast(request_body AS JSON) AS j FROM app_logs),
i AS (SELECT log_id, unnest(CAST(json_extract(j, '$.items') AS JSON[])) AS item FROM l
      WHERE json_type(j, '$.items') = 'ARRAY')
SELECT log_id, TRY_CAST(json_extract(item, '$.sku') AS BIGINT) AS sku,
       TRY_CAST(json_extract(item, '$.qty') AS INTEGER) AS qty
FROM i
"""


def expr_array_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrays, maps and structs built in add-column steps from request
    paths: segments, their count, upper-cased copies, total length, last
    segment, a map of request attributes and a summary struct."""
    exprs = {
        "segments": "filter(split(split_part(path, '?', 1), '/'), s -> s != '')",
        "n_segments": "size(segments)",
        "upper_segments": "transform(segments, s -> upper(s))",
        "total_length": "aggregate(segments, 0, (acc, s) -> acc + length(s))",
        "last_segment": "try_element_at(segments, -1)",
        "attributes": "map('service', service, 'method', method)",
        "summary": "named_struct('first', try_element_at(segments, 1), 'depth', size(segments))",
    }
    steps = [{"type": "add_column", "name": k, "expression": v} for k, v in exprs.items()]
    steps.append({"type": "select", "columns": ["log_id", *exprs]})
    return build(spark, _job(tables_dir, "app_logs", *steps))
