"""Reports over the order database: orders, customers and the change feed.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a lazy DataFrame.  Most are written as jobs
(source, steps) and run through the job engine; the rest compose the
engine's operators directly.  The ``*_SQL`` constants state the same results
in plain SQL over tables of the same names, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions.text import squash_spaces, trim_lower, trim_upper
from etlforge.operators import steps as st
from etlforge.operators.dedupe import dedupe_by_key
from etlforge.operators.merge import init_merged_table, merge_into_table, read_merged_table
from etlforge.operators.quality import with_reasons, write_split
from etlforge.operators.sequences import ordered_scan
from etlforge.plans.job import build
from etlforge.reports.common import table, table_endpoint
from etlforge.session import scratch_path

ORDER_STATUSES = ("PAID", "SHIPPED", "DELIVERED", "CANCELLED", "PENDING", "REFUNDED")
ORDER_VALUE_COLUMNS = ("customer_id", "order_date", "order_status", "total_amount",
                       "payment_method")


def _orders_job(tables_dir: str, *steps: dict) -> dict:
    return {"source": table_endpoint(tables_dir, "shop_orders"), "transforms": list(steps)}


def _join_shoppers(tables_dir: str, how: str) -> dict:
    return {"type": "join", "right_source": table_endpoint(tables_dir, "shoppers"),
            "join_type": how, "left_columns": ["customer_id"],
            "right_columns": ["customer_id"]}


# ---------------------------------------------------------------- aggregates

def orders_by_status_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and order count per status and payment method, as stored."""
    return build(spark, _orders_job(tables_dir, {
        "type": "groupby_agg", "groupby_cols": ["order_status", "payment_method"],
        "aggregations": {"total_amount": "sum", "order_id": "count"}}))


ORDERS_BY_STATUS_PAYMENT_SQL = """
SELECT order_status, payment_method, sum(total_amount) AS total_amount_sum,
       count(order_id) AS order_id_count
FROM shop_orders GROUP BY order_status, payment_method
"""


def order_totals_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for the whole order table: sum, counts and mean amount."""
    orders = table(spark, tables_dir, "shop_orders")
    return st.groupby_agg(orders, [], [("total_amount", "sum"), ("order_id", "count"),
                                       ("customer_id", "count"), ("total_amount", "avg")])


ORDER_TOTALS_GLOBAL_SQL = """
SELECT sum(total_amount) AS total_amount_sum, count(order_id) AS order_id_count,
       count(customer_id) AS customer_id_count,
       CAST(avg(total_amount) AS DECIMAL(16,6)) AS total_amount_avg
FROM shop_orders
"""


def customer_payment_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payment methods (as stored, sorted) each customer has used."""
    return build(spark, _orders_job(
        tables_dir,
        {"type": "groupby_agg", "groupby_cols": ["customer_id"],
         "aggregations": {"payment_method": "collect_set"}},
        {"type": "add_column", "name": "payment_method_collect_set",
         "expression": "array_sort(payment_method_collect_set)"}))


CUSTOMER_PAYMENT_METHODS_SQL = """
SELECT customer_id,
       coalesce(list_sort(list_distinct(list(payment_method))), []) AS payment_method_collect_set
FROM shop_orders GROUP BY customer_id
"""


def customer_order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: big orders counted, and whether any/all orders are paid."""
    orders = build(spark, _orders_job(
        tables_dir,
        {"type": "add_column", "name": "is_big", "expression": "total_amount >= 500"},
        {"type": "add_column", "name": "is_paid", "expression": "order_status = 'PAID'"}))
    return st.groupby_agg(orders, ["customer_id"], [
        ("is_big", "count_if"), ("is_paid", "bool_or"), ("is_paid", "bool_and")])


CUSTOMER_ORDER_FLAGS_SQL = """
SELECT customer_id,
       count(*) FILTER (WHERE total_amount >= 500) AS is_big_count_if,
       bool_or(order_status = 'PAID') AS is_paid_bool_or,
       bool_and(order_status = 'PAID') AS is_paid_bool_and
FROM shop_orders GROUP BY customer_id
"""


def _not_cancelled(status) -> F.Column:
    return status.isNull() | (F.coalesce(trim_upper(status), F.lit("")) != "CANCELLED")


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, spend and first/last order date, cancelled excluded.

    Orders are aggregated per customer before the join, so the join moves one
    row per customer rather than every order.
    """
    orders = table(spark, tables_dir, "shop_orders")
    shoppers = table(spark, tables_dir, "shoppers").select("customer_id")
    per_customer = (orders.where(F.col("customer_id").isNotNull()
                                 & _not_cancelled(F.col("order_status")))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         F.sum("total_amount").alias("total_spent"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    return shoppers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(22,2)")).alias("total_spent"),
        "first_order_date", "last_order_date")


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT s.customer_id, count(o.customer_id) AS n_orders,
       coalesce(sum(o.total_amount), 0) AS total_spent,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shoppers s LEFT JOIN shop_orders o
  ON o.customer_id = s.customer_id
 AND (o.order_status IS NULL OR upper(regexp_replace(o.order_status, '^\\s+|\\s+$', '', 'g')) <> 'CANCELLED')
GROUP BY s.customer_id
"""


# ---------------------------------------------------------------- joins

def _orders_shoppers(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    return build(spark, _orders_job(
        tables_dir, _join_shoppers(tables_dir, how),
        {"type": "select",
         "columns": ["order_id", "customer_id", "total_amount", "customer_segment"]}))


def orders_shoppers_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer exists, with the customer's segment."""
    return _orders_shoppers(spark, tables_dir, "inner")


def orders_shoppers_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order, with its customer's segment when there is one."""
    return _orders_shoppers(spark, tables_dir, "left")


def orders_shoppers_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with each of their orders, or once without."""
    return _orders_shoppers(spark, tables_dir, "right")


def orders_shoppers_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs plus unmatched orders and unmatched customers."""
    return _orders_shoppers(spark, tables_dir, "full")


_ORDERS_SHOPPERS_SQL = """
SELECT o.order_id, {key} AS customer_id, o.total_amount, s.customer_segment
FROM shop_orders o {how} JOIN shoppers s ON o.customer_id = s.customer_id
"""
ORDERS_SHOPPERS_INNER_SQL = _ORDERS_SHOPPERS_SQL.format(key="o.customer_id", how="INNER")
ORDERS_SHOPPERS_LEFT_SQL = _ORDERS_SHOPPERS_SQL.format(key="o.customer_id", how="LEFT")
ORDERS_SHOPPERS_RIGHT_SQL = _ORDERS_SHOPPERS_SQL.format(key="s.customer_id", how="RIGHT")
ORDERS_SHOPPERS_FULL_SQL = _ORDERS_SHOPPERS_SQL.format(
    key="coalesce(o.customer_id, s.customer_id)", how="FULL")


def updates_matching_order_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes whose order id and customer both match the snapshot order."""
    return build(spark, {
        "source": table_endpoint(tables_dir, "order_updates"),
        "transforms": [
            {"type": "rename_column", "rename_columns": {"order_status": "new_status"}},
            {"type": "join", "right_source": table_endpoint(tables_dir, "shop_orders"),
             "join_type": "inner", "left_columns": ["order_id", "customer_id"],
             "right_columns": ["order_id", "customer_id"]},
            {"type": "rename_column", "rename_columns": {"order_status": "old_status"}},
            {"type": "select", "columns": ["change_seq", "order_id", "customer_id", "op",
                                           "new_status", "old_status"]},
        ]})


UPDATES_MATCHING_ORDER_CUSTOMER_SQL = """
SELECT u.change_seq, u.order_id, u.customer_id, u.op, u.order_status AS new_status,
       o.order_status AS old_status
FROM order_updates u JOIN shop_orders o
  ON u.order_id = o.order_id AND u.customer_id = o.customer_id
"""


def _shoppers_vs_orders(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    return build(spark, {
        "source": table_endpoint(tables_dir, "shoppers"),
        "transforms": [{"type": "join",
                        "right_source": table_endpoint(tables_dir, "shop_orders"),
                        "join_type": how, "left_columns": ["customer_id"],
                        "right_columns": ["customer_id"]}]})


def shoppers_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who placed at least one order (semi join)."""
    return _shoppers_vs_orders(spark, tables_dir, "left_semi")


def shoppers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who never placed an order (anti join)."""
    return _shoppers_vs_orders(spark, tables_dir, "left_anti")


SHOPPERS_WITH_ORDERS_SQL = """
SELECT * FROM shoppers s
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = s.customer_id)
"""
SHOPPERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = s.customer_id)
"""


def orphan_order_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids named by orders but missing from the customer table.

    The orders are reduced to one row per customer before the anti join.
    """
    orders = table(spark, tables_dir, "shop_orders").where(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    shoppers = table(spark, tables_dir, "shoppers").select("customer_id")
    return per_customer.join(shoppers, "customer_id", "left_anti")


ORPHAN_ORDER_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS n_orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)
GROUP BY customer_id
"""


# ---------------------------------------------------------------- change feed

def apply_order_updates(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change feed into the order table: updates, inserts and
    deletes, the latest change per order winning.

    The table starts as the snapshot and the changes are merged into it,
    rewriting only the order-id ranges they touch.  Each row remembers the
    change that set it, so merging the same changes again, or again after a
    stop, leaves the table as it is.  ``target`` names a table that an earlier
    run has written; without it a new one is begun.
    """
    if target is None:
        target = scratch_path(spark, "order_table")
        init_merged_table(table(spark, tables_dir, "shop_orders"), target, "order_id")
    merge_into_table(table(spark, tables_dir, "order_updates"), target, f"{target}-staging",
                     key="order_id", seq="change_seq", op="op",
                     value_columns=ORDER_VALUE_COLUMNS, changed_at="changed_at",
                     updated_at="updated_at")
    return read_merged_table(spark, target)


APPLY_ORDER_UPDATES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM order_updates),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY order_id
                                                    ORDER BY change_seq DESC) = 1)
SELECT o.* FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.order_id = o.order_id)
UNION ALL
SELECT order_id, customer_id, order_date, order_status, total_amount, payment_method,
       changed_at AS updated_at
FROM last WHERE op <> 'delete'
"""


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order: the snapshot row and each change, with
    the change that replaced it (``valid_to_seq``, NULL for the latest) and
    whether it is the current, undeleted row.

    Versions are scanned per order from the newest down, bucketed by ranges
    of ``change_seq``, so an order changed very often is spread over tasks.
    """
    snapshot = table(spark, tables_dir, "shop_orders").select(
        "order_id", F.lit(None).cast("long").alias("version_seq"), F.lit("snapshot").alias("op"),
        *ORDER_VALUE_COLUMNS, F.col("updated_at").alias("valid_from"))
    changes = dedupe_by_key(table(spark, tables_dir, "order_updates"), ["change_seq"]).select(
        "order_id", F.col("change_seq").alias("version_seq"), "op", *ORDER_VALUE_COLUMNS,
        F.col("changed_at").alias("valid_from"))
    versions = snapshot.unionByName(changes).withColumn(
        "__newest_first", F.coalesce(-F.col("version_seq"), F.lit((1 << 63) - 1)))
    scanned = ordered_scan(versions, keys=["order_id"], order=["__newest_first"],
                           bucket=F.floor(F.col("__newest_first") / F.lit(1 << 20)),
                           carry=["version_seq"])
    return scanned.select(
        "order_id", "version_seq", "op", *ORDER_VALUE_COLUMNS, "valid_from",
        F.col("prev_version_seq").alias("valid_to_seq"),
        (F.col("prev_version_seq").isNull() & (F.col("op") != "delete")).alias("is_current"))


ORDER_VERSIONS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM order_updates),
v AS (SELECT order_id, CAST(NULL AS BIGINT) AS version_seq, 'snapshot' AS op, customer_id,
             order_date, order_status, total_amount, payment_method, updated_at AS valid_from
      FROM shop_orders
      UNION ALL
      SELECT order_id, change_seq, op, customer_id, order_date, order_status, total_amount,
             payment_method, changed_at FROM ch)
SELECT *, lead(version_seq) OVER w AS valid_to_seq,
       lead(version_seq) OVER w IS NULL AND op <> 'delete' AS is_current
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY version_seq NULLS FIRST)
"""


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each status follows another in an order's change history.

    Changes are scanned per order in ``change_seq`` order, bucketed by ranges
    of ``change_seq`` so an order with a huge history is split across tasks.
    """
    changes = dedupe_by_key(table(spark, tables_dir, "order_updates"), ["change_seq"])
    scanned = ordered_scan(changes.select("order_id", "change_seq", "order_status"),
                           keys=["order_id"], order=["change_seq"],
                           bucket=F.floor(F.col("change_seq") / F.lit(1 << 20)),
                           carry=["order_status"])
    return (scanned.where(F.col("seq") > 1)
            .groupBy(F.col("prev_order_status").alias("from_status"),
                     F.col("order_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n")))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH ch AS (SELECT DISTINCT change_seq, order_id, order_status FROM order_updates),
seq AS (SELECT order_status AS to_status,
               lag(order_status) OVER (PARTITION BY order_id ORDER BY change_seq) AS from_status,
               row_number() OVER (PARTITION BY order_id ORDER BY change_seq) AS rn
        FROM ch)
SELECT from_status, to_status, count(*) AS n FROM seq WHERE rn > 1 GROUP BY 1, 2
"""


# ---------------------------------------------------------------- quality

def order_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with ``is_valid`` and the codes of the checks it fails."""
    orders = table(spark, tables_dir, "shop_orders")
    known = table(spark, tables_dir, "shoppers").select(
        "customer_id", F.lit(True).alias("__known"))
    flagged = orders.join(known, "customer_id", "left")
    status = trim_upper(F.col("order_status"))
    return with_reasons(flagged, [
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("__known").isNull()),
        ("null_date", F.col("order_date").isNull()),
        ("null_amount", F.col("total_amount").isNull()),
        ("negative_amount", F.col("total_amount") < 0),
        ("bad_status", F.col("order_status").isNull()
         | ~F.coalesce(status, F.lit("")).isin(*ORDER_STATUSES)),
        ("null_payment", F.col("payment_method").isNull()),
    ]).drop("__known")


def order_quality_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate orders; write clean rows and quarantined rows with reasons.

    Rows are written once, split by validity into a clean folder and a
    quarantine folder; the result lists every order's verdict.
    """
    root = scratch_path(spark, "order_quality")
    write_split(order_quality_flags(spark, tables_dir), root)
    return spark.read.parquet(root).select(
        "order_id", F.col("is_valid").cast("boolean").alias("is_valid"), "reasons")


ORDER_QUALITY_QUARANTINE_SQL = """
WITH f AS (
  SELECT o.order_id, list_filter([
     CASE WHEN o.customer_id IS NULL THEN 'null_customer' END,
     CASE WHEN o.customer_id IS NOT NULL AND s.customer_id IS NULL THEN 'unknown_customer' END,
     CASE WHEN o.order_date IS NULL THEN 'null_date' END,
     CASE WHEN o.total_amount IS NULL THEN 'null_amount' END,
     CASE WHEN o.total_amount < 0 THEN 'negative_amount' END,
     CASE WHEN o.order_status IS NULL OR upper(regexp_replace(o.order_status, '^\\s+|\\s+$', '', 'g')) NOT IN
          ('PAID','SHIPPED','DELIVERED','CANCELLED','PENDING','REFUNDED') THEN 'bad_status' END,
     CASE WHEN o.payment_method IS NULL THEN 'null_payment' END], lambda x: x IS NOT NULL) AS reasons
  FROM shop_orders o LEFT JOIN shoppers s ON o.customer_id = s.customer_id)
SELECT order_id, len(reasons) = 0 AS is_valid, reasons FROM f
"""


# ---------------------------------------------------------------- mixes and windows

def segment_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment method within each customer segment.

    Orders are first counted per (customer, payment), so the join with the
    customer table moves one row per pair instead of every order.
    """
    orders = table(spark, tables_dir, "shop_orders")
    per_customer = orders.groupBy(
        "customer_id",
        F.coalesce(trim_lower(F.col("payment_method")), F.lit("unknown")).alias("payment"),
    ).agg(F.count(F.lit(1)).alias("n"))
    shoppers = table(spark, tables_dir, "shoppers").select("customer_id", "customer_segment")
    joined = per_customer.join(shoppers, "customer_id", "left")
    counts = joined.groupBy(
        F.coalesce(trim_lower(F.col("customer_segment")), F.lit("unknown")).alias("segment"),
        "payment",
    ).agg(F.sum("n").alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy("segment"))
    return counts.withColumn("share", F.col("n_orders") / total)


SEGMENT_PAYMENT_MIX_SQL = """
WITH j AS (
  SELECT coalesce(nullif(lower(regexp_replace(s.customer_segment, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS segment,
         coalesce(nullif(lower(regexp_replace(o.payment_method, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS payment
  FROM shop_orders o LEFT JOIN shoppers s ON o.customer_id = s.customer_id),
c AS (SELECT segment, payment, count(*) AS n_orders FROM j GROUP BY 1, 2)
SELECT segment, payment, n_orders,
       n_orders / sum(n_orders) OVER (PARTITION BY segment) AS share
FROM c
"""


def latest_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent order (null dates last, then highest id).

    A ``max_by`` aggregate combines partially before the shuffle, so a
    customer with a huge order history costs one row per partition.
    """
    orders = table(spark, tables_dir, "shop_orders").where(F.col("customer_id").isNotNull())
    rank_key = F.struct(F.col("order_date").isNotNull(), F.col("order_date"), F.col("order_id"))
    best = orders.groupBy("customer_id").agg(F.max_by(
        F.struct("order_id", "order_date", "total_amount"), rank_key).alias("o"))
    return best.select("customer_id", "o.order_id", "o.order_date", "o.total_amount")


LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, order_date, total_amount FROM shop_orders
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY order_date DESC NULLS LAST, order_id DESC) = 1
"""


def customer_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running spend, position and days since the previous order, per customer.

    The scan is bucketed by (order date, range of 2^20 order ids).  The
    bucket never decreases along (order_date, order_id), and since order ids
    are unique no bucket holds more than 2^20 rows, however many orders one
    customer has.
    """
    orders = table(spark, tables_dir, "shop_orders").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("order_id", "customer_id", "order_date", "total_amount")
    bucket = F.struct(F.col("order_date"), F.floor(F.col("order_id") / F.lit(1 << 20)))
    scanned = ordered_scan(orders, keys=["customer_id"], order=["order_date", "order_id"],
                           bucket=bucket, carry=["order_date"],
                           running_sums=["total_amount"])
    return scanned.select(
        "order_id", "customer_id", F.col("seq").alias("order_seq"),
        F.col("running_total_amount").cast("decimal(22,2)").alias("running_amount"),
        F.datediff("order_date", "prev_order_date").alias("days_since_prev"))


CUSTOMER_RUNNING_TOTALS_SQL = """
SELECT order_id, customer_id,
  CAST(row_number() OVER w AS INTEGER) AS order_seq,
  sum(total_amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount,
  CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_prev
FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


# ---------------------------------------------------------------- cohorts

def _active_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = table(spark, tables_dir, "shop_orders")
    return orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                        & _not_cancelled(F.col("order_status")))


def _customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, month index) with the customer's first month index."""
    months = _active_orders(spark, tables_dir).select(
        "customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("m")
    ).distinct()
    first = months.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    return months.join(first, "customer_id")


def _month_label(m) -> F.Column:
    return F.format_string("%04d-%02d", (m / 12).cast("int"), (m % 12 + 1).cast("int"))


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, ordering customers who are new and who ordered before."""
    cm = _customer_months(spark, tables_dir)
    return cm.groupBy("m").agg(
        F.count(F.when(F.col("m") == F.col("first_m"), 1)).alias("n_new"),
        F.count(F.when(F.col("m") > F.col("first_m"), 1)).alias("n_returning"),
    ).select(_month_label(F.col("m")).alias("month"), "n_new", "n_returning")


NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month
           FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
             AND (order_status IS NULL OR upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) <> 'CANCELLED')),
f AS (SELECT customer_id, min(month) AS first_month FROM o GROUP BY 1)
SELECT month, count(*) FILTER (WHERE month = first_month) AS n_new,
       count(*) FILTER (WHERE month > first_month) AS n_returning
FROM o JOIN f USING (customer_id) GROUP BY month
"""


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order-month cohort active N months later."""
    cm = _customer_months(spark, tables_dir)
    sizes = cm.where(F.col("m") == F.col("first_m")).groupBy("first_m").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    active = cm.groupBy("first_m", (F.col("m") - F.col("first_m")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_customers"))
    return active.join(sizes, "first_m").select(
        _month_label(F.col("first_m")).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "n_customers", "cohort_size")


MONTHLY_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id,
                  year(order_date) * 12 + month(order_date) - 1 AS m
           FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
             AND (order_status IS NULL OR upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) <> 'CANCELLED')),
f AS (SELECT customer_id, min(m) AS fm FROM o GROUP BY 1),
sz AS (SELECT fm, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT printf('%04d-%02d', fm // 12, fm % 12 + 1) AS cohort_month,
       CAST(m - fm AS INTEGER) AS months_since, count(*) AS n_customers,
       any_value(cohort_size) AS cohort_size
FROM o JOIN f USING (customer_id) JOIN sz USING (fm) GROUP BY fm, m - fm
"""


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of order amounts (rank error at most 1/10000).

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    sketches, so memory does not grow with the table.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    orders = table(spark, tables_dir, "shop_orders")
    deciles = orders.agg(F.percentile_approx("total_amount", qs, 10000).alias("a"))
    return deciles.select(F.posexplode("a").alias("i", "amount")).select(
        ((F.col("i") + 1) / F.lit(10.0)).alias("q"), F.col("amount").cast("decimal(12,2)"))


# ---------------------------------------------------------------- single steps

def large_paid_orders_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter step: paid orders of 50 or more (exact text comparison)."""
    return build(spark, _orders_job(tables_dir, {
        "type": "filter", "condition": "order_status = 'PAID' AND total_amount >= 50"}))


LARGE_PAID_ORDERS_FILTER_SQL = """
SELECT * FROM shop_orders WHERE order_status = 'PAID' AND total_amount >= 50
"""


def order_columns_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select step: three columns in the listed order."""
    return build(spark, _orders_job(tables_dir, {
        "type": "select", "columns": ["total_amount", "order_id", "order_date"]}))


ORDER_COLUMNS_SELECT_SQL = "SELECT total_amount, order_id, order_date FROM shop_orders"


def order_columns_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename step, applied in sorted order; a missing name is ignored."""
    return build(spark, _orders_job(tables_dir, {
        "type": "rename_column",
        "rename_columns": {"order_id": "id", "customer_id": "cust_id",
                           "order_date": "date", "updated_by": "editor"}}))


ORDER_COLUMNS_RENAME_SQL = """
SELECT order_id AS id, customer_id AS cust_id, order_date AS date, order_status,
       total_amount, payment_method, updated_at FROM shop_orders
"""


def order_month_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-column steps: normalise payment_method in place, append order_month."""
    return build(spark, _orders_job(
        tables_dir,
        {"type": "add_column", "name": "payment_method",
         "expression": r"lower(regexp_replace(payment_method, '^\\s+|\\s+$', ''))"},
        {"type": "add_column", "name": "order_month",
         "expression": "date_format(order_date, 'yyyy-MM')"}))


ORDER_MONTH_ADD_SQL = """
SELECT order_id, customer_id, order_date, order_status, total_amount,
       lower(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')) AS payment_method, updated_at,
       strftime(order_date, '%Y-%m') AS order_month
FROM shop_orders
"""


def order_flag_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags from comparison, IN, BETWEEN, LIKE and IS NULL."""
    flags = {
        "is_big": "total_amount >= 500",
        "is_card_or_wallet": "payment_method IN ('card', 'wallet')",
        "in_2024": "order_date BETWEEN DATE'2024-01-01' AND DATE'2024-12-31'",
        "is_cancel_like": "order_status LIKE 'CANCEL%'",
        "no_customer": "customer_id IS NULL",
    }
    steps = [{"type": "add_column", "name": k, "expression": v} for k, v in flags.items()]
    steps.append({"type": "select", "columns": ["order_id", *flags]})
    return build(spark, _orders_job(tables_dir, *steps))


ORDER_FLAG_PREDICATES_SQL = """
SELECT order_id, total_amount >= 500 AS is_big,
       payment_method IN ('card', 'wallet') AS is_card_or_wallet,
       order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AS in_2024,
       order_status LIKE 'CANCEL%' AS is_cancel_like,
       customer_id IS NULL AS no_customer
FROM shop_orders
"""


def order_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month text, year, ISO weekday, quarter start, day offsets, due date."""
    parts = {
        "order_month": "date_format(order_date, 'yyyy-MM')",
        "order_year": "year(order_date)",
        "iso_weekday": "weekday(order_date) + 1",
        "quarter_start": "trunc(order_date, 'quarter')",
        "days_since_start": "datediff(order_date, DATE'2023-01-01')",
        "due_date": "date_add(order_date, 14)",
    }
    steps = [{"type": "add_column", "name": k, "expression": v} for k, v in parts.items()]
    steps.append({"type": "select", "columns": ["order_id", *parts]})
    return build(spark, _orders_job(tables_dir, *steps))


ORDER_DATE_PARTS_SQL = """
SELECT order_id, strftime(order_date, '%Y-%m') AS order_month,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(isodow(order_date) AS INTEGER) AS iso_weekday,
       CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
       CAST(order_date - DATE '2023-01-01' AS INTEGER) AS days_since_start,
       CAST(order_date + INTERVAL 14 DAY AS DATE) AS due_date
FROM shop_orders
"""


def order_amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CASE banding, NULL replacement and casts."""
    exprs = {
        "band": ("CASE WHEN total_amount IS NULL THEN 'unknown' WHEN total_amount < 0 "
                 "THEN 'refund' WHEN total_amount = 0 THEN 'zero' WHEN total_amount < 50 "
                 "THEN 'small' WHEN total_amount < 500 THEN 'medium' ELSE 'large' END"),
        "payment": "coalesce(payment_method, 'unknown')",
        "whole_amount": "CAST(total_amount AS INT)",
        "status_code_num": "TRY_CAST(order_status AS INT)",
    }
    steps = [{"type": "add_column", "name": k, "expression": v} for k, v in exprs.items()]
    steps.append({"type": "select", "columns": ["order_id", *exprs]})
    return build(spark, _orders_job(tables_dir, *steps))


ORDER_AMOUNT_BANDS_SQL = """
SELECT order_id,
  CASE WHEN total_amount IS NULL THEN 'unknown' WHEN total_amount < 0 THEN 'refund'
       WHEN total_amount = 0 THEN 'zero' WHEN total_amount < 50 THEN 'small'
       WHEN total_amount < 500 THEN 'medium' ELSE 'large' END AS band,
  coalesce(payment_method, 'unknown') AS payment,
  CAST(trunc(total_amount) AS INTEGER) AS whole_amount,
  TRY_CAST(order_status AS INTEGER) AS status_code_num
FROM shop_orders
"""


def shopper_text_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean names, normalised segments, email domains and name hashes."""
    shoppers = table(spark, tables_dir, "shoppers")
    name = squash_spaces(F.col("customer_name"))
    at = F.locate("@", F.reverse(F.col("email")))
    domain = F.when(at > 0, F.lower(F.substring_index(F.col("email"), "@", -1)))
    return shoppers.select(
        "customer_id", name.alias("name_clean"),
        trim_lower(F.col("customer_segment")).alias("segment_norm"),
        domain.alias("email_domain"), F.sha2(name, 256).alias("name_sha256"))


SHOPPER_TEXT_CLEANUP_SQL = """
SELECT customer_id,
  regexp_replace(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS name_clean,
  nullif(lower(regexp_replace(customer_segment, '^\\s+|\\s+$', '', 'g')), '') AS segment_norm,
  CASE WHEN strpos(email, '@') > 0 THEN lower(split_part(email, '@', -1)) END AS email_domain,
  sha256(regexp_replace(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_sha256
FROM shoppers
"""


def order_status_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statuses each changed order went through, joined by '>' in the order of its changes.

    Re-delivered changes are identical, so the set of (change, status) pairs
    holds each change once.
    """
    status = F.when(F.col("op") == "delete", "DELETED").otherwise(
        F.coalesce(F.upper(F.trim("order_status")), F.lit("NONE")))
    changes = F.array_sort(F.collect_set(F.struct("change_seq", status.alias("status"))))
    per_order = table(spark, tables_dir, "order_updates").groupBy("order_id").agg(changes.alias("changes"))
    return per_order.select("order_id", F.array_join("changes.status", ">").alias("trail"),
                            F.size("changes").cast("long").alias("n_changes"))


ORDER_STATUS_TRAIL_SQL = """
SELECT order_id, string_agg(status, '>' ORDER BY change_seq) AS trail, count(*) AS n_changes
FROM (SELECT DISTINCT order_id, change_seq,
             CASE WHEN op = 'delete' THEN 'DELETED'
                  ELSE coalesce(upper(trim(order_status)), 'NONE') END AS status FROM order_updates)
GROUP BY order_id
"""
