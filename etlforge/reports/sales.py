"""Reports over sales transactions landed in object storage, with the product
and store dimensions.

Re-delivered sales rows are identical copies sharing a ``transaction_id``;
reports that need one row per transaction deduplicate on that key first.
Where a report joins a dimension, the transactions are aggregated down to one
row per dimension key before the join wherever the result allows it, so a
product holding a tenth of all sales costs one row per partition in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.functions.text import trim_lower, trim_upper
from etlforge.functions.time import MICROS_PER_DAY, month_text, utc_midnight
from etlforge.operators.dedupe import dedupe_by_key
from etlforge.operators.merge import add_missing_rows, begin_table, table_identity
from etlforge.operators.quality import with_reasons, write_split
from etlforge.plans.job import build
from etlforge.reports.common import replace_table, table, table_endpoint
from etlforge.session import scratch_path

SALES_CHANNELS = ("pos", "web", "app", "phone")

# Fixed conversion rates to EUR, per ISO currency code.
EUR_RATES = {"EUR": "1", "USD": "0.92", "GBP": "1.17", "JPY": "0.0062"}


def unique_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with re-delivered copies removed: one row per transaction_id."""
    return dedupe_by_key(table(spark, tables_dir, "store_txns"), ["transaction_id"])


def _txns_job(tables_dir: str, *steps: dict) -> dict:
    return {"source": table_endpoint(tables_dir, "store_txns"), "transforms": list(steps)}


# ---------------------------------------------------------------- aggregates

def store_revenue_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales amount per store, every stored row counted."""
    return build(spark, _txns_job(tables_dir, {
        "type": "groupby_agg", "groupby_cols": ["store_id"],
        "aggregations": {"sales_amount": "sum"}}))


STORE_REVENUE_SUM_SQL = """
SELECT store_id, sum(sales_amount) AS sales_amount_sum FROM store_txns GROUP BY store_id
"""


def store_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sale date and latest landing time per store."""
    return build(spark, _txns_job(tables_dir, {
        "type": "groupby_agg", "groupby_cols": ["store_id"],
        "aggregations": {"transaction_date": "min", "loaded_at": "max"}}))


STORE_DATE_RANGE_SQL = """
SELECT store_id, min(transaction_date) AS transaction_date_min, max(loaded_at) AS loaded_at_max
FROM store_txns GROUP BY store_id
"""


def dedupe_store_txns(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean sales table: one row per transaction, nothing else changed."""
    return replace_table(unique_txns(spark, tables_dir), "clean_store_txns", target)


DEDUPE_STORE_TXNS_SQL = "SELECT DISTINCT * FROM store_txns"


def daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, transactions and units per store, with store attributes.

    The store dimension joins the daily aggregate (one row per store and
    day), not the transactions.
    """
    txns = unique_txns(spark, tables_dir).where(
        F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull())
    daily = txns.groupBy("transaction_date", "store_id").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("n_txns"),
        F.sum("quantity").cast("long").alias("units"))
    stores = table(spark, tables_dir, "stores").select("store_id", "store_name", "country_code")
    return daily.join(stores, "store_id", "left").select(
        "transaction_date", "store_id", "store_name", "country_code", "revenue", "n_txns", "units")


DAILY_STORE_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM store_txns
           WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL)
SELECT t.transaction_date, t.store_id, any_value(s.store_name) AS store_name,
       any_value(s.country_code) AS country_code, sum(t.sales_amount) AS revenue,
       count(*) AS n_txns, CAST(sum(t.quantity) AS BIGINT) AS units
FROM t LEFT JOIN stores s ON t.store_id = s.store_id
GROUP BY t.transaction_date, t.store_id
"""


def category_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, transactions and units per product category.

    Sales are first reduced to one row per (month, product); only that goes
    through the join with the catalogue and the final grouping by category.
    """
    txns = unique_txns(spark, tables_dir).where(F.col("transaction_date").isNotNull())
    per_product = txns.groupBy(month_text("transaction_date").alias("month"), "product_id").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("n_txns"),
        F.sum("quantity").alias("units"))
    products = table(spark, tables_dir, "products").select(
        "product_id", F.lit(True).alias("__known"),
        trim_lower(F.col("category")).alias("__category"))
    joined = per_product.join(products, "product_id", "left")
    category = (F.when(F.col("__known").isNull(), F.lit("unknown"))
                .otherwise(F.coalesce(F.col("__category"), F.lit("uncategorized"))))
    return joined.groupBy("month", category.alias("category")).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("n_txns").alias("n_txns"), F.sum("units").cast("long").alias("units"))


CATEGORY_REVENUE_MONTHLY_SQL = """
WITH t AS (SELECT DISTINCT * FROM store_txns WHERE transaction_date IS NOT NULL)
SELECT strftime(t.transaction_date, '%Y-%m') AS month,
       CASE WHEN p.product_id IS NULL THEN 'unknown'
            ELSE coalesce(nullif(lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')), ''),
                          'uncategorized') END AS category,
       sum(t.sales_amount) AS revenue, count(*) AS n_txns,
       CAST(sum(t.quantity) AS BIGINT) AS units
FROM t LEFT JOIN products p ON t.product_id = p.product_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- quality and checks

def _flag_dimensions(txns: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    products = table(spark, tables_dir, "products").select(
        "product_id", F.lit(True).alias("__known_product"))
    stores = table(spark, tables_dir, "stores").select(
        "store_id", F.lit(True).alias("__known_store"))
    return txns.join(products, "product_id", "left").join(stores, "store_id", "left")


def txn_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction with ``is_valid`` and the failed checks."""
    flagged = _flag_dimensions(unique_txns(spark, tables_dir), spark, tables_dir)
    late = (F.unix_micros(F.col("loaded_at"))
            - F.unix_micros(utc_midnight(F.col("transaction_date")))) > 2 * MICROS_PER_DAY
    return with_reasons(flagged, [
        ("unknown_product", F.col("__known_product").isNull()),
        ("null_store", F.col("store_id").isNull()),
        ("unknown_store", F.col("store_id").isNotNull() & F.col("__known_store").isNull()),
        ("null_amount", F.col("sales_amount").isNull()),
        ("null_date", F.col("transaction_date").isNull()),
        ("null_currency", F.col("currency").isNull()),
        ("late_load", F.col("transaction_date").isNotNull() & late),
    ]).drop("__known_product", "__known_store")


def txn_quality_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate deduplicated sales; write clean rows and a quarantine with reasons."""
    root = scratch_path(spark, "txn_quality")
    write_split(txn_quality_flags(spark, tables_dir), root)
    return spark.read.parquet(root).select(
        "transaction_id", F.col("is_valid").cast("boolean").alias("is_valid"), "reasons")


TXN_QUALITY_QUARANTINE_SQL = """
WITH t AS (SELECT DISTINCT * FROM store_txns),
f AS (
  SELECT t.transaction_id, list_filter([
    CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
    CASE WHEN t.store_id IS NULL THEN 'null_store' END,
    CASE WHEN t.store_id IS NOT NULL AND s.store_id IS NULL THEN 'unknown_store' END,
    CASE WHEN t.sales_amount IS NULL THEN 'null_amount' END,
    CASE WHEN t.transaction_date IS NULL THEN 'null_date' END,
    CASE WHEN t.currency IS NULL THEN 'null_currency' END,
    CASE WHEN t.transaction_date IS NOT NULL AND
              t.loaded_at > CAST(t.transaction_date AS TIMESTAMPTZ) + INTERVAL 2 DAY
         THEN 'late_load' END], lambda x: x IS NOT NULL) AS reasons
  FROM t LEFT JOIN products p ON t.product_id = p.product_id
         LEFT JOIN stores s ON t.store_id = s.store_id)
SELECT transaction_id, len(reasons) = 0 AS is_valid, reasons FROM f
"""


def unknown_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales rows naming a product or a store missing from its dimension."""
    flagged = _flag_dimensions(table(spark, tables_dir, "store_txns"), spark, tables_dir)
    missing_product = F.col("__known_product").isNull()
    missing_store = F.col("store_id").isNotNull() & F.col("__known_store").isNull()
    return flagged.where(missing_product | missing_store).select(
        "transaction_id", "product_id", "store_id", missing_product.alias("missing_product"),
        missing_store.alias("missing_store"))


UNKNOWN_PRODUCT_SALES_SQL = """
SELECT t.transaction_id, t.product_id, t.store_id, p.product_id IS NULL AS missing_product,
       t.store_id IS NOT NULL AND s.store_id IS NULL AS missing_store
FROM store_txns t LEFT JOIN products p ON t.product_id = p.product_id
                  LEFT JOIN stores s ON t.store_id = s.store_id
WHERE p.product_id IS NULL OR (t.store_id IS NOT NULL AND s.store_id IS NULL)
"""


def product_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean realised unit price per product against its list price."""
    txns = unique_txns(spark, tables_dir).where(
        (F.col("quantity") > 0) & F.col("sales_amount").isNotNull())
    # unit prices are averaged as decimals: exact, so the result does not
    # depend on the order in which partitions are combined
    unit = F.col("sales_amount") / F.col("quantity").cast("decimal(10,0)")
    per_product = txns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_txns"), F.avg(unit).alias("__avg"))
    products = table(spark, tables_dir, "products").where(
        F.col("list_price").isNotNull() & (F.col("list_price") > 0)).select(
        "product_id", "list_price")
    joined = per_product.join(products, "product_id")
    deviation = (F.col("__avg") - F.col("list_price")) / F.col("list_price") * 100
    return joined.select("product_id", "n_txns", F.col("__avg").cast("double").alias("avg_unit_price"),
                         "list_price", deviation.cast("double").alias("deviation_pct"))


PRODUCT_PRICE_DEVIATION_SQL = """
WITH t AS (SELECT DISTINCT * FROM store_txns WHERE quantity > 0 AND sales_amount IS NOT NULL)
SELECT t.product_id, count(*) AS n_txns,
       avg(CAST(t.sales_amount AS DOUBLE) / t.quantity) AS avg_unit_price,
       any_value(p.list_price) AS list_price,
       (avg(CAST(t.sales_amount AS DOUBLE) / t.quantity) - CAST(any_value(p.list_price) AS DOUBLE))
         / CAST(any_value(p.list_price) AS DOUBLE) * 100 AS deviation_pct
FROM t JOIN products p ON t.product_id = p.product_id
WHERE p.list_price IS NOT NULL AND p.list_price > 0
GROUP BY t.product_id
"""


# ---------------------------------------------------------------- rankings and windows

def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling products of each store by revenue.

    The window runs over the (store, product) aggregate, whose size is bounded
    by the catalogue, and Spark limits each window group before the shuffle.
    """
    txns = table(spark, tables_dir, "store_txns").where(F.col("store_id").isNotNull())
    revenue = txns.groupBy("store_id", "product_id").agg(F.sum("sales_amount").alias("revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc_nulls_last(),
                                               F.col("product_id").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    return ranked.select("store_id", F.col("rank").cast("int"), "product_id", "revenue")


TOP_PRODUCTS_PER_STORE_SQL = """
WITH r AS (SELECT store_id, product_id, sum(sales_amount) AS revenue
           FROM store_txns WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, CAST(rk AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
                               ORDER BY revenue DESC NULLS LAST, product_id) AS rk FROM r)
WHERE rk <= 5
"""


def rolling_7day_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per store and its trailing seven-calendar-day sum."""
    txns = table(spark, tables_dir, "store_txns").where(
        F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
    daily = txns.groupBy("store_id", "transaction_date").agg(
        F.sum("sales_amount").alias("revenue"))
    w = (Window.partitionBy("store_id").orderBy(F.unix_date("transaction_date"))
         .rangeBetween(-6, 0))
    return daily.withColumn("revenue_7d", F.sum("revenue").over(w).cast("decimal(22,2)"))


ROLLING_7DAY_STORE_REVENUE_SQL = """
WITH d AS (SELECT store_id, transaction_date, sum(sales_amount) AS revenue FROM store_txns
           WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT store_id, transaction_date, revenue,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY transaction_date
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
"""


# ---------------------------------------------------------------- row expressions

def txn_amount_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit price, cents, absolute quantity and a return flag per stored row."""
    exprs = {
        "unit_amount": ("CAST(round(try_divide(sales_amount, CAST(quantity AS DECIMAL(10,0))), 2)"
                        " AS DECIMAL(12,2))"),
        "amount_cents": "CAST(sales_amount * 100 AS BIGINT)",
        "abs_quantity": "abs(quantity)",
        "is_return": "quantity < 0",
    }
    steps = [{"type": "add_column", "name": k, "expression": v} for k, v in exprs.items()]
    steps.append({"type": "select", "columns": ["transaction_id", *exprs]})
    return build(spark, _txns_job(tables_dir, *steps))


TXN_AMOUNT_ARITHMETIC_SQL = """
SELECT transaction_id,
       CAST(CASE WHEN quantity <> 0 THEN round(CAST(sales_amount AS DECIMAL(38,10)) / quantity, 2) END
            AS DECIMAL(12,2)) AS unit_amount,
       CAST(sales_amount * 100 AS BIGINT) AS amount_cents,
       abs(quantity) AS abs_quantity, quantity < 0 AS is_return
FROM store_txns
"""


def txn_currency_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised currency codes and amounts in EUR at fixed rates."""
    txns = unique_txns(spark, tables_dir)
    code = trim_upper(F.col("currency"))
    rate = None
    for cur, value in EUR_RATES.items():
        branch = F.lit(value).cast("decimal(10,4)")
        rate = F.when(code == cur, branch) if rate is None else rate.when(code == cur, branch)
    amount = F.round(F.col("sales_amount") * rate, 2).cast("decimal(18,2)")
    return txns.select("transaction_id", code.alias("currency_code"), amount.alias("amount_eur"))


TXN_CURRENCY_NORMALISE_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, sales_amount,
                  nullif(upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')), '') AS code
           FROM store_txns)
SELECT transaction_id, code AS currency_code,
       CAST(round(sales_amount * CASE code WHEN 'EUR' THEN 1.0000 WHEN 'USD' THEN 0.9200
            WHEN 'GBP' THEN 1.1700 WHEN 'JPY' THEN 0.0062 END, 2) AS DECIMAL(18,2)) AS amount_eur
FROM t
"""


def store_channel_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store with one column per sales channel.

    The channel list is fixed, so the pivot is written as one conditional sum
    per channel: a single hash aggregation, partial before the shuffle, with
    no job to discover the distinct values.
    """
    txns = unique_txns(spark, tables_dir).where(F.col("store_id").isNotNull())
    return txns.groupBy("store_id").agg(*[
        F.sum(F.when(F.col("channel") == ch, F.col("sales_amount"))).alias(ch)
        for ch in SALES_CHANNELS])


STORE_CHANNEL_PIVOT_SQL = """
WITH t AS (SELECT DISTINCT * FROM store_txns WHERE store_id IS NOT NULL)
SELECT store_id,
       sum(sales_amount) FILTER (WHERE channel = 'pos') AS pos,
       sum(sales_amount) FILTER (WHERE channel = 'web') AS web,
       sum(sales_amount) FILTER (WHERE channel = 'app') AS app,
       sum(sales_amount) FILTER (WHERE channel = 'phone') AS phone
FROM t GROUP BY store_id
"""


# ---------------------------------------------------------------- multi-step job

def chained_join_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A job with two joins in a row, a grouping and a filter on the aggregate."""
    return build(spark, _txns_job(
        tables_dir,
        {"type": "join", "right_source": table_endpoint(tables_dir, "products"),
         "join_type": "inner", "left_columns": ["product_id"], "right_columns": ["product_id"]},
        {"type": "join", "right_source": table_endpoint(tables_dir, "stores"),
         "join_type": "inner", "left_columns": ["store_id"], "right_columns": ["store_id"]},
        {"type": "groupby_agg", "groupby_cols": ["category", "country_code"],
         "aggregations": {"sales_amount": "sum"}},
        {"type": "filter", "condition": "sales_amount_sum > 10000"}))


CHAINED_JOIN_REVENUE_JOB_SQL = """
SELECT p.category, s.country_code, sum(t.sales_amount) AS sales_amount_sum
FROM store_txns t JOIN products p ON t.product_id = p.product_id
                  JOIN stores s ON t.store_id = s.store_id
GROUP BY 1, 2 HAVING sum(t.sales_amount) > 10000
"""


def archive_sales(sales: DataFrame, archive: str, run: str, first: bool = False) -> None:
    """Add dated sales to the archive at ``archive``, one folder per month of sale.

    ``run`` names the load that brought a sale in.  ``first`` starts the
    archive anew; later loads rewrite only the months that gain sales.
    """
    dated = sales.where("transaction_date IS NOT NULL").select(
        "*", F.lit(run).alias("added_by"), month_text("transaction_date").alias("month"))
    if first:
        (dedupe_by_key(dated, ["transaction_id"]).hint("rebalance", F.col("month"))
         .write.mode("overwrite").partitionBy("month").parquet(archive))
        begin_table(sales.sparkSession, archive)
    else:
        add_missing_rows(dated, archive, f"{archive}-staging", "transaction_id", "month")


def late_sales_archive_merge(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Sales per month after those loaded from October 2024 on, late ones included, joined an archive of the rest.

    An archive that is already there is kept; only months that gain sales are rewritten.
    """
    archive = archive or scratch_path(spark, "sales-archive")
    sales = table(spark, tables_dir, "store_txns")
    late = F.col("loaded_at") >= F.timestamp_seconds(F.lit(1727740800))  # 2024-10-01 00:00 UTC
    if table_identity(spark, archive) is None:
        archive_sales(sales.where(~late), archive, "opening", first=True)
    archive_sales(sales.where(late), archive, "october")
    kept = spark.read.schema("sales_amount decimal(12,2), added_by string, month string").parquet(archive)
    return kept.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_txns"), F.count_if(F.col("added_by") == "october").alias("n_added"),
        F.sum("sales_amount").alias("revenue"))


LATE_SALES_ARCHIVE_MERGE_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS n_txns,
       count(*) FILTER (WHERE epoch(loaded_at) >= 1727740800) AS n_added, sum(sales_amount) AS revenue
FROM (SELECT DISTINCT transaction_id, transaction_date, loaded_at, sales_amount FROM store_txns
      WHERE transaction_date IS NOT NULL)
GROUP BY 1
"""
