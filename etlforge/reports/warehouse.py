"""Sales in a star schema with lasting keys, and the days for which stores sent none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlforge.operators.dedupe import dedupe_by_key
from etlforge.operators.sequences import numbered
from etlforge.reports.common import table
from etlforge.session import saved, scratch_path
from etlforge.sources.versions import publish, read_version, versions


def load_dimension(members: DataFrame, root: str, id_col: str, key_col: str) -> DataFrame:
    """Publish a dimension with one numbered row for each id, and return it.

    Ids that an earlier load has numbered keep their numbers, also when
    ``members`` no longer has them; new ones get the numbers that follow.
    ``members`` has an id once; NULL is an id like any other.
    """
    spark = members.sparkSession
    if not versions(spark, root):
        publish(numbered(members, id_col, key_col), root)
        return read_version(spark, root)
    known = read_version(spark, root)
    same = lambda a, b: F.col(f"{a}.{id_col}").eqNullSafe(F.col(f"{b}.{id_col}"))
    new = members.alias("m").join(known.alias("k"), same("m", "k"), "left_anti")
    last = known.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]
    newest = known.select(key_col, id_col).alias("k").join(members.alias("m"), same("k", "m"), "left").select(
        f"k.{key_col}", f"k.{id_col}", *[f"m.{c}" for c in members.columns if c != id_col])
    publish(newest.unionByName(numbered(new, id_col, key_col, last)), root)
    return read_version(spark, root)


def load_sales_star(sales: DataFrame, products: DataFrame, stores: DataFrame, root: str) -> DataFrame:
    """Load dimensions and facts below ``root`` and return the fact table.

    Products and stores that only sales name are members without attributes,
    and so is the store of sales that name none.  Copies of a transaction
    count once.  Each table is published as a whole; facts come last, so their
    keys are always there.
    """
    spark = sales.sparkSession
    facts = dedupe_by_key(sales, ["transaction_id"])

    def members(known: DataFrame, id_col: str) -> DataFrame:
        listed = known.withColumn("is_known", F.lit(True))
        named = sales.select(id_col).distinct()
        if id_col == "store_id":
            named = named.union(spark.createDataFrame([(None,)], named.schema)).distinct()
        return listed.unionByName(named.join(known.select(id_col), id_col, "left_anti").withColumn("is_known", F.lit(False)), allowMissingColumns=True)

    product_dim = load_dimension(members(products, "product_id"), f"{root}/products", "product_id", "product_key")
    store_dim = load_dimension(members(stores, "store_id"), f"{root}/stores", "store_id", "store_key")
    keyed = (facts.alias("f")
             .join(product_dim.select("product_key", "product_id", F.col("is_known").alias("product_known")).alias("p"), F.expr("f.product_id = p.product_id"))
             .join(store_dim.select("store_key", "store_id", F.col("is_known").alias("store_known")).alias("s"), F.expr("f.store_id <=> s.store_id"))
             .select("transaction_id", "product_key", "store_key", F.date_format("transaction_date", "yyyyMMdd").cast("int").alias("date_key"),
                     "quantity", "sales_amount", F.coalesce("product_known", F.lit(False)).alias("product_known"),
                     F.coalesce("store_known", F.lit(False)).alias("store_known")))
    publish(keyed, f"{root}/sales")
    return read_version(spark, f"{root}/sales")


def sales_star_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The fact table of the sales star schema, loaded with its dimensions."""
    return load_sales_star(*[table(spark, tables_dir, name) for name in ("store_txns", "products", "stores")],
                           root or scratch_path(spark, "sales-star"))


def store_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of days on which an open store sent no sales."""
    sent = table(spark, tables_dir, "store_txns").select("store_id", F.col("transaction_date").alias("day")).where("day IS NOT NULL")
    start, end = sent.agg(F.min("day"), F.max("day")).first()
    opened = table(spark, tables_dir, "stores").select(
        "store_id", F.greatest("opened_on", F.lit(start)).alias("since"), F.least("closed_on", F.lit(end)).alias("until")).where("since <= until")
    days = (sent.distinct().join(opened, "store_id").where("day BETWEEN since AND until").select("store_id", "day")
            # The days before and after its time bound a store's first and last gap
            .union(opened.select("store_id", F.explode(F.array(F.date_sub("since", 1), F.date_add("until", 1))))))
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    return days.select("store_id", F.date_add("day", 1).alias("gap_start"), F.date_sub(following, 1).alias("gap_end")).where(
        "gap_start <= gap_end").withColumn("n_days", F.datediff("gap_end", "gap_start") + 1)


STORE_FEED_GAPS_SQL = """
WITH p AS (SELECT min(transaction_date) AS a, max(transaction_date) AS z FROM store_txns),
d AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM p),
m AS (SELECT s.store_id, d.day FROM stores s, d
      WHERE d.day >= coalesce(s.opened_on, d.day) AND d.day <= coalesce(s.closed_on, d.day)
        AND NOT EXISTS (SELECT 1 FROM store_txns t WHERE t.store_id = s.store_id AND t.transaction_date = d.day)),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INT) AS run FROM m)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS n_days FROM g GROUP BY store_id, run
"""
