"""What the source tables hold, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from etlforge.reports.common import table

SOURCE_TABLES = ("shop_orders", "shoppers", "order_updates", "products", "stores", "store_txns", "app_logs")


def profile(df: DataFrame, name: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs, blank texts and exact distinct values.

    Spark counts the distinct values of all columns in one pass, combined
    within each partition before they are shuffled by value.
    """
    def measures(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        blank = F.count_if(F.trim(column) == "") if isinstance(field.dataType, StringType) else F.lit(0).cast("long")
        return F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                        F.count(F.lit(1)).alias("n_rows"), F.count_if(column.isNull()).alias("n_null"),
                        blank.alias("n_blank"), F.count_distinct(column).alias("n_distinct"))

    return df.agg(F.array(*map(measures, df.schema)).alias("columns")).select(F.inline("columns"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every source table, all stored rows counted."""
    return reduce(DataFrame.unionByName, [profile(table(spark, tables_dir, name), name) for name in SOURCE_TABLES])
