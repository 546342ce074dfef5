"""Shared plumbing for the report queries: tables read and tables replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlforge.session import shared_dir


def table_endpoint(tables_dir: str, name: str) -> dict:
    """A Parquet endpoint for ``<tables_dir>/<name>.parquet``."""
    return {"type": "parquet", "path": f"{tables_dir.rstrip('/')}/{name}.parquet"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def replace_table(df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Overwrite the Parquet table at ``target`` with ``df`` and return it read back.

    Without a target it is the table ``name`` in the shared folder, so a rerun
    replaces the same table.
    """
    path = target or f"{shared_dir(df.sparkSession)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
