"""Read an endpoint into a DataFrame and overwrite an endpoint with one.

Object stores and plain paths are read as Parquet, with the schema stored in
the files; databases through JDBC.  A write always replaces the target.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from etlforge.sources import databases, versions
from etlforge.sources import endpoints as ep


def read(spark: SparkSession, endpoint: dict, where: str = "source") -> DataFrame:
    """Load one endpoint lazily; nothing is scanned until an action runs."""
    ep.check_endpoint(endpoint, where)
    kind = endpoint["type"]
    if kind in (*ep.OBJECT_STORE_TYPES, "parquet"):
        if endpoint.get("versioned"):
            return versions.read_version(spark, ep.location(endpoint), options=ep.file_options(endpoint))
        return spark.read.options(**ep.file_options(endpoint)).parquet(ep.location(endpoint))
    return databases.read_table(spark, ep.jdbc_options(endpoint))


def read_matching(endpoint: dict, keys: DataFrame, columns: Mapping[str, str], where: str = "source") -> DataFrame:
    """Only the rows of a database endpoint that match ``keys`` (see ``databases.read_matching``)."""
    ep.check_endpoint(endpoint, where)
    return databases.read_matching(keys, ep.jdbc_options(endpoint), columns)


def write(df: DataFrame, endpoint: dict, where: str = "target") -> None:
    """Replace the target with ``df``.

    Object stores and paths: the folder is replaced by Parquet files, or, with
    ``versioned`` in the endpoint, gets a new version beside the earlier ones,
    which readers see only when it is complete.
    Databases: a new table is loaded and takes the old one's name in one
    transaction, unless ``options`` asks for ``truncate``.
    """
    ep.check_endpoint(endpoint, where)
    if endpoint["type"] in (*ep.OBJECT_STORE_TYPES, "parquet"):
        if endpoint.get("versioned"):
            versions.publish(df, ep.location(endpoint), options=ep.file_options(endpoint))
        else:
            df.write.options(**ep.file_options(endpoint)).mode("overwrite").parquet(ep.location(endpoint))
        return
    options = ep.jdbc_options(endpoint)
    if options.get("truncate", "false").lower() == "true":
        df.write.format("jdbc").options(**options).mode("overwrite").save()
    else:
        databases.replace_table(df, options)
