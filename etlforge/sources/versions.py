"""Parquet tables that are replaced whole, version by version.

A version's files go to a new folder below ``data``.  Only when all of them
are there does a row in the table of versions name the folder, so readers see
a version whole or not at all, and a write that stops leaves the version
before in place.  Earlier versions stay readable until someone removes their
folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version long, label string, folder string, written_at timestamp"


def versions(spark: SparkSession, root: str, options: Mapping[str, str] | None = None) -> list[Row]:
    """The table's versions, oldest first: version, label, folder, written_at."""
    try:
        found = spark.read.options(**(options or {})).schema(VERSIONS).parquet(f"{root}/_versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return found.orderBy("version", "folder").collect()


def _name(spark: SparkSession, root: str, folders: list[tuple[str | None, str]], options: Mapping[str, str]) -> int:
    """Make folders that are complete the newest versions, in one file and thus at once."""
    last = versions(spark, root, options)
    number = last[-1]["version"] if last else 0
    rows = [(number + i, label, folder) for i, (label, folder) in enumerate(folders, 1)]
    (spark.createDataFrame(rows, "version long, label string, folder string").coalesce(1)
     .withColumn("written_at", F.current_timestamp()).write.options(**options).mode("append").parquet(f"{root}/_versions"))
    return number + len(folders)


def publish(df: DataFrame, root: str, label: str | None = None, options: Mapping[str, str] | None = None) -> int:
    """Write ``df`` as the table's next version and return its number.

    If two writers publish at once, both versions are kept under one number
    and all readers take the same one of them as the newer.
    """
    options = dict(options or {})
    folder = f"data/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(f"{root}/{folder}")
    return _name(df.sparkSession, root, [(label, folder)], options)


def publish_each(df: DataFrame, root: str, by: str, options: Mapping[str, str] | None = None) -> int:
    """Write one version for each value of the column ``by``, in ascending order, with one job.

    The value is the version's label and not among its columns.
    """
    options = dict(options or {})
    folder = f"data/{uuid.uuid4().hex}"
    df = df.withColumn(by, F.col(by).cast("string"))
    # Rebalancing gathers a version's rows in few files, and splits a large version over several tasks
    df.hint("rebalance", F.col(by)).write.options(**options).partitionBy(by).parquet(f"{root}/{folder}")
    labels = [row[0] for row in df.select(by).distinct().orderBy(by).collect()]
    return _name(df.sparkSession, root, [(label, f"{folder}/{by}={label}") for label in labels], options)


def read_version(spark: SparkSession, root: str, version: int | None = None, label: str | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """The newest version, or the newest with this number or label."""
    found = [v for v in versions(spark, root, options)
             if version in (None, v["version"]) and label in (None, v["label"])]
    if not found:
        raise FileNotFoundError(f"no such version of the table at {root}")
    return spark.read.options(**(options or {})).parquet(f"{root}/{found[-1]['folder']}")
