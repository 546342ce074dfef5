"""Versioned tables, database tables replaced in one go, balanced reads and reads by key."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from etlforge.plans.job import build
from etlforge.reports import logs
from etlforge.sources import databases, io, versions
from tests.oracle import assert_same, duck


def database(table: str, **options: str) -> dict:
    """A table in a database of this process alone."""
    return {"type": "jdbc", "url": f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", "table": table,
            "options": {"pushDownPredicate": "false", **options}}


def options_of(endpoint: dict) -> dict:
    return {"url": endpoint["url"], "dbtable": endpoint["table"], "pushDownPredicate": "false"}


def load(df, endpoint: dict) -> None:
    df.write.format("jdbc").options(**options_of(endpoint)).mode("overwrite").save()


def failing(spark):
    """Made-up rows, one of which cannot be computed."""
    return spark.range(0, 100, 1, 4).selectExpr("id", "1 / (id - 70) AS part")


# ---------------------------------------------------------------- versions

def test_a_stopped_write_leaves_the_version_before_in_place(spark, tmp_path):
    target = {"type": "parquet", "path": str(tmp_path / "t"), "versioned": True}
    with pytest.raises(FileNotFoundError):
        io.read(spark, target)
    io.write(spark.range(3), target)
    reader = io.read(spark, target)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        io.write(failing(spark), target)
    assert io.read(spark, target).count() == 3
    io.write(spark.range(5), target)
    assert (io.read(spark, target).count(), reader.count()) == (5, 3)
    assert [v.version for v in versions.versions(spark, target["path"])] == [1, 2]
    assert versions.read_version(spark, target["path"], version=1).count() == 3


def test_versions_by_label(spark, tmp_path):
    rows = spark.createDataFrame([("b", 1), ("a", 2), ("b", 3)], "day string, n int")
    assert versions.publish_each(rows, str(tmp_path), by="day") == 2
    assert [v.label for v in versions.versions(spark, str(tmp_path))] == ["a", "b"]
    assert sorted(tuple(r) for r in versions.read_version(spark, str(tmp_path), label="b").collect()) == [(1,), (3,)]


# ---------------------------------------------------------------- databases

def test_a_failed_load_leaves_the_old_rows_and_no_other_table(spark):
    target = database("people")
    io.write(spark.range(4), target)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        io.write(failing(spark), target)
    assert io.read(spark, target).count() == 4
    io.write(spark.range(2), target)
    assert io.read(spark, target).count() == 2
    tables = dict(target, table="(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t")
    assert [r[0] for r in io.read(spark, tables).collect()] == ["PEOPLE"]


def test_ranges_of_a_skewed_key_hold_at_most_twice_the_mean(spark):
    target = database("keys")
    # most keys lie close together, a few very far away
    load(spark.range(20_000).selectExpr("CASE WHEN id % 100 = 0 THEN id * 100000000000 ELSE id + 7 END AS k", "id AS v")
         .union(spark.sql("SELECT CAST(NULL AS BIGINT), -1L")), target)
    read = io.read(spark, dict(target, options={**target["options"], "partitionColumn": "k", "numPartitions": "8"}))
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_001 and len(sizes) >= 8 and max(sizes) <= 2 * 20_001 / 8
    assert read.select("v").distinct().count() == 20_001


def test_a_primary_key_is_found_and_used(spark):
    target = database("things")
    with databases.connection(spark, options_of(target)) as link:
        databases.execute(link, 'CREATE TABLE things ("id" BIGINT NOT NULL PRIMARY KEY, "v" INT)')
    assert io.read(spark, target).count() == 0
    spark.range(5000).selectExpr("id", "1 AS v").write.format("jdbc").options(**options_of(target)).mode("append").save()
    read = io.read(spark, target)
    assert read.rdd.getNumPartitions() > 1 and read.distinct().count() == 5000


def test_text_keys_are_parted_by_hash():
    conditions = databases.hash_parts("code", 3)
    assert conditions[1] == '(hashtext("code"::text) & 2147483647) % 3 = 1' and conditions[0].endswith('= 0 OR "code" IS NULL')


def test_a_join_takes_only_matching_rows_from_the_database(spark, tmp_path, monkeypatch):
    people = database("people", partitionColumn="who")
    load(spark.range(3000).selectExpr("id AS who", "id * 2 AS twice"), people)
    spark.createDataFrame([(5,), (5,), (None,), (2999,), (9999,)], "id long").write.parquet(f"{tmp_path}/left")
    read, fetched = databases.read_matching, []
    monkeypatch.setattr(databases, "read_matching", lambda *a: fetched.append(read(*a)) or fetched[-1])
    job = {"source": {"type": "parquet", "path": f"{tmp_path}/left"}, "transforms": [
        {"type": "join", "right_source": dict(people, matching_only=True), "join_type": "left", "left_columns": ["id"], "right_columns": ["who"]}]}
    assert sorted(r.twice or -1 for r in build(spark, job).collect()) == [-1, -1, 10, 10, 5998]
    assert sorted(r.who for r in fetched[0].collect()) == [5, 2999]


# ---------------------------------------------------------------- reports

def test_failure_contacts_match_sql(spark, sf_small):
    shoppers = database("shoppers")
    load(spark.read.parquet(f"{sf_small}/shoppers.parquet"), shoppers)
    assert_same(logs.unresolved_failure_contacts(spark, sf_small, shoppers), duck(sf_small), logs.UNRESOLVED_FAILURE_CONTACTS_SQL)
