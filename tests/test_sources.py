"""Endpoints: URIs, per-read options, credentials, overlap and round trips."""

from __future__ import annotations

import pytest

from etlforge.sources import endpoints as ep
from etlforge.sources import io

# Made-up keys for the tests; they open nothing.
KEYS = {"access_key": "AKIDTESTONLY", "secret_key": "not-a-real-secret"}


def mounted(kind: str, bucket: str, folder: str, path: str) -> dict:
    """An object-store endpoint served from a local folder via ViewFs."""
    e = {"type": kind, **KEYS, "bucket": bucket, "path": f"data/{path}",
         "options": {"fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
                     f"fs.viewfs.mounttable.{bucket}.link./data": f"file://{folder}"}}
    if kind == "s3_compatible":
        e["endpoint_url"] = "http://objects.test.invalid:9000"
    return e


def test_uris_and_options(monkeypatch):
    s3 = {"type": "s3", **KEYS, "bucket": "b", "path": "x/y/"}
    assert ep.object_uri(s3) == "s3a://b/x/y/"
    opts = ep.file_options(s3)
    assert opts["fs.s3a.access.key"] == "AKIDTESTONLY"
    assert opts["fs.s3a.impl.disable.cache"] == "true"
    assert "fs.s3a.endpoint" not in opts
    compat = dict(s3, type="s3_compatible", endpoint_url="http://h:9000")
    copts = ep.file_options(compat)
    assert copts["fs.s3a.endpoint"] == "http://h:9000"
    assert copts["fs.s3a.path.style.access"] == "true"
    pg = {"type": "postgresql", "host": "db", "database": "sales", "table": "public.orders",
          "user": "u", "password": "${PG_PASSWORD}"}
    monkeypatch.setenv("PG_PASSWORD", "from-env")
    jopts = ep.jdbc_options(pg)
    assert jopts["url"] == "jdbc:postgresql://db:5432/sales"
    assert jopts["dbtable"] == "public.orders" and jopts["password"] == "from-env"
    monkeypatch.delenv("PG_PASSWORD")
    with pytest.raises(ep.EndpointError, match="PG_PASSWORD"):
        ep.jdbc_options(pg)


def test_no_keys_means_default_providers():
    opts = ep.file_options({"type": "s3", "bucket": "b", "path": "p"})
    assert "fs.s3a.access.key" not in opts


def test_redact_hides_credentials():
    red = ep.redact({"type": "s3", **KEYS, "bucket": "b", "path": "p"})
    assert red["secret_key"] == "***" and red["access_key"] == "***" and red["bucket"] == "b"


def test_overlap_rules():
    a = {"type": "s3", "bucket": "b", "path": "raw/x/"}
    assert ep.overlaps(a, {"type": "s3", "bucket": "b", "path": "raw/x"})
    assert ep.overlaps(a, {"type": "s3", "bucket": "b", "path": "raw"})
    assert not ep.overlaps(a, {"type": "s3", "bucket": "b", "path": "raw/xy"})
    assert not ep.overlaps(a, {"type": "s3", "bucket": "c", "path": "raw/x"})
    assert not ep.overlaps(a, {"type": "s3_compatible", "bucket": "b", "path": "raw/x",
                               "endpoint_url": "u"})
    pg = {"type": "postgresql", "host": "h", "database": "d", "table": "t"}
    assert ep.overlaps(pg, dict(pg, port=5432))
    assert ep.overlaps(dict(pg, port="5432"), dict(pg, port=5432))
    assert not ep.overlaps(pg, dict(pg, port=6432))
    assert not ep.overlaps(dict(pg, port="primary"), pg)


def test_object_store_round_trip_and_overwrite(spark, tmp_path):
    folder = str(tmp_path)
    df = spark.createDataFrame([(1, "ä", None), (2, " pad ", 1.5)], "id long, s string, v double")
    target = mounted("s3", "bucket-a", folder, "t")
    spark.createDataFrame([(9,)], "other int").write.parquet(f"{folder}/t")
    io.write(df, target)
    io.write(df, target)
    back = io.read(spark, target)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_endpoint_settings_stay_with_their_read(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1,)], "id int").write.parquet(f"{folder}/x")
    compat = mounted("s3_compatible", "bucket-b", folder, "x")
    assert io.read(spark, compat).count() == 1
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.endpoint") in (None, "", "s3.amazonaws.com")
    assert conf.get("fs.s3a.secret.key") is None
    assert conf.get("fs.s3a.access.key") is None


def test_database_round_trip_and_replace(spark):
    url = "jdbc:derby:memory:sources_test;create=true"
    db = {"type": "jdbc", "url": url, "table": "people", "options": {"pushDownPredicate": "false"}}
    spark.createDataFrame([(5, "old")], "id long, name string").write.format("jdbc").options(
        url=url, dbtable="people").mode("overwrite").save()
    df = spark.createDataFrame([(1, "Zoë  "), (2, None)], "id long, name string")
    io.write(df, db)
    io.write(df, db)
    assert sorted(io.read(spark, db).collect(), key=lambda r: r.id) == sorted(
        df.collect(), key=lambda r: r.id)
    ranged = dict(db, options={"pushDownPredicate": "false", "partitionColumn": "id",
                               "lowerBound": "0", "upperBound": "90", "numPartitions": "3"})
    read = io.read(spark, ranged)
    assert read.rdd.getNumPartitions() == 3
    assert sorted(r.id for r in read.collect()) == [1, 2]
    # bounds only split the range: rows outside them are still read, once
    narrow = dict(db, options={"pushDownPredicate": "false", "partitionColumn": "id",
                               "lowerBound": "5", "upperBound": "50", "numPartitions": "3"})
    assert sorted(r.id for r in io.read(spark, narrow).collect()) == [1, 2]
