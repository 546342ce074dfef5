"""Operators against brute-force answers on rows built here.

Each input has a hot key holding most rows, NULLs, ties and values on
bucket edges.
"""

from __future__ import annotations

import datetime as dt
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from etlforge.operators import merge
from etlforge.operators.merge import (apply_changes, init_merged_table, merge_into_table,
                                      read_merged_table)
from etlforge.operators.quality import with_reasons
from etlforge.operators.quantiles import exact_quantile
from etlforge.operators.sequences import ordered_scan
from etlforge.operators.steps import groupby_agg
from etlforge.reports import sales


def test_ordered_scan_matches_a_plain_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rnd.choice([2, 3, None])
        amount = None if rnd.random() < 0.2 else rnd.randint(-50, 500)
        rows.append((i, key, rnd.randint(0, 40), amount, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "id int, k int, t int, v int, s string")
    got = ordered_scan(df, ["k"], ["t", "id"], F.floor(F.col("t") / 7), carry=["s", "t"],
                       running_sums=["v"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id", F.row_number().over(w).alias("seq"), F.lag("s").over(w).alias("prev_s"),
        F.lag("t").over(w).alias("prev_t"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_v"))
    cols = ["id", "seq", "prev_s", "prev_t", "running_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t, err in events:
        by_key.setdefault(k, []).append((t, err))
    for k, evs in by_key.items():
        evs.sort()
        start = prev = evs[0][0]
        n, e = 0, 0
        for t, err in evs:
            if t - prev > gap:
                out.append((k, start, prev, n, e))
                start, n, e = t, 0, 0
            n += 1
            e += err
            prev = t
        out.append((k, start, prev, n, e))
    return sorted(out)


def test_exact_quantile_matches_numpy(spark):
    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(0, 1000))) for _ in range(3000)]
    rows += [("cold", float(x)) for x in (5, 1, 3, 2)] + [("one", 4.0), ("nulls", None)]
    rows += [("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_quantile(df, ["g"], "v", 0.5, "m").collect()}
    for g in ("hot", "cold", "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert abs(got[g] - float(np.percentile(vals, 50))) < 1e-9
    assert "nulls" not in got
    q90 = {r.g: r.m for r in exact_quantile(df, ["g"], "v", 0.9, "m").collect()}
    hot = [v for k, v in rows if k == "hot"]
    assert abs(q90["hot"] - float(np.percentile(hot, 90))) < 1e-9


def test_apply_changes_latest_wins_and_is_idempotent(spark):
    snap = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)],
                                 "id int, v string, ts int")
    changes = spark.createDataFrame(
        [(5, 1, "update", "a2", 50), (4, 1, "update", "a1", 40), (6, 2, "delete", None, 60),
         (7, 4, "insert", "d", 70), (7, 4, "insert", "d", 70), (8, 3, "update", None, 80),
         (9, 5, "insert", "e", 90), (10, 5, "delete", None, 95), (11, 6, "delete", None, 99)],
        "seq int, id int, op string, v string, changed int")
    once = apply_changes(snap, changes, "id", "seq", "op", ["v"], "changed", "ts")
    assert sorted(once.collect()) == [(1, "a2", 50), (3, None, 80), (4, "d", 70)]
    twice = apply_changes(once, changes, "id", "seq", "op", ["v"], "changed", "ts")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_merge_into_table_keeps_the_newest_change(spark, tmp_path):
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")
    snap = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (250, "c", 30)],
                                 "id long, v string, ts long")
    init_merged_table(snap, target, "id", bucket_width=100)
    first = spark.createDataFrame(
        [(5, 1, "update", "a5", 50), (6, 2, "delete", None, 60), (7, 300, "insert", "z", 70)],
        "seq long, id long, op string, v string, changed long")
    merge_into_table(first, target, f"{staging}/1", "id", "seq", "op", ["v"], "changed", "ts",
                     bucket_width=100)
    # older changes arriving later must not win, a deleted row stays deleted
    late = spark.createDataFrame([(3, 1, "update", "a3", 30), (4, 2, "insert", "b4", 40)],
                                 "seq long, id long, op string, v string, changed long")
    merge_into_table(late, target, f"{staging}/2", "id", "seq", "op", ["v"], "changed", "ts",
                     bucket_width=100)
    got = sorted(tuple(r) for r in read_merged_table(spark, target).collect())
    assert got == [(1, "a5", 50), (250, "c", 30), (300, "z", 70)]
    merge_into_table(first, target, f"{staging}/3", "id", "seq", "op", ["v"], "changed", "ts",
                     bucket_width=100)
    assert sorted(tuple(r) for r in read_merged_table(spark, target).collect()) == got


def test_reasons_keep_check_order_and_ignore_nulls(spark):
    df = spark.createDataFrame([(1, None, -1), (2, "x", 5), (3, None, None)],
                               "id int, s string, v int")
    out = with_reasons(df, [("null_s", F.col("s").isNull()), ("negative", F.col("v") < 0)])
    got = {r.id: (r.is_valid, list(r.reasons)) for r in out.collect()}
    assert got == {1: (False, ["null_s", "negative"]), 2: (True, []), 3: (False, ["null_s"])}


def test_stopped_merge_is_finished_by_the_next_one(spark, tmp_path, monkeypatch):
    target, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    rows = spark.createDataFrame([(i, "old", 0) for i in range(6)], "id long, v string, ts long")
    merge.init_merged_table(rows, target, "id", bucket_width=2)
    change = lambda seq, key: spark.createDataFrame([(seq, key, "update", f"new{seq}", seq)], "seq long, id long, op string, v string, changed long")
    run = lambda changes: merge.merge_into_table(changes, target, staging, "id", "seq", "op", ["v"], "changed", "ts", bucket_width=2)
    run(change(1, 0))
    finish = merge.finish_merge
    calls = []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:  # staged, but not yet moved; a partition is lost on the way
            shutil.rmtree(f"{target}/bucket=1")
            raise KeyboardInterrupt
        finish(*args)

    monkeypatch.setattr(merge, "finish_merge", stop)
    with pytest.raises(KeyboardInterrupt):
        run(change(2, 2))
    monkeypatch.undo()
    run(change(3, 4))
    got = {r.id: r.v for r in merge.read_merged_table(spark, target).collect()}
    assert got == {0: "new1", 1: "old", 2: "new2", 3: "old", 4: "new3", 5: "old"}


def test_missing_rows_are_added_once_even_after_a_stop(spark, tmp_path, monkeypatch):
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")
    frame = lambda *rows: spark.createDataFrame(list(rows), "id long, v string, part string")
    frame((1, "a", "x"), (2, "b", "y")).write.partitionBy("part").parquet(target)
    files = lambda part: sorted(f.name for f in (tmp_path / "t" / f"part={part}").glob("*.parquet"))
    rows = lambda: sorted(tuple(r) for r in spark.read.parquet(target).collect())
    untouched, more = files("y"), frame((1, "a", "x"), (3, "c", "x"), (3, "c", "x"), (4, "d", "z"))
    with monkeypatch.context() as stopped:  # the run ends between staging and the switch
        calls = []
        finish = merge.finish_merge
        stopped.setattr(merge, "finish_merge", lambda *a: calls.append(a) or (finish(*a) if len(calls) == 1 else None))
        merge.add_missing_rows(more, target, staging, "id", "part")
    assert len(rows()) == 2
    merge.add_missing_rows(more, target, staging, "id", "part")
    want = [(1, "a", "x"), (2, "b", "y"), (3, "c", "x"), (4, "d", "z")]
    assert rows() == want and files("y") == untouched
    before = files("x")
    merge.add_missing_rows(more, target, staging, "id", "part")
    assert rows() == want and files("x") == before


def test_a_merge_staged_for_an_earlier_table_is_ignored(spark, tmp_path, monkeypatch):
    archive = str(tmp_path / "archive")
    sale = lambda i, amount, day: (i, amount, dt.date(2024, day, 1))
    frame = lambda *rows: spark.createDataFrame(list(rows), "transaction_id long, sales_amount int, transaction_date date")
    sales.archive_sales(frame(sale(1, 10, 1)), archive, "first", first=True)
    with monkeypatch.context() as stopped:  # the load stops when its merge is staged
        finish, calls = merge.finish_merge, []
        stopped.setattr(merge, "finish_merge", lambda *a: calls.append(a) or (finish(*a) if len(calls) == 1 else None))
        sales.archive_sales(frame(sale(2, 20, 1)), archive, "second")
    sales.archive_sales(frame(sale(1, 11, 1), sale(3, 30, 1)), archive, "corrected", first=True)
    sales.archive_sales(frame(sale(4, 40, 2)), archive, "third")
    got = spark.read.parquet(archive).collect()
    assert sorted((r.transaction_id, r.sales_amount) for r in got) == [(1, 11), (3, 30), (4, 40)]


def test_grouped_medians_and_modes_match_the_built_in_ones(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice(["hot", "hot", "hot", "b", None]), rnd.choice([None, 1.5, float("nan"), rnd.gauss(0, 1e6)]),
             rnd.choice([7, 7, 7, rnd.randint(0, 10**6)]), rnd.choice("xxyz")) for _ in range(4000)]
    rows += [("nothing", None, 5, None), ("hot", -float("inf"), 5, None)]
    df = spark.createDataFrame(rows, "g string, v double, n int, s string").withColumn("d", F.expr("CAST(n AS DECIMAL(38,20)) / 7"))
    pairs = [("v", "median"), ("n", "count"), ("n", "median"), ("d", "median"), ("n", "mode"), ("s", "mode"), ("v", "max")]
    for keys in (["g"], []):
        got = groupby_agg(df, keys, pairs)
        want = df.groupBy(*keys).agg(F.median("v"), F.count("n"), F.median("n"), F.median("d"), F.mode("n"), F.mode("s"), F.max("v"))
        assert got.columns == [*keys, *(f"{c}_{fn}" for c, fn in pairs)]
        in_order = lambda df: sorted(tuple(f"{x:.12g}" if isinstance(x, float) else str(x) for x in r) for r in df.collect())
        assert in_order(got) == in_order(want)
    assert not any(node in got._jdf.queryExecution().optimizedPlan().toString() for node in ("median(", "mode("))
    empty = groupby_agg(df.limit(0), [], [("v", "median")]).collect()
    assert len(empty) == 1 and empty[0][0] is None
