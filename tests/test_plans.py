"""Physical plans: filters reach the scan, only needed columns are read,
partition folders are pruned, and aggregation is partial before the shuffle."""

from __future__ import annotations

import contextlib
import io
import os
import re

from etlforge.plans.job import build


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    return _explain(df, "formatted")


def test_filter_and_select_reach_the_scan(spark, sf_small):
    job = {"source": {"type": "parquet", "path": os.path.join(sf_small, "shop_orders.parquet")},
           "transforms": [{"type": "filter", "condition": "total_amount >= 50"},
                          {"type": "select", "columns": ["order_id", "total_amount"]}]}
    text = plan_text(build(spark, job))
    assert "PushedFilters: [IsNotNull(total_amount), GreaterThanOrEqual(total_amount,50" in text
    assert "ReadSchema: struct<order_id:bigint,total_amount:decimal(12,2)>" in text


def test_partition_folders_are_pruned(spark, tmp_path):
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, day string")
    df.write.partitionBy("day").parquet(str(tmp_path / "p"))
    job = {"source": {"type": "parquet", "path": str(tmp_path / "p")},
           "transforms": [{"type": "filter", "condition": "day = '2024-01-02'"}]}
    out = build(spark, job)
    assert "PartitionFilters: [isnotnull(day" in plan_text(out)
    assert [r.v for r in out.collect()] == [2]


def _normalised_plan(df) -> str:
    """The optimized logical plan without expression ids."""
    text = _explain(df, "extended")
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    return re.sub(r"#\d+L?", "", optimized)


def test_grouping_is_partial_before_the_shuffle(spark, sf_small):
    job = {"source": {"type": "parquet", "path": os.path.join(sf_small, "store_txns.parquet")},
           "transforms": [{"type": "groupby_agg", "groupby_cols": ["store_id"],
                           "aggregations": {"sales_amount": "sum"}}]}
    text = plan_text(build(spark, job))
    assert text.count("HashAggregate") >= 2 and "partial_sum" in text
