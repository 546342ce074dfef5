"""Job steps and the job runner on small tables built here.

The rows mirror the inputs the three example jobs imply: orders and
customers, sales rows and request logs, each with NULLs and unmatched keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest

from etlforge.operators import steps as st
from etlforge.plans import job as jb

D = decimal.Decimal


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("steps")
    orders = [
        (1, 10, dt.date(2023, 1, 1), "PAID", D("100.00"), "card"),
        (2, 10, dt.date(2023, 1, 20), "SHIPPED", D("50.50"), "card"),
        (3, 20, dt.date(2023, 1, 31), "PAID", None, "cash"),
        (4, 99, dt.date(2023, 2, 1), "PAID", D("20.00"), "card"),
        (5, None, dt.date(2023, 2, 10), "PAID", D("5.25"), "card"),
        (6, 10, dt.date(2022, 12, 31), "PAID", D("70.00"), "card"),
        (7, 20, dt.date(2023, 2, 5), "CANCELLED", D("80.00"), "cash"),
        (8, 20, dt.date(2023, 2, 6), None, D("90.00"), "cash"),
    ]
    spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_date date, "
                          "order_status string, total_amount decimal(12,2), "
                          "payment_method string").write.parquet(f"{root}/orders")
    customers = [(10, "Ada", "retail"), (20, "Bo", "corporate"), (30, "Cy", "retail")]
    spark.createDataFrame(customers, "customer_id bigint, customer_name string, "
                          "customer_segment string").write.parquet(f"{root}/customers")
    sales = [(1, 7, D("100.00"), dt.date(2023, 3, 1), 1), (2, 7, D("100.01"), dt.date(2023, 3, 2), 1),
             (3, 8, None, dt.date(2023, 3, 3), 2), (4, 9, D("250.00"), None, 2)]
    spark.createDataFrame(sales, "transaction_id bigint, product_id bigint, "
                          "sales_amount decimal(12,2), transaction_date date, store_id int"
                          ).write.parquet(f"{root}/sales")
    logs = [(1, 399, "q1", "r1"), (2, 400, "q2", "r2"), (3, 499, None, "r3"),
            (4, 500, "q4", None), (5, None, "q5", "r5")]
    spark.createDataFrame(logs, "log_id bigint, status_code int, request_body string, "
                          "response_body string").write.parquet(f"{root}/logs")
    return str(root)


def ep(folder: str, name: str) -> dict:
    return {"type": "parquet", "path": f"{folder}/{name}"}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how,expected", [("inner", 6), ("left", 8), ("right", 7), ("full", 9),
                                          ("left_semi", 6), ("left_anti", 2), ("LEFT", 8),
                                          ("outer", 9), ("full_outer", 9), ("anti", 2)])
def test_join_types(spark, folder, how, expected):
    job = {"source": ep(folder, "orders"), "transforms": [
        {"type": "join", "right_source": ep(folder, "customers"), "join_type": how,
         "left_columns": ["customer_id"], "right_columns": ["customer_id"]}]}
    assert jb.build(spark, job).count() == expected


def test_same_name_keys_merge(spark, folder):
    def build(how):
        return jb.build(spark, {"source": ep(folder, "orders"), "transforms": [
            {"type": "join", "right_source": ep(folder, "customers"), "join_type": how,
             "left_columns": ["customer_id"], "right_columns": ["customer_id"]}]})
    full = build("full")
    assert full.columns.count("customer_id") == 1
    assert full.columns.index("customer_id") == 1
    keys = {r.customer_id for r in full.collect()}
    assert keys == {10, 20, 30, 99, None}
    right = build("right")
    assert {r.customer_id for r in right.collect()} == {10, 20, 30}


def test_join_keys_with_different_names_are_both_kept(spark, folder):
    df = jb.build(spark, {"source": ep(folder, "orders"), "transforms": [
        {"type": "rename_column", "rename_columns": {"customer_id": "cust_id"}},
        {"type": "join", "right_source": ep(folder, "customers"), "join_type": "inner",
         "left_columns": ["cust_id"], "right_columns": ["customer_id"]}]})
    assert "cust_id" in df.columns and "customer_id" in df.columns


def test_join_on_nested_and_dotted_names(spark):
    left = spark.createDataFrame([((1,), "a"), ((2,), "b")], "s struct<x: int>, v string")
    right = spark.createDataFrame([(1, "one")], "`k.id` int, w string")
    out = st.equi_join(left, right, ["s.x"], ["k.id"], "inner")
    assert [(r.v, r.w) for r in out.collect()] == [("a", "one")]


def test_rename_is_sequential_in_sorted_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, x int")
    # sorted order renames a first; in the given order both would end as z
    assert st.rename_columns(df, {"b": "a", "a": "z"}).columns == ["z", "a", "x"]
    assert st.rename_columns(df, {"a": "b", "b": "c"}).columns == ["c", "c", "x"]
    assert st.rename_columns(df, {"missing": "y"}).columns == ["a", "b", "x"]


def test_drop_ignores_missing_and_add_replaces_in_place(spark):
    df = spark.createDataFrame([(1, " A ")], "a int, s string")
    assert st.drop_columns(df, ["s", "nope"]).columns == ["a"]
    out = st.add_column(df, "S", "lower(trim(s))")
    assert out.columns == ["a", "S"] and out.first()[1] == "a"
    assert st.add_column(df, "n", "a + 1").columns == ["a", "s", "n"]


def test_filter_drops_null_predicates(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert st.filter_rows(df, "v > 1").count() == 1


def test_groupby_names_order_and_star(spark, folder):
    orders = spark.read.parquet(f"{folder}/orders")
    out = st.groupby_agg(orders, ["payment_method"],
                         {"total_amount": "sum", "*": "count", "order_id": "max"})
    assert out.columns == ["payment_method", "total_amount_sum", "*_count", "order_id_max"]
    glob = st.groupby_agg(orders.where("order_id < 0"), [], {"order_id": "count"})
    assert glob.collect()[0][0] == 0
    assert st.groupby_agg(orders, [], {"total_amount": "avg"}).schema[0].dataType.simpleString() \
        == "decimal(16,6)"
    with pytest.raises(Exception):
        st.groupby_agg(orders, [], {"order_id": "drop_table"})
    with pytest.raises(Exception):
        st.groupby_agg(orders, [], {"*": "sum"})


@pytest.mark.parametrize("job,message", [
    ({"transforms": []}, "source"),
    ({"source": {"bucket": "b", "path": "p"}}, "type"),
    ({"source": {"type": "s3", "bucket": "b"}}, "path"),
    ({"source": {"type": "parquet", "path": "/x"}, "transforms": [{"type": "sort"}]},
     "transforms[0]"),
    ({"source": {"type": "parquet", "path": "/x"}, "transforms": [
        {"type": "join", "right_source": {"type": "parquet", "path": "/y"}, "join_type": "inner",
         "left_columns": ["a", "b"], "right_columns": ["a"]}]}, "equal length"),
    ({"source": {"type": "parquet", "path": "/x"}, "transforms": [
        {"type": "groupby_agg", "groupby_cols": [], "aggregations": {}}]}, "non-empty"),
    ({"source": {"type": "parquet", "path": "/x"}, "transforms": [
        {"type": "groupby_agg", "groupby_cols": [], "aggregations": {"a": "sum(a); --"}}]},
     "unknown aggregate"),
])
def test_job_checks_name_the_problem(job, message):
    with pytest.raises(jb.JobError, match=None) as err:
        jb.check(job, need_target=False)
    assert message in str(err.value)


def test_run_needs_a_target_and_refuses_self_overwrite():
    src = {"type": "s3", "bucket": "b", "path": "data/x/"}
    with pytest.raises(jb.JobError, match="target"):
        jb.check({"source": src, "transforms": []})
    with pytest.raises(jb.JobError, match="overlaps source"):
        jb.check({"source": src, "transforms": [], "target": {"type": "s3", "bucket": "b",
                                                                "path": "data/x"}})
    with pytest.raises(jb.JobError, match="overlaps"):
        jb.check({"source": src, "transforms": [], "target": {"type": "s3", "bucket": "b",
                                                                "path": "data"}})
    join = {"type": "join", "right_source": {"type": "postgresql", "host": "h", "database": "d",
                                             "table": "t"},
            "join_type": "left", "left_columns": ["a"], "right_columns": ["a"]}
    with pytest.raises(jb.JobError, match="right_source"):
        jb.check({"source": src, "transforms": [join],
                  "target": {"type": "postgresql", "host": "h", "port": 5432, "database": "d",
                             "table": "t"}})
    ok = jb.check({"source": src, "transforms": [join],
                   "target": {"type": "s3", "bucket": "b", "path": "data/xy"}})
    assert ok["target"]["path"] == "data/xy"


def test_job_json_text_and_no_steps(spark, folder, tmp_path):
    job = {"source": ep(folder, "customers"), "target": {"type": "parquet",
                                                         "path": str(tmp_path / "copy")}}
    out = jb.run(spark, json.dumps(job))
    assert rows(out) == rows(spark.read.parquet(f"{folder}/customers"))
    with pytest.raises(jb.JobError, match="JSON"):
        jb.run(spark, '{"source": ')


def test_command_line_checks_and_runs_a_job_file(spark, folder, tmp_path, capsys):
    from etlforge.__main__ import main
    job = {"source": ep(folder, "customers"),
           "transforms": [{"type": "filter", "condition": "customer_id > 10"}],
           "target": {"type": "parquet", "path": str(tmp_path / "cli-out")}}
    path = tmp_path / "job.json"
    path.write_text(json.dumps(job))
    assert main(["check", str(path)]) == 0
    assert main(["run", str(path)]) == 0
    assert spark.read.parquet(str(tmp_path / "cli-out")).count() == 2
    bad = tmp_path / "bad.json"
    bad.write_text(json.dumps({"source": {"type": "ftp", "path": "x"}}))
    assert main(["check", str(bad)]) == 2
    assert "unknown type" in capsys.readouterr().err


def test_sql_text_reaches_spark_unescaped(spark, folder):
    df = jb.build(spark, {"source": ep(folder, "sales"), "transforms": [
        {"type": "filter", "condition": "sales_amount > 100 AND product_id <> 8"},
        {"type": "add_column", "name": "tag", "expression": "'a' || \"b\""}]})
    assert df.count() == 2
