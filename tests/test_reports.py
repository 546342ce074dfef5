"""Every report that has SQL beside it matches DuckDB on the small tables
and on the odd ones (NULLs, repeated rows, repeated keys); approximate
reports stay within their error bounds."""

from __future__ import annotations

import pytest

from etlforge.reports import expressions, logs, orders, profile, sales
from tests.oracle import assert_same, duck

CASES = [(mod, name[:-4].lower()) for mod in (orders, sales, logs, expressions)
         for name in dir(mod) if name.endswith("_SQL") and not name.startswith("_")
         and name != "UNRESOLVED_FAILURE_CONTACTS_SQL"]  # needs a database, see test_published_tables


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_sql(spark, tables, mod, name):
    assert_same(getattr(mod, name)(spark, tables), duck(tables),
                getattr(mod, name.upper() + "_SQL"))


def test_approximate_distinct_counts(spark, sf_mid):
    con = duck(sf_mid)
    exact = dict(con.execute("SELECT CAST(logged_at AS DATE), count(DISTINCT customer_id) "
                             "FROM app_logs GROUP BY 1").fetchall())
    got = {r.day: r.customer_id_approx_count_distinct
           for r in logs.daily_distinct_customers_approx(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 100 else 0.1 * n)
    weekly = dict(con.execute(
        "SELECT CAST(date_trunc('week', CAST(logged_at AS DATE)) AS DATE), "
        "count(DISTINCT customer_id) FROM app_logs GROUP BY 1").fetchall())
    got = {r.week_start: r.approx_customers
           for r in logs.weekly_distinct_customers_sketch(spark, sf_mid).collect()}
    assert got.keys() == weekly.keys()
    for week, n in weekly.items():
        assert abs(got[week] - n) <= (2 if n < 100 else 0.05 * n)


def _rank_ok(values, v, q):
    below = sum(1 for x in values if x < v) / len(values)
    upto = sum(1 for x in values if x <= v) / len(values)
    return v in values and below <= q + 0.01 and upto >= q - 0.01


def test_approximate_percentiles(spark, sf_mid):
    con = duck(sf_mid)
    for r in logs.latency_percentiles_approx(spark, sf_mid).collect():
        vals = [x[0] for x in con.execute(
            "SELECT any_value(latency_ms) FROM app_logs WHERE latency_ms IS NOT NULL "
            f"AND service = '{r.service}' GROUP BY log_id").fetchall()]
        assert r.n_values == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)
    amounts = [float(x[0]) for x in con.execute(
        "SELECT total_amount FROM shop_orders WHERE total_amount IS NOT NULL").fetchall()]
    rows = sorted(orders.order_amount_quantiles_approx(spark, sf_mid).collect())
    assert [round(r.q, 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(_rank_ok(amounts, float(r.amount), r.q) for r in rows)
    assert [r.amount for r in rows] == sorted(r.amount for r in rows)


def test_json_fields_decode_escaped_and_raw_text(spark, tmp_path):
    # made-up request bodies: one escaped, one raw, one broken, one without fields
    rows = [(1, '{"request_id":"r1","items":[{"sku":1,"qty":2}],"contact":"caf\\u00e9"}',
             '{"code": 502}'),
            (2, '{"request_id":"r2","items":[],"contact":"café"}', None),
            (3, '{"request_id":', "not json"), (4, '{"contact": null}', '{"code":"x"}')]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, "log_id long, request_body string, response_body string") \
        .write.parquet(str(folder / "app_logs.parquet"))
    got = {r.log_id: tuple(r)[1:] for r in logs.log_body_json_fields(spark, str(folder)).collect()}
    assert got == {1: ("r1", 1, "café", 502), 2: ("r2", 0, "café", None),
                   3: (None, None, None, None), 4: (None, None, None, None)}
    items = sorted(tuple(r) for r in logs.log_body_items_explode(spark, str(folder)).collect())
    assert items == [(1, 1, 2)]


def test_array_and_map_expressions(spark, tmp_path):
    rows = [(1, "/api/v1/Cart/?x=1", "shop", "GET"), (2, "/", "shop", "post"),
            (3, "//a//b?", "auth", "GET")]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, "log_id long, path string, service string, method string") \
        .write.parquet(str(folder / "app_logs.parquet"))
    got = {r.log_id: r for r in expressions.expr_array_map(spark, str(folder)).collect()}
    assert got[1].segments == ["api", "v1", "Cart"] and got[1].upper_segments == ["API", "V1", "CART"]
    assert got[1].total_length == 9 and got[1].last_segment == "Cart"
    assert got[2].segments == [] and got[2].n_segments == 0 and got[2].last_segment is None
    assert got[3].segments == ["a", "b"] and got[3].summary == ("a", 2)
    assert got[2].attributes == {"service": "shop", "method": "post"}


def test_profile_counts_blanks_nulls_and_distinct_values(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), ("  ", None), ("", 2), (None, 2), ("a", 1)], "s string, n int")
    assert sorted(tuple(r) for r in profile.profile(df, "t").collect()) == [
        ("t", "n", 6, 1, 0, 2), ("t", "s", 6, 1, 2, 4)]
