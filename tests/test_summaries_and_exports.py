"""Usage summaries, the sales star schema, feed gaps and exports under pseudonyms."""

from __future__ import annotations

import datetime as dt

import pytest

from etlforge.reports import export, usage, warehouse
from tests.oracle import assert_same, duck

USAGE_SQL = """
WITH l AS (SELECT DISTINCT log_id, service, logged_at, customer_id, latency_ms FROM app_logs)
SELECT service, CAST(date_trunc('week', CAST(logged_at AS DATE)) AS DATE), count(*), count(DISTINCT customer_id),
       list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL) FROM l GROUP BY 1, 2
"""


def test_weekly_usage_from_daily_summaries(spark, sf_mid, tmp_path):
    want = {(s, w): (n, c, v or []) for s, w, n, c, v in duck(sf_mid).execute(USAGE_SQL).fetchall()}
    got = {(r.service, r.week_start): r for r in usage.service_usage_rollup(spark, sf_mid, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    for key, (n, customers, latencies) in want.items():
        assert (got[key].n_requests, got[key].n_customers) == (n, customers)
        for value, q in ((got[key].p50, 0.5), (got[key].p95, 0.95), (got[key].p99, 0.99)):
            assert value in latencies
            assert sum(x < value for x in latencies) <= (q + 0.01) * len(latencies) and sum(x <= value for x in latencies) >= (q - 0.01) * len(latencies)


def test_late_rows_change_only_their_own_day(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 6, day, 12, tzinfo=dt.timezone.utc)
    frame = lambda *rows: spark.createDataFrame(list(rows), "log_id long, service string, logged_at timestamp, customer_id long, latency_ms double")
    first = frame((1, "a", at(3), 5, 1.0), (2, "a", at(4), 5, None), (3, "b", at(4), None, None))
    usage.summarise_days(first, str(tmp_path))
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("*/day=2024-06-03/*.parquet")}
    late = frame((4, "a", at(4), 70_000, 9.0), (2, "a", at(4), 5, None))
    usage.refresh_usage(first.union(late), str(tmp_path), late)
    assert before == {p: p.stat().st_mtime_ns for p in tmp_path.glob("*/day=2024-06-03/*.parquet")} and len(before) == 2
    assert sorted(tuple(r) for r in usage.weekly_usage(spark, str(tmp_path)).collect()) == [
        ("a", dt.date(2024, 6, 3), 3, 2, 1.0, 9.0, 9.0), ("b", dt.date(2024, 6, 3), 1, 0, None, None, None)]


def test_customer_overlap_is_close(spark, sf_mid):
    sets = dict(duck(sf_mid).execute("SELECT service, list(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL) FROM app_logs GROUP BY 1").fetchall())
    sets = {service: set(ids or []) for service, ids in sets.items()}
    got = usage.service_customer_overlap(spark, sf_mid).collect()
    assert {(r.service_a, r.service_b) for r in got} == {(a, b) for a in sets for b in sets if a < b}
    for r in got:
        a, b = sets[r.service_a], sets[r.service_b]
        allowed = 2 if len(a | b) < 100 else 0.03 * len(a | b)
        for value, exact in ((r.approx_both, a & b), (r.approx_only_a, a - b), (r.approx_only_b, b - a)):
            assert value >= 0 and abs(value - len(exact)) <= allowed


def test_star_schema_keeps_every_sale_and_its_numbers(spark, sf_small, tmp_path):
    tables = [spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("store_txns", "products", "stores")]
    some = tables[0].where("product_id % 3 = 0"), tables[1].where("product_id % 2 = 0"), tables[2].where("store_id % 2 = 0")
    early = {r.product_id: r.product_key for r in warehouse.load_sales_star(*some, str(tmp_path)).join(some[0], "transaction_id").collect()}
    warehouse.load_sales_star(*tables, str(tmp_path)).createOrReplaceTempView("facts")
    for dimension, key, name in (("products", "product_key", "product_id"), ("stores", "store_key", "store_id")):
        rows = warehouse.read_version(spark, f"{tmp_path}/{dimension}").collect()
        assert sorted(r[key] for r in rows) == list(range(1, len(rows) + 1)) and len({r[name] for r in rows}) == len(rows)
        if dimension == "products":
            keys = {r.product_id: r.product_key for r in rows}
            assert early.items() <= keys.items()
            assert all(r.is_known == (r.product_name is not None) for r in rows)
        else:
            stores = {r.store_id: r.store_key for r in rows}
    want = duck(sf_small).execute("""
        SELECT DISTINCT transaction_id, product_id, store_id, CAST(strftime(transaction_date, '%Y%m%d') AS INT), quantity, sales_amount,
               product_id IN (SELECT product_id FROM read_parquet('""" + sf_small + """/products.parquet')),
               coalesce(store_id IN (SELECT store_id FROM stores), false) FROM store_txns""").fetchall()
    want = {(i, keys[p], stores[s], *rest) for i, p, s, *rest in want}
    got = [tuple(r) for r in spark.table("facts").collect()]
    assert len(got) == len(want) and set(got) == want


def test_feed_gaps_match_sql(spark, sf_small):
    assert_same(warehouse.store_feed_gaps(spark, sf_small), duck(sf_small), warehouse.STORE_FEED_GAPS_SQL)


def test_export_holds_pseudonyms_and_no_identities(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setenv("EXPORT_KEY", "made up for the test")
    result = export.export_under_pseudonyms(spark, sf_small, str(tmp_path), "${EXPORT_KEY}")
    assert "made up" not in result._jdf.queryExecution().toString()
    want = duck(sf_small).execute("""
        WITH l AS (SELECT DISTINCT log_id, customer_id FROM app_logs),
        ids AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM shop_orders UNION SELECT customer_id FROM l)
        SELECT s.customer_segment, s.country_code, (SELECT count(*) FROM shop_orders o WHERE o.customer_id = i.customer_id),
               (SELECT count(*) FROM l WHERE l.customer_id = i.customer_id)
        FROM ids i LEFT JOIN shoppers s USING (customer_id) WHERE i.customer_id IS NOT NULL""").fetchall()
    got = result.collect()
    assert sorted(map(str, (tuple(r)[1:] for r in got))) == sorted(map(str, want)) and len({r.pseudonym for r in got}) == len(got)
    for name, (_, columns) in export.EXPORTED.items():
        assert spark.read.parquet(f"{tmp_path}/{name}").columns == ["pseudonym", *columns]
    again = export.export_under_pseudonyms(spark, sf_small, f"{tmp_path}/again", "another secret, made up too")
    assert not {r.pseudonym for r in got} & {r.pseudonym for r in again.collect()}
    with pytest.raises(ValueError):
        export.export_under_pseudonyms(spark, sf_small, str(tmp_path), "")
