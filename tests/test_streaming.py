"""Streaming jobs over files landed by the tests, with stops and restarts.

Every run uses ``available_now``: it processes what has landed and stops.
A second run on the same checkpoint resumes where the first ended.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from etlforge.streaming import jobs

T0 = dt.datetime(2024, 6, 1, 12, 0)


def _log(i, minutes, status=200, customer=1, late_hours=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (i, at, at + dt.timedelta(hours=late_hours), "api", "h1", "GET", "/a", status, 10.0,
            customer, None, None)


def _land(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dedupe_and_error_extract_survive_restarts(spark, tmp_path):
    land, ckpt_a, ckpt_b = str(tmp_path / "in"), str(tmp_path / "ca"), str(tmp_path / "cb")
    out_a, out_b = str(tmp_path / "oa"), str(tmp_path / "ob")
    first = [_log(1, 0, 500), _log(2, 1, 404), _log(3, 2), _log(2, 1, 404)]
    second = [_log(1, 0, 500), _log(4, 3, 503, late_hours=40), _log(5, 4, None)]
    # A request from months before and its copy in the next file, both later than any watermark.
    third, fourth = [_log(6, -100_000, 500)], [_log(6, -100_000, 500), _log(2, 1, 404)]
    _land(spark, first, land, jobs.APP_LOGS_SCHEMA)
    _run(jobs.start_dedupe_app_logs(spark, land, out_a, ckpt_a))
    _run(jobs.start_error_log_extract(spark, land, out_b, ckpt_b))
    _land(spark, second, land, jobs.APP_LOGS_SCHEMA)
    _run(jobs.start_dedupe_app_logs(spark, land, out_a, ckpt_a))
    _run(jobs.start_error_log_extract(spark, land, out_b, ckpt_b))
    for rows in (third, fourth):
        _land(spark, rows, land, jobs.APP_LOGS_SCHEMA)
        _run(jobs.start_dedupe_app_logs(spark, land, out_a, ckpt_a))
        _run(jobs.start_error_log_extract(spark, land, out_b, ckpt_b))
    assert sorted(r.log_id for r in jobs.read_partitioned_table(spark, out_a, jobs.APP_LOGS_SCHEMA).collect()) == [1, 2, 3, 4, 5, 6]
    errors = {r.log_id: r.is_error for r in jobs.read_partitioned_table(spark, out_b, jobs.ERROR_LOGS_SCHEMA).collect()}
    assert errors == {1: True, 2: False, 4: True, 6: True}


def test_error_counts_close_windows_once(spark, tmp_path):
    land, ckpt, out = str(tmp_path / "in"), str(tmp_path / "c"), str(tmp_path / "o")
    rows = [_log(1, 0, 500), _log(2, 0.5, 200), _log(2, 0.5, 200), _log(3, 1.2, 502),
            _log(9, 100 * 60, 200)]  # a request far later closes the earlier windows
    _land(spark, rows, land, jobs.APP_LOGS_SCHEMA)
    _run(jobs.start_error_counts_per_minute(spark, land, out, ckpt))
    got = sorted((r.window_start, r.n_requests, r.n_errors)
                 for r in spark.read.parquet(out).collect())
    assert got == [(T0, 2, 1), (T0 + dt.timedelta(minutes=1), 1, 1)]


def test_sessions_gap_of_exactly_thirty_minutes(spark, tmp_path):
    land, ckpt, out = str(tmp_path / "in"), str(tmp_path / "c"), str(tmp_path / "o")
    rows = [_log(1, 0), _log(2, 30, 500), _log(3, 61), _log(4, 0, customer=None),
            _log(5, 5000, customer=2)]  # customer 2, days later, closes customer 1's sessions
    _land(spark, rows, land, jobs.APP_LOGS_SCHEMA)
    _run(jobs.start_customer_sessions(spark, land, out, ckpt))
    got = sorted((r.customer_id, r.session_start, r.session_end, r.n_requests, r.n_errors)
                 for r in spark.read.parquet(out).collect())
    assert got == [(1, T0, T0 + dt.timedelta(minutes=30), 2, 1),
                   (1, T0 + dt.timedelta(minutes=61), T0 + dt.timedelta(minutes=61), 1, 0)]


def _txn(i, amount="10.00", day=1):
    return (i, 7, 1, 1, decimal.Decimal(amount), "EUR", "pos", dt.date(2024, 6, day),
            T0 + dt.timedelta(days=day))


def test_incremental_load_inserts_each_transaction_once(spark, tmp_path):
    land, out, rej, ckpt = (str(tmp_path / n) for n in ("in", "out", "rej", "ck"))
    _land(spark, [_txn(1), _txn(2), _txn(2)], land, jobs.STORE_TXNS_SCHEMA)
    _run(jobs.start_store_txns_load(spark, land, out, rej, ckpt))
    _land(spark, [_txn(2), _txn(3)], land, jobs.STORE_TXNS_SCHEMA)
    # files of other shapes: they are listed, and the stream goes on
    spark.createDataFrame([(8, "x")], "transaction_id long, note string").coalesce(1) \
        .write.mode("append").parquet(land)
    good = spark.createDataFrame([_txn(4)], jobs.STORE_TXNS_SCHEMA).coalesce(1)
    good.withColumn("product_id", good["product_id"].cast("string")).write.mode("append").parquet(land)
    good.drop("sales_amount").write.mode("append").parquet(land)
    # a NULL makes no file bad
    good.selectExpr("5L AS transaction_id", *good.columns[1:6], "CAST(NULL AS STRING) AS channel", *good.columns[7:]) \
        .write.mode("append").parquet(land)
    _run(jobs.start_store_txns_load(spark, land, out, rej, ckpt))
    table = jobs.read_partitioned_table(spark, out, jobs.STORE_TXNS_SCHEMA)
    assert sorted(r.transaction_id for r in table.collect()) == [1, 2, 3, 5]
    assert spark.read.parquet(rej).count() == 3
    # another checkpoint on the same table inserts nothing twice
    _run(jobs.start_store_txns_load(spark, land, out, rej + "2", ckpt + "2"))
    again = jobs.read_partitioned_table(spark, out, jobs.STORE_TXNS_SCHEMA)
    assert sorted(r.transaction_id for r in again.collect()) == [1, 2, 3, 5]


def test_many_new_rows_of_one_id_range_are_shared_by_several_tasks(spark, tmp_path):
    land, out = str(tmp_path / "in"), tmp_path / "out"
    (spark.range(60_000).selectExpr("id AS transaction_id", "hash(id) * 1L AS product_id", "1 AS store_id", "hash(id, 1) AS quantity",
                                    "CAST(1 AS DECIMAL(12,2)) AS sales_amount", "sha(string(id)) AS currency", "'web' AS channel",
                                    "DATE'2024-06-01' AS transaction_date", "TIMESTAMP'2024-06-01 12:00:00' AS loaded_at")
     .coalesce(1).write.parquet(land))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100kb")
    try:
        _run(jobs.start_store_txns_load(spark, land, str(out), str(tmp_path / "rej"), str(tmp_path / "ck")))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert jobs.read_partitioned_table(spark, str(out), jobs.STORE_TXNS_SCHEMA).count() == 60_000
    assert len(list(out.glob("id_bucket=0/**/*.parquet"))) > 1


def test_sales_table_without_rows_can_be_read(spark, tmp_path):
    land, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([], "other int").coalesce(1).write.parquet(land)
    _run(jobs.start_store_txns_load(spark, land, out, str(tmp_path / "rej"), str(tmp_path / "ck")))
    assert jobs.read_partitioned_table(spark, out, jobs.STORE_TXNS_SCHEMA).count() == 0


def test_order_changes_latest_wins_across_batches(spark, tmp_path):
    land, table, ckpt = str(tmp_path / "in"), str(tmp_path / "orders"), str(tmp_path / "ck")
    snap = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 1), "PAID", decimal.Decimal("5.00"), "card", T0),
         (2, 20, dt.date(2024, 1, 2), "PAID", decimal.Decimal("6.00"), "cash", T0)],
        "order_id long, customer_id long, order_date date, order_status string, "
        "total_amount decimal(12,2), payment_method string, updated_at timestamp")

    def change(seq, oid, op, status=None):
        return (seq, oid, op, T0 + dt.timedelta(hours=seq), 10 if status else None,
                dt.date(2024, 1, 1) if status else None, status,
                decimal.Decimal("7.00") if status else None, "card" if status else None)

    jobs.init_order_table(snap, table, bucket_width=2)
    _land(spark, [change(5, 1, "update", "SHIPPED"), change(6, 2, "delete")], land,
          jobs.ORDER_UPDATES_SCHEMA)
    _run(jobs.start_order_merge(spark, land, table, ckpt, bucket_width=2))
    # an older change arrives later, delivered twice; it must not win
    _land(spark, [change(3, 1, "update", "PENDING"), change(3, 1, "update", "PENDING"),
                  change(7, 3, "insert", "PAID")], land, jobs.ORDER_UPDATES_SCHEMA)
    _run(jobs.start_order_merge(spark, land, table, ckpt, bucket_width=2))
    got = {r.order_id: r.order_status for r in jobs.read_order_table(spark, table).collect()}
    assert got == {1: "SHIPPED", 3: "PAID"}
    # replaying the last batch's changes (as after a failure) changes nothing
    replay = spark.read.parquet(land).where("change_seq IN (3, 7)")
    jobs.merge_order_changes(replay, table, str(tmp_path / "staging-replay"), bucket_width=2)
    again = {r.order_id: r.order_status for r in jobs.read_order_table(spark, table).collect()}
    assert again == got


def test_hourly_revenue_counts_sales_landing_within_two_hours(spark, tmp_path):
    land, out, ckpt = (str(tmp_path / n) for n in ("land", "out", "ckpt"))
    at = lambda hour, minute=0, day=2: dt.datetime(2024, 5, day, hour, minute, tzinfo=dt.timezone.utc)
    sale = lambda n, sold, landed, amount: (n, 7, sold, landed, None if amount is None else decimal.Decimal(amount))
    first = [sale(1, at(9), at(9, 1), 5), sale(1, at(9), at(9, 1), 5), sale(2, at(9, 59), at(10), None),
             sale(3, at(10, 5), at(10, 4), 9), sale(4, at(10), at(11, 55), 4)]
    second = [sale(5, at(10), at(12), -1), sale(6, at(9), at(12), 8), sale(7, at(12, day=3), at(12, day=3), 1)]
    for rows in (first, second):  # the job stops after the first file and goes on from its checkpoint
        spark.createDataFrame(rows, jobs.TILL_SALES_SCHEMA).coalesce(1).write.mode("append").parquet(land)
        _run(jobs.start_hourly_revenue(spark, land, out, ckpt))
    got = {int(r.hour_start.timestamp()): (r.revenue, r.n_sales) for r in spark.read.parquet(out).collect()}
    assert got == {int(at(9).timestamp()): (5, 2), int(at(10).timestamp()): (3, 2)}


def test_a_storage_fault_fails_the_batch_and_the_retry_loads_the_file(spark, tmp_path, monkeypatch):
    land, out, rej, ckpt = (str(tmp_path / n) for n in ("in", "out", "rej", "ck"))
    _land(spark, [_txn(1)], land, jobs.STORE_TXNS_SCHEMA)
    (tmp_path / "in" / "broken.parquet").write_bytes(b"PAR1 made up for the test")
    with monkeypatch.context() as faulty:
        def fail(*args):
            raise OSError("the store does not answer")
        faulty.setattr(jobs, "_has_schema", fail)
        with pytest.raises(Exception, match="does not answer"):
            _run(jobs.start_store_txns_load(spark, land, out, rej, ckpt))
    _run(jobs.start_store_txns_load(spark, land, out, rej, ckpt))
    assert [r.transaction_id for r in jobs.read_partitioned_table(spark, out, jobs.STORE_TXNS_SCHEMA).collect()] == [1]
    assert [r.source_file.rsplit("/", 1)[1] for r in spark.read.parquet(rej).collect()] == ["broken.parquet"]
    with pytest.raises(Exception):  # only a broken or different file is refused, not one that cannot be read
        jobs._has_schema(spark, f"{land}/gone.parquet", jobs.STORE_TXNS_SCHEMA)
