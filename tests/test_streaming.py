"""Streaming jobs on small hand-built feeds."""

import datetime as dt
import time

from tickledger.schemas import ORDER_DOCS
from tickledger.streaming import jobs, sources

ARRIVED = dt.datetime(2024, 1, 3, 0, 0, 0)


def _doc(tid, ts, ticker, shares, price):
    # Order ids and accounts are made up for the test.
    return (tid, "USER_000001", ts, [{"ticker": ticker, "action": "buy", "shares": shares, "price": price}], ARRIVED)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, ORDER_DOCS).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_watermarked_bars_close_hours_and_drop_late_legs(spark, tmp_path):
    feed = str(tmp_path / "in")
    # One micro-batch per file. The watermark a batch uses is the latest order
    # time of the earlier batches minus one hour.
    _land(spark, feed, [_doc("a", "2024-01-02 09:10:00", "AAA", 10, 10.0), _doc("b", "2024-01-02 10:05:00", "AAA", 10, 20.0)])
    # Watermark 09:05: the 09:20 leg still joins the open 09:00 hour.
    _land(spark, feed, [_doc("c", "2024-01-02 12:30:00", "BBB", 5, 50.0), _doc("d", "2024-01-02 09:20:00", "AAA", 10, 30.0)])
    # Watermark 11:30: the 09:00 and 10:00 hours close and are written.
    _land(spark, feed, [_doc("e", "2024-01-02 13:40:00", "BBB", 1, 70.0)])
    # Watermark 12:40: the 09:50 leg belongs to a closed hour and is dropped.
    _land(spark, feed, [_doc("f", "2024-01-02 09:50:00", "AAA", 100, 99.0), _doc("g", "2024-01-02 14:10:00", "BBB", 5, 60.0)])

    query = jobs.start_bars_watermark(
        spark,
        sources.order_stream(spark, feed, files_per_trigger=1),
        str(tmp_path / "out"),
        str(tmp_path / "ckpt"),
        lateness="1 hour",
    )
    query.awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())

    # The final watermark is 13:10: the 13:00 and 14:00 hours are still open.
    assert rows == [
        (dt.datetime(2024, 1, 2, 9), "AAA", 20, 20.0),
        (dt.datetime(2024, 1, 2, 10), "AAA", 10, 20.0),
        (dt.datetime(2024, 1, 2, 12), "BBB", 5, 50.0),
    ]
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in query.recentProgress if p["stateOperators"])
    assert dropped == 1


def test_hourly_bars_stream_counts_every_row_once_across_restart(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "in"), str(tmp_path / "bars"), str(tmp_path / "ckpt")
    _land(spark, feed, [_doc("a", "2024-01-02 09:10:00", "AAA", 10, 10.0)])
    jobs.start_hourly_bars(spark, sources.order_stream(spark, feed), table, ckpt).awaitTermination()
    # A re-delivered copy and a leg arriving days late for the same hour.
    _land(spark, feed, [_doc("a", "2024-01-02 09:10:00", "AAA", 10, 10.0), _doc("g", "2024-01-02 09:59:59", "AAA", 20, 40.0)])
    jobs.start_hourly_bars(spark, sources.order_stream(spark, feed), table, ckpt).awaitTermination()
    rows = [tuple(r) for r in jobs.read_hourly_bars(spark, table).collect()]
    assert rows == [(dt.datetime(2024, 1, 2, 9), "AAA", 40, (100 + 100 + 800) / 40)]


def test_month_upsert_is_idempotent_and_leaves_other_months_alone(spark, tmp_path):
    import glob

    from tickledger.streaming.sinks import read_month_table, upsert_months

    table = str(tmp_path / "bars")
    first = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 9), "AAA", 10), (dt.datetime(2024, 2, 1, 9), "AAA", 5)],
        "datetime timestamp, ticker string, volume bigint",
    )
    upsert_months(spark, table, first, ["datetime", "ticker"], first.schema)
    february = {p: open(p, "rb").read() for p in glob.glob(f"{table}/month=2024-02/*.parquet")}
    update = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 9), "AAA", 30), (dt.datetime(2024, 1, 3, 9), "BBB", 7)],
        "datetime timestamp, ticker string, volume bigint",
    )
    # The same micro-batch applied twice, as after a failure between write and commit.
    assert upsert_months(spark, table, update, ["datetime", "ticker"], update.schema) == ["2024-01"]
    upsert_months(spark, table, update, ["datetime", "ticker"], update.schema)
    rows = sorted(tuple(r)[:3] for r in read_month_table(spark, table, first.schema).collect())
    assert rows == [
        (dt.datetime(2024, 1, 2, 9), "AAA", 30),
        (dt.datetime(2024, 1, 3, 9), "BBB", 7),
        (dt.datetime(2024, 2, 1, 9), "AAA", 5),
    ]
    assert {p: open(p, "rb").read() for p in glob.glob(f"{table}/month=2024-02/*.parquet")} == february


def test_late_orders_join_sessions_and_copies_count_once(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "in"), str(tmp_path / "sessions"), str(tmp_path / "ckpt")
    day, second = "2024-01-31", lambda *at: dt.datetime(2024, 1, 31, *at)

    def run():
        jobs.start_account_sessions(spark, sources.order_stream(spark, feed), table, ckpt).awaitTermination()
        return sorted(tuple(r)[1:] for r in jobs.read_account_sessions(spark, table).collect())

    _land(spark, feed, [_doc("a", f"{day} 09:00:00", "AAA", 10, 1.0), _doc("b", f"{day} 09:50:00", "AAA", 20, 1.0)])
    _land(spark, feed, [_doc("c", f"{day} 23:50:00", "AAA", 1, 1.0), _doc("x", "junk", "AAA", 1, 1.0)])
    apart = [(second(9), second(9), 1, 10), (second(9, 50), second(9, 50), 1, 20), (second(23, 50), second(23, 50), 1, 1)]
    assert run() == apart
    # A copy of the first order, one that closes the gap, and one past midnight and month end.
    _land(spark, feed, [_doc("a", f"{day} 09:00:00", "AAA", 10, 1.0), _doc("d", f"{day} 09:25:00", "AAA", 5, 1.0)])
    _land(spark, feed, [_doc("e", "2024-02-01 00:10:00", "AAA", 2, 1.0), _doc("d", f"{day} 09:25:00", "AAA", 5, 1.0)])
    joined = [(second(9), second(9, 50), 3, 35), (second(23, 50), dt.datetime(2024, 2, 1, 0, 10), 2, 3)]
    assert run() == joined
    # An order inside of a session, and then nothing new.
    _land(spark, feed, [_doc("f", f"{day} 09:30:00", "AAA", 5, 1.0)])
    joined[0] = (second(9), second(9, 50), 4, 40)
    assert run() == joined
    assert run() == joined


def test_a_repeated_batch_of_sessions_changes_nothing(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "in"), str(tmp_path / "sessions"), tmp_path / "ckpt"
    _land(spark, feed, [_doc("a", "2024-01-31 09:00:00", "AAA", 10, 1.0)])
    start = lambda: jobs.start_account_sessions(spark, sources.order_stream(spark, feed), table, str(ckpt)).awaitTermination()
    start()
    # Without its commit, the batch runs again, as after a crash just before it.
    for commit in (ckpt / "commits").glob("*0*"):
        commit.unlink()
    start()
    assert [r.orders for r in jobs.read_account_sessions(spark, table).collect()] == [1]


def test_earliest_copy_of_each_order_is_stored_once_across_restart(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "in"), str(tmp_path / "orders"), str(tmp_path / "ckpt")
    start = lambda: jobs.start_dedupe_orders(spark, sources.order_stream(spark, feed), table, ckpt)
    # Copies made up for the test: account and arrival differ, so that the stored one can be told.
    copy = lambda order, minute: (order, f"USER_{minute}", "2024-01-02 09:10:00", [("AAA", "buy", 1, 10.0)], ARRIVED + dt.timedelta(minutes=minute))
    _land(spark, feed, [copy("a", minute) for minute in (*range(25_000, 3, -1), 2, 3)] + [copy(f"b{i}", 5) for i in range(3_000)])
    first = start()
    first.awaitTermination()
    _land(spark, feed, [copy("a", 30_000), copy("b7", 30_000), copy("c", 30_001), copy("c", 30_000)])
    start().awaitTermination()
    stored = {row.transaction_id: row for row in spark.read.parquet(table).collect()}
    assert spark.read.parquet(table).count() == len(stored) == 3_002
    assert (stored["a"].user_id, stored["b7"].user_id, stored["c"].user_id) == ("USER_2", "USER_5", "USER_30000")
    assert stored["a"].transactions[0].ticker == "AAA" and stored["a"].received_at == ARRIVED + dt.timedelta(minutes=2)
    # Ids are kept by Spark's own deduplication, not by a Python call for each of them.
    assert {operator["operatorName"] for operator in first.lastProgress["stateOperators"]} == {"dedupe"}
