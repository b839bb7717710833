"""Account jobs, month closing, market statistics and report files against DuckDB, and the laws they keep."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import  rows_of
from tickledger.operators import accounts, reports
from tickledger.plans import closing, market
from tickledger.schemas import ORDER_DOCS, QUOTES
from tickledger.sources.tables import read_table


def test_swapping_sides_turns_the_sign_of_costs(spark, odd):
    orders = read_table(spark, odd, "order_docs")
    action = lambda leg: F.lower(F.trim(leg["action"]))
    other = lambda leg: F.when(action(leg) == "buy", "sell").when(action(leg) == "sell", "buy")
    swapped = orders.withColumn("transactions", F.transform("transactions", lambda leg: leg.withField("action", other(leg))))
    cost = {row[:2]: row[2:] for row in rows_of(accounts.execution_costs(orders))}
    assert {row[:2]: (*row[2:4], -row[4]) for row in rows_of(accounts.execution_costs(swapped))} == cost


def _order(order_id: str, time: str, action: str, shares: int | None, price: float = 10.0, received: str = "2024-01-01") -> tuple:
    """One order of an account made up for the test."""
    return order_id, "USER_000001", time, [("AAA", action, shares, price)], dt.datetime.fromisoformat(received)


def test_positions_are_carried_through_months_without_trades(spark):
    orders = [
        _order("before", "2022-11-30 10:00:00", " BUY ", 100),
        _order("a", "2023-03-01 10:00:00", "sell", 40),
        _order("a", "2023-03-01 10:00:00", "sell", 40, received="2024-02-01"),
        _order("b", "2023-05-31 23:59:59", "sell", 60),
        _order("c", "2023-07-01 00:00:00", "buy", None),
        _order("after", "2023-09-01 00:00:00", "buy", 5),
    ]
    quotes = [(dt.datetime(2023, month, 1, 9), "AAA", price) for month, price in ((2, 7.5), (2, 7.5), (3, 8.0), (3, 8.1), (6, None))]
    frames = spark.createDataFrame(orders, ORDER_DOCS), spark.createDataFrame(quotes, QUOTES)
    found = {row[0]: row[3:] for row in rows_of(accounts.account_statements(*frames, "2023-01", "2023-08"))}
    assert found == {
        "2023-01": (100, 0, 0, 100, None, None),
        "2023-02": (100, 0, 0, 100, 7.5, 750.0),
        "2023-03": (100, 0, 40, 60, 7.5, 450.0),
        "2023-04": (60, 0, 0, 60, 7.5, 450.0),
        "2023-05": (60, 0, 60, 0, 7.5, 0.0),
        "2023-07": (0, 0, 0, 0, 7.5, 0.0),
    }


def test_sessions_end_after_the_gap_and_run_past_midnight(spark):
    times = ["2024-03-01 23:40:00", "2024-03-01 23:59:00", "2024-03-02 00:28:59", "2024-03-02 00:58:59", "2024-03-02 09:00:00"]
    orders = [_order(str(i), time, "buy", i) for i, time in enumerate(times)]
    found = rows_of(accounts.account_sessions(spark.createDataFrame(orders + orders[:1], ORDER_DOCS)))
    moment = dt.datetime.fromisoformat
    assert sorted(row[1:] for row in found) == [
        (moment(times[0]), moment(times[2]), 3, 3),
        (moment(times[3]), moment(times[3]), 1, 3),
        (moment(times[4]), moment(times[4]), 1, 4),
    ]


def test_trades_of_both_sides_five_minutes_apart_are_suspect(spark):
    sides = [("10:00:00", "buy", 1), ("10:05:00", "sell", 2), ("10:10:01", "buy", 4), ("11:00:00", "buy", 8), ("11:00:00", "sell", 16)]
    orders = [_order(str(i), f"2024-03-01 {time}", action, shares) for i, (time, action, shares) in enumerate(sides)]
    found = rows_of(accounts.wash_trades(spark.createDataFrame(orders + orders[:1], ORDER_DOCS)))
    assert [row[1:] for row in found] == [("USER_000001", "AAA", 4, 9, 18)]


def test_days_of_a_busy_account_are_compared_apart(spark):
    """Each day has a purchase minutes before midnight, met by a sale just after it."""
    times = [(f"2024-03-{day:02d} {time}", side) for day in range(1, 31) for time, side in (("00:01:00", "sell"), ("23:58:00", "buy"))]
    orders = [_order(str(i), time, side, 3) for i, (time, side) in enumerate(times)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = accounts.wash_trades(spark.createDataFrame(orders, ORDER_DOCS)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    assert {row.trade_date.day: (row.trades, row.bought, row.sold) for row in found} == {
        day: (1, 3, 0) if day == 1 else (1, 0, 3) if day == 30 else (2, 3, 3) for day in range(1, 31)
    }
    assert len({row.task for row in found}) > 1


def test_nothing_is_restated_when_all_orders_are_in_time(spark, odd):
    orders = read_table(spark, odd, "order_docs").withColumn("received_at", F.try_to_timestamp("timestamp"))
    published, current = closing.month_reports(orders, read_table(spark, odd, "companies"), read_table(spark, odd, "index_ticks"))
    assert current.count() > 0 and closing.restated_rows(published, current).count() == 0


def test_moving_averages_round_half_cents_away_from_zero(spark):
    prices = [1.01, 1.02, None, 1.0, 1.0, 1.0, 1.05]
    daily = [(f"2024-01-0{i + 1}", "AAA", None, price, 1, 1.0) for i, price in enumerate(prices)]
    frame = spark.createDataFrame(daily, "date string, ticker string, company_name string, avg_price double, volume long, market_index double")
    found = {row.date: row.ma_2 for row in reports.moving_averages(frame, (2,)).collect()}
    exact = {"2024-01-01": None, "2024-01-02": "1.02", "2024-01-03": "1.02", "2024-01-04": "1.00", "2024-01-05": "1.00", "2024-01-06": "1.00", "2024-01-07": "1.03"}
    assert found == {day: None if mean is None else float(Decimal(mean)) for day, mean in exact.items()}


def _orders(spark, rows):
    """Orders of one leg each, made up for the test: account, time, ticker, action, shares, price."""
    arrived = dt.datetime(2024, 12, 1)
    documents = [
        (f"order-{n:03}", user, time, [{"ticker": ticker, "action": action, "shares": shares, "price": price}], arrived)
        for n, (user, time, ticker, action, shares, price) in enumerate(rows)
    ]
    return spark.createDataFrame(documents, ORDER_DOCS)


def test_gains_match_first_in_first_out_across_blocks(spark):
    orders = _orders(
        spark,
        [
            ("ann", "2024-01-05 10:00:00", "AAA", "buy", 25, 10.0),
            ("ann", "2024-01-20 10:00:00", "AAA", "sell", 10, 12.0),
            ("ann", "2024-02-01 10:00:00", "AAA", "buy", 10, 20.0),
            ("ann", "2024-02-02 10:00:00", "AAA", "sell", 20, 15.0),
            ("bob", "2024-01-05 10:00:00", "AAA", "sell", 5, 9.0),  # sold first, bought back in March
            ("bob", "2024-03-05 10:00:00", "AAA", "buy", 7, 8.0),
            ("cat", "2024-03-05 10:00:00", "AAA", "buy", 7, 8.0),
        ],
    )
    expected = [
        ("2024-01", "ann", "AAA", 10, 100.0, 120.0, 20.0),
        ("2024-02", "ann", "AAA", 20, 15 * 10.0 + 5 * 20.0, 300.0, 50.0),
        ("2024-03", "bob", "AAA", 5, 40.0, 45.0, 5.0),
    ]
    for block in (1, 7, 10, 1_000_000):
        assert sorted(rows_of(accounts.realized_gains(orders, block=block))) == expected


def test_swapping_sides_swaps_cost_and_proceeds(spark, odd):
    orders = read_table(spark, odd, "order_docs")
    action = lambda leg: F.lower(F.trim(leg["action"]))
    other = lambda leg: F.when(action(leg) == "buy", "sell").when(action(leg) == "sell", "buy")
    swapped = orders.withColumn("transactions", F.transform("transactions", lambda leg: leg.withField("action", other(leg))))
    gains = rows_of(accounts.realized_gains(orders))
    assert gains and sorted(gains) == sorted((*r[:4], r[5], r[4], -r[6]) for r in rows_of(accounts.realized_gains(swapped)))
