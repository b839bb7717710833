"""A hand-built fixture with every awkward case, checked against exact expected rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tickledger.operators import bars, reports, trades
from tickledger.schemas import COMPANIES, INDEX_TICKS, ORDER_DOCS

T0 = dt.datetime(2024, 10, 1, 0, 0, 0)


def _legs(*legs):
    return [{"ticker": t, "action": a, "shares": s, "price": p} for t, a, s, p in legs]


ORDERS = [
    # (id, time text, legs); the ids and users are made up for the test.
    ("o1", "2024-09-30 16:59:59", _legs(("AAA", "buy", 10, 9.00))),
    ("o2", "2024-10-01 09:00:00", _legs(("AAA", "buy", 10, 10.00), ("BBB", "buy", 5, 50.00), ("ZZZ", "buy", 1, 1.00))),
    ("o3", "2024-10-01 09:59:59", _legs(("AAA", "sell", 30, 12.00))),
    ("o4", "2024-10-01 10:00:00", _legs(("AAA", "buy", 100, 20.01))),
    ("o5", "2024-10-01 11:15:00", _legs(("AAA", "buy", 1000, 99.00))),
    ("o6", "2024-10-02 09:10:00", _legs(("AAA", "buy", 10, 30.00), ("BBB", "buy", None, 51.00))),
    ("o7", "2024-11-01 09:05:00", _legs(("AAA", "buy", 10, 40.00), ("AAA", "buy", 10, None))),
    ("o8", "2024-11-01 09:06:00", []),
    ("o9", "2024-11-01 09:07:00", _legs(("BBB", "buy", 0, 52.00))),
    ("o10", "junk", _legs(("AAA", "buy", 7, 7.00))),
]

TICKS = [
    ("2024-09-30 16:00:00", "90.00"),
    ("2024-10-01 09:00:00", "100.00"),
    ("2024-10-01 09:30:00", "101.01"),
    ("2024-10-01 10:00:00", "102.00"),
    ("2024-10-02 09:00:00", "110.00"),
    ("2024-11-01 09:00:00", "120.00"),
]

COMPANY_ROWS = [("AAA", "Alpha, Inc."), ("BBB", "Beta & Co."), ("CCC", "Gamma")]


@pytest.fixture(scope="module")
def facts(spark):
    orders = spark.createDataFrame(
        [(oid, "USER_000001", ts, legs, T0) for oid, ts, legs in ORDERS], ORDER_DOCS
    )
    ticks = spark.createDataFrame(
        [(dt.datetime.fromisoformat(ts), Decimal(v)) for ts, v in TICKS], INDEX_TICKS
    )
    companies = spark.createDataFrame(COMPANY_ROWS, COMPANIES)
    return bars.hourly_facts(trades.normalize_trades(orders), companies, ticks)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_report(facts):
    assert _rows(reports.report_hourly(facts).drop("company_name")) == [
        ("2024-09-30 16:00:00", "AAA", 9.00, 10, 90.00),
        ("2024-10-01 09:00:00", "AAA", 11.50, 40, 100.51),
        ("2024-10-01 09:00:00", "BBB", 50.00, 5, 100.51),
        ("2024-10-01 10:00:00", "AAA", 20.01, 100, 102.00),
        ("2024-10-02 09:00:00", "AAA", 30.00, 10, 110.00),
        ("2024-10-02 09:00:00", "BBB", None, 0, 110.00),
        ("2024-11-01 09:00:00", "AAA", 20.00, 20, 120.00),
        ("2024-11-01 09:00:00", "BBB", None, 0, 120.00),
    ]


def test_daily_report_rounds_half_cent_away_from_zero(facts):
    assert _rows(reports.report_daily(facts).drop("company_name")) == [
        ("2024-09-30", "AAA", 9.00, 10, 90.00),
        ("2024-10-01", "AAA", 15.76, 140, 101.26),
        ("2024-10-01", "BBB", 50.00, 5, 100.51),
        ("2024-10-02", "AAA", 30.00, 10, 110.00),
        ("2024-10-02", "BBB", None, 0, 110.00),
        ("2024-11-01", "AAA", 20.00, 20, 120.00),
        ("2024-11-01", "BBB", None, 0, 120.00),
    ]


def test_monthly_report(facts):
    assert _rows(reports.report_monthly(facts)) == [
        ("2024-09", "AAA", "Alpha, Inc.", 9.00, 10, 90.00),
        ("2024-10", "AAA", "Alpha, Inc.", 20.50, 150, 104.17),
        ("2024-10", "BBB", "Beta & Co.", 50.00, 5, 105.26),
        ("2024-11", "AAA", "Alpha, Inc.", 20.00, 20, 120.00),
        ("2024-11", "BBB", "Beta & Co.", None, 0, 120.00),
    ]


def test_q4_report(facts):
    assert _rows(reports.report_q4(facts).drop("company_name")) == [
        ("2024 Q4", "AAA", 20.38, 170, 108.13),
        ("2024 Q4", "BBB", 50.00, 5, 110.17),
    ]


def test_volume_is_conserved_across_grains(facts):
    total = sum(r["volume"] for r in facts.collect())
    for kind in ("daily", "monthly", "quarterly"):
        assert sum(r["volume"] for r in reports.rollup(facts, kind).collect()) == total


def test_repartitioning_changes_nothing(spark, facts):
    again = reports.report_monthly(facts.repartition(7, "ticker"))
    assert _rows(again) == _rows(reports.report_monthly(facts))


def test_weekly_report_starts_weeks_on_monday(facts):
    # 2024-09-30 is a Monday; its week holds the September and early October hours.
    assert _rows(reports.report_weekly(facts).drop("company_name")) == [
        ("2024-09-30", "AAA", 17.63, 160, 100.63),
        ("2024-09-30", "BBB", 50.00, 5, 105.26),
        ("2024-10-28", "AAA", 20.00, 20, 120.00),
        ("2024-10-28", "BBB", None, 0, 120.00),
    ]
