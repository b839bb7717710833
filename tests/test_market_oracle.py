"""Trades, bars, facts and reports against their DuckDB statements."""

import pytest

from table_checks import assert_same_rows, duck, rows_of
from tickledger.plans import market

CASES = {
    "flatten_orders": (market.flatten_orders, market.FLATTEN_ORDERS_SQL),
    "normalize_trades": (market.normalize_trades, market.NORMALIZE_TRADES_SQL),
    "hourly_volume": (market.hourly_volume, market.HOURLY_VOLUME_SQL),
    "hourly_vwap": (market.hourly_vwap, market.HOURLY_VWAP_SQL),
    "hourly_bars": (market.hourly_bars, market.HOURLY_BARS_SQL),
    "hourly_index": (market.hourly_index, market.HOURLY_INDEX_SQL),
    "join_companies": (market.join_companies, market.JOIN_COMPANIES_SQL),
    "join_index": (market.join_index, market.JOIN_INDEX_SQL),
    "fill_missing_volume": (market.fill_missing_volume, market.FILL_MISSING_VOLUME_SQL),
    "hourly_facts": (market.hourly_facts, market.HOURLY_FACTS_SQL),
    "filter_quarter": (market.filter_quarter, market.FILTER_QUARTER_SQL),
    "report_hourly": (market.report_hourly, market.REPORT_HOURLY_SQL),
    "report_daily": (market.report_daily, market.REPORT_DAILY_SQL),
    "report_monthly": (market.report_monthly, market.REPORT_MONTHLY_SQL),
    "report_weekly": (market.report_weekly, market.REPORT_WEEKLY_SQL),
    "report_yearly": (market.report_yearly, market.REPORT_YEARLY_SQL),
    "report_q4": (market.report_q4, market.REPORT_Q4_SQL),
    "report_quarterly": (market.report_quarterly, market.REPORT_QUARTERLY_SQL),
    "period_labels": (market.period_labels, market.PERIOD_LABELS_SQL),
    "report_head": (market.report_head, market.REPORT_HEAD_SQL),
    "reconcile_report_volumes": (market.reconcile_report_volumes, market.RECONCILE_REPORT_VOLUMES_SQL),
}

ORDERED = {"hourly_facts", "report_hourly", "report_daily", "report_weekly", "report_yearly", "report_monthly", "report_q4", "report_quarterly"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    actual = rows_of(job(spark, folder))
    expected = duck(folder).sql(sql).fetchall()
    assert_same_rows(actual, expected)
    if name in ORDERED:
        # Ordered outputs: period then ticker must be non-decreasing.
        keys = [(r[0], r[1]) for r in actual]
        assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1] is not None, k[1]))
