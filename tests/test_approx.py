"""Approximate aggregates against exact brute-force answers computed in DuckDB."""

import math
from collections import defaultdict
from datetime import date, datetime

import pytest

from table_checks import duck, rows_of
from tickledger.plans import orders
from tickledger.plans.oracle_sql import LEGS_CTE


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_distinct_traders_within_five_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {(r[0], r[1]): r[2] for r in rows_of(orders.approx_distinct_traders(spark, folder))}
    exact = duck(folder).sql(
        f"WITH {LEGS_CTE} SELECT ts::DATE, ticker, count(DISTINCT user_id) FROM legs "
        "WHERE ts IS NOT NULL AND ticker IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for day, ticker, n in exact:
        est = got[(day, ticker)]
        if n <= 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_traders_of_overlapping_spans_within_five_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    spans = [*orders.calendar_spans(2023, 2024), (date(2023, 1, 5), date(2024, 3, 1)), (date(2024, 2, 29), date(2024, 2, 29))]
    assert len(spans) == 36
    got = {tuple(r[:3]): r[3] for r in rows_of(orders.traders_by_date_span(spark, folder, spans))}
    values = ", ".join(f"(DATE '{first}', DATE '{last}')" for first, last in spans)
    exact = duck(folder).sql(
        f"WITH {LEGS_CTE}, spans(first, last) AS (VALUES {values}) "
        "SELECT first, last, ticker, count(DISTINCT user_id) FROM legs JOIN spans ON ts::DATE BETWEEN first AND last "
        "WHERE ticker IS NOT NULL GROUP BY 1, 2, 3"
    ).fetchall()
    assert len(got) == len(exact)
    for first, last, ticker, n in exact:
        assert abs(got[(first, last, ticker)] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_price_quantiles_within_one_percent_of_rank(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(orders.approx_price_quantiles(spark, folder))}
    prices = defaultdict(list)
    for month, ticker, price in duck(folder).sql(
        f"WITH {LEGS_CTE} SELECT strftime(ts, '%Y-%m'), ticker, price FROM legs "
        "WHERE ts IS NOT NULL AND ticker IS NOT NULL AND price IS NOT NULL"
    ).fetchall():
        prices[(month, ticker)].append(price)
    assert set(got) == set(prices)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.95), got[key]):
            lo = sum(v < value for v in values) + 1
            hi = sum(v <= value for v in values)
            assert hi >= lo, "estimate is not one of the group's prices"
            # The exact q-quantile is the value of rank ceil(q * n): the
            # smallest price with at least a q share of prices at or below it.
            target = math.ceil(q * n - 1e-9)
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n + 1e-9
