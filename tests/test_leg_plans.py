"""Orders' legs are not shuffled for lookups, nor read further than a job needs."""

import pytest

from tickledger.operators.joins import fits
from tickledger.operators.quality import order_quality_summary, quarantine_bad_legs
from tickledger.plans import orders
from tickledger.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_automatic_broadcast(spark):
    """Leaves only the broadcasts that a job asks for after checking a side's size."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_lookups_do_not_shuffle_legs(spark, sf0001, no_automatic_broadcast):
    tables = [read_table(spark, sf0001, name) for name in ("order_docs", "companies", "index_ticks")]
    for looked_up in (orders.price_legs(spark, sf0001), quarantine_bad_legs(*tables), order_quality_summary(*tables)):
        plan = _plan(looked_up)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quoted_bars_join_after_the_legs_are_summed(spark, sf0001, no_automatic_broadcast):
    plan = _plan(orders.bars_from_quoted_legs(spark, sf0001))
    join, scan = plan.index("SortMergeJoin"), plan.index("order_docs")
    assert "HashAggregate" in plan[join:scan]


def test_a_side_with_long_texts_is_not_small(spark):
    rows = spark.createDataFrame([("x" * 600,), (None,), ("é" * 200,)], "name string")
    assert fits(rows, 3, 1000)
    assert not fits(rows, 3, 999)
    assert not fits(rows, 2, 1000)
    assert fits(rows.limit(0), 0, 0)


def test_account_jobs_read_only_shares_and_prices_of_legs(spark, sf0001):
    for job in (orders.user_monthly_activity, orders.account_concentration):
        plan = _plan(job(spark, sf0001))
        assert "transactions:array<struct<" in plan
        assert "ticker:" not in plan and "action:" not in plan
