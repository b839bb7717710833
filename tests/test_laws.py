"""Invariants between queries, checked on the odd tables (repeated rows and keys, NULLs)."""

from collections import defaultdict

from pyspark.sql import functions as F

from table_checks import rows_of
from tickledger.operators import bars, reports, trades
from tickledger.plans import market, orders
from tickledger.sources.tables import read_table


def test_quarterly_q4_rows_equal_the_q4_report(spark, odd):
    facts = market.load_facts(spark, odd)
    quarterly = [r for r in rows_of(reports.report_quarterly(facts)) if r[0].endswith("Q4")]
    assert quarterly == rows_of(reports.report_q4(facts))


def test_daily_volumes_add_up_to_monthly(spark, odd):
    facts = market.load_facts(spark, odd)
    by_month = defaultdict(int)
    for day, ticker, company, _, volume, _ in rows_of(reports.report_daily(facts)):
        by_month[(day[:7], ticker, company)] += volume
    monthly = {(m, t, c): v for m, t, c, _, v, _ in rows_of(reports.report_monthly(facts))}
    assert dict(by_month) == monthly


def test_fact_volume_equals_bar_volume_over_kept_bars(spark, odd):
    legs = trades.normalize_trades(read_table(spark, odd, "order_docs"))
    companies = read_table(spark, odd, "companies")
    ticks = read_table(spark, odd, "index_ticks")
    facts = bars.hourly_facts(legs, companies, ticks)
    kept = (
        bars.hourly_volume(legs)
        .join(companies.select("ticker"), "ticker")
        .join(bars.hourly_index(ticks).select("datetime"), "datetime")
    )
    fact_total = facts.agg(F.sum("volume")).first()[0]
    bar_total = kept.agg(F.sum(F.coalesce("volume", F.lit(0)))).first()[0]
    assert fact_total == bar_total


def test_nesting_flattened_documents_restores_their_legs(spark, odd):
    docs = orders.dedupe_order_docs(spark, odd)
    original = {
        r["transaction_id"]: sorted(r["transactions"], key=lambda leg: tuple((v is not None, v) for v in leg))
        for r in docs.where(F.size("transactions") > 0).collect()
    }
    nested = {r["transaction_id"]: list(r["transactions"]) for r in orders.nest_orders(spark, odd).collect()}
    assert nested == original


def test_dedupe_keeps_earliest_copy_of_a_hot_id(spark):
    import datetime as dt

    from tickledger.schemas import ORDER_DOCS

    legs = [{"ticker": "AAA", "action": "buy", "shares": 10, "price": 1.0}]
    start = dt.datetime(2024, 1, 2, 9, 0, 0)
    # One made-up order delivered 3000 times, plus two other orders.
    rows = [("hot", "USER_000001", "2024-01-02 09:00:00", legs, start + dt.timedelta(seconds=3000 - i)) for i in range(3000)]
    rows += [("a", None, "junk", None, start), ("b", "USER_000002", None, [], start)]
    df = spark.createDataFrame(rows, ORDER_DOCS).repartition(8)
    got = {r["transaction_id"]: r for r in trades.dedupe_order_docs(df).collect()}
    assert set(got) == {"hot", "a", "b"}
    assert got["hot"]["received_at"] == start + dt.timedelta(seconds=1)
    assert got["a"]["transactions"] is None and got["b"]["transactions"] == []
