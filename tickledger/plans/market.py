"""Trades, bars, hourly facts and reports from the order, company and index tables."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators import analytics, bars, reports, trades
from tickledger.plans.oracle_sql import (
    BAR_SUMS_CTE,
    BARS_CTE,
    INDEX_SUMS_CTE,
    LEGS_CTE,
    QUARTER_LABEL,
    WITH_FACTS,
    rollup_sql,
    round_cents,
)
from tickledger.session import ensure_checkpoint_dir, use_utc
from tickledger.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "order_docs")


def load_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades.normalize_trades(_orders(spark, folder))


def load_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly fact table (unordered) computed from the three source tables."""
    legs = load_trades(spark, folder)
    return bars.facts_from_sums(
        bars.bar_sums(legs),
        read_table(spark, folder, "companies"),
        bars.index_sums(read_table(spark, folder, "index_ticks")),
    )


def load_facts_once(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly fact table computed once and checkpointed to the shared folder.

    For jobs that derive several reports from the same facts: each report
    then reads the small checkpointed table instead of re-running the bar
    aggregation over all order legs, and all reports see one snapshot.
    """
    ensure_checkpoint_dir(spark)
    return load_facts(spark, folder).checkpoint()


def flatten_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order leg with the document's fields and the leg position."""
    return trades.flatten_orders(_orders(spark, folder))


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trades (order time, ticker, shares, price), one per leg."""
    return load_trades(spark, folder)


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Shares traded per hour and ticker."""
    return bars.hourly_volume(load_trades(spark, folder))


def hourly_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price per hour and ticker."""
    return bars.hourly_vwap(load_trades(spark, folder))


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume and VWAP per ticker."""
    return bars.hourly_bars(load_trades(spark, folder))


def hourly_index(spark: SparkSession, folder: str) -> DataFrame:
    """Mean market-index level per hour."""
    use_utc(spark)
    return bars.hourly_index(read_table(spark, folder, "index_ticks"))


def join_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars with company names; bars of unknown tickers are dropped."""
    return bars.join_companies(hourly_bars(spark, folder), read_table(spark, folder, "companies"))


def join_index(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars with the same hour's mean index; hours without a tick are dropped."""
    return bars.join_index(hourly_bars(spark, folder), hourly_index(spark, folder))


def fill_missing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Joined hourly rows with a missing volume replaced by zero."""
    legs = load_trades(spark, folder)
    joined = bars.facts_from_sums(
        bars.bar_sums(legs),
        read_table(spark, folder, "companies"),
        bars.index_sums(read_table(spark, folder, "index_ticks")),
        fill_volume=False,
    )
    return reports.fill_missing_volume(joined)


def hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly fact table ordered by datetime and ticker."""
    return load_facts(spark, folder).orderBy("datetime", "ticker", "company_name")


def report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_hourly(load_facts(spark, folder))


def report_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_daily(load_facts(spark, folder))


def report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_monthly(load_facts(spark, folder))


def report_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly report (weeks start on Monday) per ticker and company, from hourly facts."""
    return reports.report_weekly(load_facts(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices with their means over the latest 5 and 20 trading days."""
    return reports.moving_averages(reports.rollup(load_facts(spark, folder), "daily"))


def market_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Beta and correlation of each ticker's hourly price with the market index."""
    return analytics.market_sensitivity(load_facts(spark, folder))


def report_q4(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_q4(load_facts(spark, folder))


def report_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_quarterly(load_facts(spark, folder))


def report_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly report per ticker and company, from hourly facts."""
    return reports.report_yearly(load_facts(spark, folder))


def filter_quarter(spark: SparkSession, folder: str, quarters=(4,)) -> DataFrame:
    """Hourly facts in the given calendar quarters of any year (default: Q4)."""
    return reports.filter_quarter(load_facts(spark, folder), quarters)


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_labels(load_facts(spark, folder))


def report_head(spark: SparkSession, folder: str) -> DataFrame:
    """First five rows of each published report."""
    return reports.report_head(load_facts_once(spark, folder))


def reconcile_report_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Volume conservation between hourly facts, monthly and quarterly reports."""
    facts = load_facts_once(spark, folder)
    return reports.reconcile_report_volumes(
        facts, reports.rollup(facts, "monthly"), reports.rollup(facts, "quarterly")
    )


# DuckDB statements of what the queries above return (see oracle_sql).

FLATTEN_ORDERS_SQL = """
SELECT o.transaction_id, o.user_id, o.timestamp, timezone('UTC', o.received_at) AS received_at,
       u.pos::INTEGER AS leg_no, u.l.ticker AS ticker, u.l.action AS action,
       u.l.shares AS shares, u.l.price AS price
FROM order_docs o, unnest(o.transactions) WITH ORDINALITY AS u(l, pos)
"""

NORMALIZE_TRADES_SQL = f"WITH {LEGS_CTE}\nSELECT ts AS timestamp, ticker, shares, price FROM legs"

HOURLY_BARS_SQL = f"WITH {LEGS_CTE},\n{BAR_SUMS_CTE},\n{BARS_CTE}\nSELECT datetime, ticker, volume, avg_stock_price FROM bars"

HOURLY_VOLUME_SQL = f"WITH {LEGS_CTE},\n{BAR_SUMS_CTE}\nSELECT datetime, ticker, volume FROM bar_sums"

HOURLY_VWAP_SQL = f"WITH {LEGS_CTE},\n{BAR_SUMS_CTE},\n{BARS_CTE}\nSELECT datetime, ticker, avg_stock_price FROM bars"

HOURLY_INDEX_SQL = f"WITH {INDEX_SUMS_CTE}\nSELECT datetime, market_index FROM index_sums"

JOIN_COMPANIES_SQL = f"""WITH {LEGS_CTE},\n{BAR_SUMS_CTE},\n{BARS_CTE}
SELECT b.datetime, b.ticker, c.company_name, b.volume, b.avg_stock_price
FROM bars b JOIN companies c ON b.ticker = c.ticker"""

JOIN_INDEX_SQL = f"""WITH {LEGS_CTE},\n{BAR_SUMS_CTE},\n{BARS_CTE},\n{INDEX_SUMS_CTE}
SELECT b.datetime, b.ticker, b.volume, b.avg_stock_price, i.market_index
FROM bars b JOIN index_sums i ON b.datetime = i.datetime"""

HOURLY_FACTS_SQL = f"{WITH_FACTS}\nSELECT * FROM facts ORDER BY datetime, ticker, company_name NULLS FIRST"

FILL_MISSING_VOLUME_SQL = f"{WITH_FACTS}\nSELECT * FROM facts"

FILTER_QUARTER_SQL = f"{WITH_FACTS}\nSELECT * FROM facts WHERE quarter(datetime) = 4"

REPORT_HOURLY_SQL = f"""{WITH_FACTS}
SELECT strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime, ticker, company_name,
       avg_stock_price AS avg_price, volume, market_index
FROM facts ORDER BY 1, 2, 3 NULLS FIRST"""

_DAY = "strftime(datetime, '%Y-%m-%d')"
_MONTH = "strftime(datetime, '%Y-%m')"
_WEEK = "strftime(date_trunc('week', datetime), '%Y-%m-%d')"
_YEAR = "strftime(datetime, '%Y')"
_QUARTER = QUARTER_LABEL.format(ts="datetime")
_ORDERED = "ORDER BY 1, 2, 3 NULLS FIRST"

REPORT_DAILY_SQL = f"{WITH_FACTS}\n{rollup_sql(_DAY, 'date')}\n{_ORDERED}"

REPORT_MONTHLY_SQL = f"{WITH_FACTS}\n{rollup_sql(_MONTH, 'month')}\n{_ORDERED}"

REPORT_WEEKLY_SQL = f"{WITH_FACTS}\n{rollup_sql(_WEEK, 'week')}\n{_ORDERED}"

REPORT_YEARLY_SQL = f"{WITH_FACTS}\n{rollup_sql(_YEAR, 'year')}\n{_ORDERED}"

REPORT_Q4_SQL = f"{WITH_FACTS}\n{rollup_sql(_QUARTER, 'quarter', 'quarter(datetime) = 4')}\n{_ORDERED}"

REPORT_QUARTERLY_SQL = f"{WITH_FACTS}\n{rollup_sql(_QUARTER, 'quarter')}\n{_ORDERED}"

PERIOD_LABELS_SQL = f"""{WITH_FACTS}
SELECT DISTINCT datetime, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS hour_label,
       strftime(datetime, '%Y-%m-%d') AS date_label, strftime(datetime, '%Y-%m') AS month_label,
       {_QUARTER} AS quarter_label
FROM facts"""

_HEAD_PARTS = [
    ("hourly", "SELECT strftime(datetime, '%Y-%m-%d %H:%M:%S') AS period, ticker, company_name, "
               "avg_stock_price AS avg_price, volume, market_index FROM facts"),
    ("daily", rollup_sql(_DAY, "period")),
    ("monthly", rollup_sql(_MONTH, "period")),
    ("q4", rollup_sql(_QUARTER, "period", "quarter(datetime) = 4")),
]

REPORT_HEAD_SQL = f"""{WITH_FACTS},
ranked AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{kind}' AS report,
         row_number() OVER (ORDER BY period NULLS FIRST, ticker NULLS FIRST, company_name NULLS FIRST)::INTEGER AS rank,
         *
  FROM ({body}) r_{kind}"""
    for kind, body in _HEAD_PARTS
) + """
)
SELECT report, rank, period, ticker, company_name, avg_price, volume, market_index
FROM ranked WHERE rank <= 5"""

RECONCILE_REPORT_VOLUMES_SQL = f"""{WITH_FACTS},
monthly AS ({rollup_sql(_MONTH, 'month')}),
quarterly AS ({rollup_sql(_QUARTER, 'quarter')}),
h AS (SELECT {_QUARTER} AS quarter, ticker, sum(volume)::BIGINT AS hourly_volume
      FROM facts GROUP BY 1, 2),
m AS (SELECT {QUARTER_LABEL.format(ts="strptime(month || '-01', '%Y-%m-%d')")} AS quarter, ticker,
             sum(volume)::BIGINT AS monthly_volume FROM monthly GROUP BY 1, 2),
q AS (SELECT quarter, ticker, sum(volume)::BIGINT AS quarterly_volume FROM quarterly GROUP BY 1, 2)
SELECT h.quarter, h.ticker, hourly_volume, monthly_volume, quarterly_volume,
       coalesce(hourly_volume = monthly_volume AND hourly_volume = quarterly_volume, false) AS matches
FROM h LEFT JOIN m USING (quarter, ticker) LEFT JOIN q USING (quarter, ticker)"""


MOVING_AVERAGES_SQL = f"""{WITH_FACTS},
daily AS ({rollup_sql(_DAY, 'date')}),
summed AS (
  SELECT date, ticker, company_name, avg_price,
         count(*) OVER w5 AS rows5, sum(round(avg_price * 100)::HUGEINT) OVER w5 AS sum5, count(avg_price) OVER w5 AS n5,
         count(*) OVER w20 AS rows20, sum(round(avg_price * 100)::HUGEINT) OVER w20 AS sum20, count(avg_price) OVER w20 AS n20
  FROM daily
  WINDOW w5 AS (PARTITION BY ticker, company_name ORDER BY date ROWS 4 PRECEDING),
         w20 AS (PARTITION BY ticker, company_name ORDER BY date ROWS 19 PRECEDING)
)
SELECT date, ticker, company_name, avg_price,
       CASE WHEN rows5 = 5 THEN {round_cents('sum5', 'n5')} END AS ma_5,
       CASE WHEN rows20 = 20 THEN {round_cents('sum20', 'n20')} END AS ma_20
FROM summed"""

MARKET_SENSITIVITY_SQL = f"""{WITH_FACTS},
hours AS (
  SELECT DISTINCT ticker, datetime, avg_stock_price, market_index FROM facts
  WHERE avg_stock_price IS NOT NULL AND market_index IS NOT NULL
),
changes AS (
  SELECT ticker, avg_stock_price / nullif(lag(avg_stock_price) OVER w, 0) - 1 AS price,
         market_index / nullif(lag(market_index) OVER w, 0) - 1 AS index
  FROM hours WINDOW w AS (PARTITION BY ticker ORDER BY datetime)
)
SELECT ticker, count(*) AS pairs,
       CASE WHEN min(index) <> max(index) THEN covar_pop(price, index) / var_pop(index) END AS beta,
       CASE WHEN min(index) <> max(index) AND min(price) <> max(price) THEN corr(price, index) END AS correlation
FROM changes WHERE price IS NOT NULL AND index IS NOT NULL
GROUP BY ticker HAVING count(*) >= 2"""
