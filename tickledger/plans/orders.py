"""Order-document jobs: deduplication, nesting, quote pricing and account analytics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.functions.timefmt import month_label, order_time
from tickledger.operators import analytics, bars, trades
from tickledger.plans.oracle_sql import BAR_SUMS_CTE, BARS_CTE, LEGS_CTE, PRICED
from tickledger.session import run_dir, use_utc
from tickledger.sources.tables import read_table, replace_table

DAILY_ACCOUNTS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("accounts", T.BinaryType()),
        T.StructField("month", T.StringType()),
    ]
)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "order_docs")


def dedupe_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One stored row per order id: the earliest received copy."""
    return trades.dedupe_order_docs(_orders(spark, folder))


def nest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated documents rebuilt from their flattened legs, legs in sorted order."""
    docs = trades.dedupe_order_docs(_orders(spark, folder))
    return trades.nest_orders(trades.flatten_orders(docs))


def price_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with the hourly quote price of its ticker (NULL unless one price exists)."""
    return trades.price_legs(trades.normalize_trades(_orders(spark, folder)), read_table(spark, folder, "quotes"))


def quotes_at_trade_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with the latest quote of its ticker known at that moment."""
    return trades.quotes_at_trade_time(trades.normalize_trades(_orders(spark, folder)), read_table(spark, folder, "quotes"))


def bars_from_quoted_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume and VWAP with every leg priced from its hourly quote."""
    return bars.quoted_bars(trades.normalize_trades(_orders(spark, folder)), read_table(spark, folder, "quotes"))


def net_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly buy, sell and net share flow per ticker."""
    return analytics.net_flow_hourly(_orders(spark, folder))


def top_tickers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three most traded tickers of each month."""
    return analytics.top_tickers_by_month(bars.hourly_bars(trades.normalize_trades(_orders(spark, folder))))


def user_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, legs, shares and traded value per account and month."""
    return analytics.user_monthly_activity(_orders(spark, folder))


def approx_distinct_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per ticker and day."""
    return analytics.approx_distinct_traders(_orders(spark, folder))


def calendar_spans(first_year: int, last_year: int) -> list[tuple[date, date]]:
    """First and last day of every month, quarter and year from `first_year` to `last_year`."""
    spans = []
    for months in (1, 3, 12):
        for start in range(12 * first_year, 12 * last_year + 12, months):
            after = start + months
            spans.append((date(start // 12, start % 12 + 1, 1), date(after // 12, after % 12 + 1, 1) - timedelta(days=1)))
    return spans


def store_daily_accounts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store a sketch of the accounts trading each ticker on each day at `out`, by month, and return the table."""
    daily = analytics.daily_accounts(_orders(spark, folder))
    return replace_table(daily.withColumn("month", month_label(F.col("trade_date"))), out, DAILY_ACCOUNTS)


def traders_by_date_span(
    spark: SparkSession, folder: str, spans: list[tuple[date, date]] | None = None, out: str | None = None
) -> DataFrame:
    """Estimated distinct accounts per ticker in each span of dates, from daily summaries stored at `out`.

    Orders are read once, to store the summaries; `analytics.traders_by_span`
    answers further spans from these. The default is every month, quarter and
    year of 2023 and 2024.
    """
    daily = store_daily_accounts(spark, folder, out or run_dir(spark, "daily_accounts"))
    return analytics.traders_by_span(daily, calendar_spans(2023, 2024) if spans is None else spans)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of leg prices per ticker and month."""
    return analytics.approx_price_quantiles(trades.normalize_trades(_orders(spark, folder)))


def hourly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close traded price per hour and ticker."""
    legs = trades.flatten_orders(_orders(spark, folder)).withColumn("timestamp", order_time(F.col("timestamp")))
    return analytics.hourly_ohlc(legs)


def hourly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-over-hour simple returns of each ticker's traded VWAP."""
    return analytics.hourly_returns(bars.hourly_bars(trades.normalize_trades(_orders(spark, folder))))


def vwap_vs_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between each bar's traded VWAP and the hour's quoted price, to flag bad prints."""
    hourly = bars.hourly_bars(trades.normalize_trades(_orders(spark, folder)))
    return analytics.vwap_vs_quote(hourly, trades.unique_quote_prices(read_table(spark, folder, "quotes")))


def account_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's traded shares the ten busiest accounts hold."""
    return analytics.account_concentration(_orders(spark, folder))


def approx_heavy_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with at least one percent of a month's traded shares."""
    return analytics.heavy_tickers(bars.hourly_bars(trades.normalize_trades(_orders(spark, folder))))


DEDUPED_CTE = """deduped AS (
  SELECT transaction_id, user_id, timestamp, transactions, timezone('UTC', received_at) AS received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM order_docs)
  WHERE rn = 1
)"""

DEDUPE_ORDER_DOCS_SQL = f"WITH {DEDUPED_CTE}\nSELECT * FROM deduped"

NEST_ORDERS_SQL = f"""WITH {DEDUPED_CTE},
legs AS (SELECT transaction_id, user_id, timestamp, unnest(transactions) AS leg FROM deduped)
SELECT transaction_id, any_value(user_id) AS user_id, any_value(timestamp) AS timestamp,
       list(leg ORDER BY leg.ticker NULLS FIRST, leg.action NULLS FIRST, leg.shares NULLS FIRST,
            leg.price NULLS FIRST) AS transactions
FROM legs GROUP BY transaction_id"""

_QUOTED_CTE = """quoted AS (
  SELECT timezone('UTC', timestamp) AS qts, ticker AS qticker,
         CASE WHEN min(price) = max(price) THEN min(price) END AS quote_price
  FROM quotes GROUP BY 1, 2
)"""

PRICE_LEGS_SQL = f"""WITH {LEGS_CTE},
{_QUOTED_CTE}
SELECT l.ts AS timestamp, l.ticker, l.shares, l.price, q.quote_price
FROM legs l LEFT JOIN quoted q ON date_trunc('hour', l.ts) = q.qts AND l.ticker = q.qticker"""

QUOTES_AT_TRADE_TIME_SQL = f"""WITH {LEGS_CTE},
{_QUOTED_CTE},
usable AS (SELECT * FROM quoted WHERE quote_price IS NOT NULL)
SELECT l.ts AS timestamp, l.ticker, l.shares, l.price, q.qts AS quote_time, q.quote_price
FROM legs l ASOF LEFT JOIN usable q ON l.ticker = q.qticker AND l.ts >= q.qts"""

_QUOTED_LEGS = f"""{LEGS_CTE.replace('legs AS (', 'raw_legs AS (', 1)},
{_QUOTED_CTE},
legs AS (
  SELECT l.ts, l.ticker, l.shares, q.quote_price AS price
  FROM raw_legs l LEFT JOIN quoted q ON date_trunc('hour', l.ts) = q.qts AND l.ticker = q.qticker
)"""

BARS_FROM_QUOTED_LEGS_SQL = f"""WITH {_QUOTED_LEGS},
{BAR_SUMS_CTE},
{BARS_CTE}
SELECT datetime, ticker, volume, avg_stock_price FROM bars"""

NET_FLOW_HOURLY_SQL = f"""WITH {LEGS_CTE}
SELECT date_trunc('hour', ts) AS datetime, ticker,
       coalesce(sum(shares) FILTER (WHERE lower(trim(action)) = 'buy'), 0)::BIGINT AS buy_shares,
       coalesce(sum(shares) FILTER (WHERE lower(trim(action)) = 'sell'), 0)::BIGINT AS sell_shares,
       (coalesce(sum(shares) FILTER (WHERE lower(trim(action)) = 'buy'), 0)
        - coalesce(sum(shares) FILTER (WHERE lower(trim(action)) = 'sell'), 0))::BIGINT AS net_shares
FROM legs WHERE ts IS NOT NULL AND ticker IS NOT NULL GROUP BY 1, 2"""

_MONTHLY_TICKER_CTE = """monthly AS (
  SELECT strftime(datetime, '%Y-%m') AS month, ticker, sum(coalesce(volume, 0))::BIGINT AS volume
  FROM bars GROUP BY 1, 2
)"""

TOP_TICKERS_BY_MONTH_SQL = f"""WITH {LEGS_CTE},
{BAR_SUMS_CTE},
{BARS_CTE},
{_MONTHLY_TICKER_CTE}
SELECT month, rank, ticker, volume FROM (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY volume DESC, ticker)::INTEGER AS rank, ticker, volume
  FROM monthly)
WHERE rank <= 3"""

APPROX_HEAVY_TICKERS_SQL = f"""WITH {LEGS_CTE},
{BAR_SUMS_CTE},
{BARS_CTE},
{_MONTHLY_TICKER_CTE},
shares AS (
  SELECT month, ticker, volume::DOUBLE / sum(volume) OVER (PARTITION BY month) AS volume_share FROM monthly
)
SELECT month, ticker, volume_share FROM shares WHERE volume_share >= 0.01"""

USER_MONTHLY_ACTIVITY_SQL = rf"""WITH {DEDUPED_CTE},
docs AS (
  SELECT transaction_id, user_id, transactions,
         strftime(CASE WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS month
  FROM deduped
),
kept AS (SELECT * FROM docs WHERE user_id IS NOT NULL AND month IS NOT NULL),
per_doc AS (SELECT month, user_id, count(*) AS orders FROM kept GROUP BY 1, 2),
legs AS (
  SELECT k.month, k.user_id, u.l.shares AS shares, u.l.price AS price
  FROM kept k, unnest(k.transactions) AS u(l)
),
per_leg AS (
  SELECT month, user_id, count(*) AS legs, sum(shares)::BIGINT AS shares,
         sum(shares::DOUBLE * price) FILTER (WHERE {PRICED}) AS notional
  FROM legs GROUP BY 1, 2
)
SELECT d.month, d.user_id, d.orders, coalesce(l.legs, 0)::BIGINT AS legs, l.shares, l.notional
FROM per_doc d LEFT JOIN per_leg l USING (month, user_id)"""

HOURLY_OHLC_SQL = f"""WITH {LEGS_CTE.replace("FROM order_docs o, unnest(o.transactions) AS u(l)", "FROM order_docs o, unnest(o.transactions) WITH ORDINALITY AS u(l, leg_no)").replace("l.price AS price", "l.price AS price, u.leg_no AS leg_no")},
kept AS (SELECT * FROM legs WHERE ts IS NOT NULL AND ticker IS NOT NULL AND price IS NOT NULL),
ranked AS (
  SELECT *, date_trunc('hour', ts) AS datetime,
         row_number() OVER (PARTITION BY date_trunc('hour', ts), ticker ORDER BY ts, transaction_id NULLS FIRST, leg_no) AS first_rank,
         row_number() OVER (PARTITION BY date_trunc('hour', ts), ticker ORDER BY ts DESC, transaction_id DESC NULLS LAST, leg_no DESC) AS last_rank
  FROM kept
)
SELECT datetime, ticker,
       any_value(price) FILTER (WHERE first_rank = 1) AS open,
       max(price) AS high, min(price) AS low,
       any_value(price) FILTER (WHERE last_rank = 1) AS close,
       count(*) AS legs, sum(shares)::BIGINT AS volume
FROM ranked GROUP BY 1, 2"""

HOURLY_RETURNS_SQL = f"""WITH {LEGS_CTE},
{BAR_SUMS_CTE},
{BARS_CTE}
SELECT datetime, ticker, avg_stock_price,
       lag(datetime) OVER w AS prev_datetime,
       CASE WHEN lag(avg_stock_price) OVER w <> 0 THEN avg_stock_price / lag(avg_stock_price) OVER w - 1 END AS ret
FROM bars WHERE avg_stock_price IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY datetime)"""

VWAP_VS_QUOTE_SQL = f"""WITH {LEGS_CTE},
{BAR_SUMS_CTE},
{BARS_CTE},
{_QUOTED_CTE}
SELECT b.datetime, b.ticker, b.avg_stock_price, q.quote_price,
       b.avg_stock_price - q.quote_price AS gap,
       CASE WHEN q.quote_price <> 0 THEN (b.avg_stock_price - q.quote_price) / q.quote_price END AS relative_gap
FROM bars b JOIN quoted q ON b.datetime = q.qts AND b.ticker = q.qticker
WHERE b.avg_stock_price IS NOT NULL AND q.quote_price IS NOT NULL"""

ACCOUNT_CONCENTRATION_SQL = rf"""WITH {DEDUPED_CTE},
kept AS (
  SELECT strftime(CASE WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS month,
         user_id, transactions
  FROM deduped
),
legs AS (
  SELECT k.month, k.user_id, u.l.shares AS shares
  FROM kept k, unnest(k.transactions) AS u(l)
  WHERE k.user_id IS NOT NULL AND k.month IS NOT NULL
),
per_account AS (SELECT month, user_id, sum(shares)::BIGINT AS shares FROM legs GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY shares DESC NULLS LAST, user_id) AS rnk FROM per_account
),
totals AS (SELECT month, count(*) AS accounts, sum(shares)::BIGINT AS total_shares FROM per_account GROUP BY 1),
top_sums AS (SELECT month, sum(shares)::BIGINT AS top_shares FROM ranked WHERE rnk <= 10 GROUP BY 1)
SELECT t.month, t.accounts, t.total_shares, s.top_shares,
       CASE WHEN t.total_shares <> 0 THEN s.top_shares::DOUBLE / t.total_shares END AS top_share
FROM totals t LEFT JOIN top_sums s USING (month)"""
