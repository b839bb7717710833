"""Account jobs: execution costs, monthly statements, realized gains, trading sessions and wash trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickledger.operators import accounts
from tickledger.plans.oracle_sql import BAR_SUMS_CTE, LEGS_CTE, round_cents
from tickledger.plans.orders import DEDUPED_CTE
from tickledger.session import ensure_checkpoint_dir, run_dir, use_utc
from tickledger.sources.tables import read_table, replace_table

STATEMENTS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("opening_shares", T.LongType()),
        T.StructField("bought", T.LongType()),
        T.StructField("sold", T.LongType()),
        T.StructField("closing_shares", T.LongType()),
        T.StructField("closing_price", T.DoubleType()),
        T.StructField("market_value", T.DoubleType()),
    ]
)

GAINS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("proceeds", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return read_table(spark, folder, "order_docs")


def execution_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What each account's trades cost per month against the hour's market price."""
    return accounts.execution_costs(_orders(spark, folder))


def account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of each account's orders that are less than half an hour apart."""
    return accounts.account_sessions(_orders(spark, folder))


def wash_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that buy and sell the same ticker within five minutes, per day."""
    return accounts.wash_trades(_orders(spark, folder))


def account_statements_job(
    spark: SparkSession, folder: str, first: str = "2023-01", last: str = "2024-12", out: str | None = None
) -> DataFrame:
    """Store the monthly statements of every account and ticker at `out`; a rerun replaces them."""
    statements = accounts.account_statements(_orders(spark, folder), read_table(spark, folder, "quotes"), first, last)
    return replace_table(statements, out or run_dir(spark, "account_statements"), STATEMENTS).select(STATEMENTS.names)


def realized_gains_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store each account's realized gains per month and ticker at `out`; a rerun replaces them."""
    gains = accounts.realized_gains(_orders(spark, folder))
    return replace_table(gains, out or run_dir(spark, "realized_gains"), GAINS).select(GAINS.names)


TRADES_CTE = rf"""{DEDUPED_CTE},
account_orders AS (
  SELECT transaction_id, user_id, transactions,
         CASE WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM deduped WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
trades AS (
  SELECT transaction_id, user_id, ts, u.leg_no AS leg_no, u.l.ticker AS ticker, u.l.shares AS shares, u.l.price AS price,
         CASE lower(trim(u.l.action)) WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END AS side
  FROM account_orders, unnest(transactions) WITH ORDINALITY AS u(l, leg_no)
  WHERE u.l.ticker IS NOT NULL AND side IS NOT NULL
)"""

EXECUTION_COSTS_SQL = f"""WITH {LEGS_CTE},
{BAR_SUMS_CTE},
{TRADES_CTE},
benchmarks AS (
  SELECT datetime, ticker, round({round_cents('n_cents', 'volume')} * 100)::HUGEINT AS cents
  FROM bar_sums WHERE volume <> 0 AND priced > 0
)
SELECT strftime(t.ts, '%Y-%m') AS month, t.user_id, count(*) AS trades,
       sum(t.shares::HUGEINT * round(t.price * 100)::HUGEINT)::DOUBLE / 100 AS notional,
       sum(t.side * t.shares::HUGEINT * (round(t.price * 100)::HUGEINT - b.cents))::DOUBLE / 100 AS cost
FROM trades t JOIN benchmarks b ON date_trunc('hour', t.ts) = b.datetime AND t.ticker = b.ticker
WHERE t.shares IS NOT NULL AND t.price IS NOT NULL
GROUP BY 1, 2"""

ACCOUNT_STATEMENTS_JOB_SQL = f"""WITH {TRADES_CTE},
months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS start),
changes AS (
  SELECT date_trunc('month', ts) AS start, user_id, ticker,
         coalesce(sum(shares) FILTER (WHERE side = 1), 0) AS bought, coalesce(sum(shares) FILTER (WHERE side = -1), 0) AS sold
  FROM trades GROUP BY 1, 2, 3
),
positions AS (
  SELECT m.start, c.user_id, c.ticker,
         coalesce(sum(c.bought - c.sold) FILTER (WHERE c.start < m.start), 0)::BIGINT AS opening_shares,
         coalesce(sum(c.bought) FILTER (WHERE c.start = m.start), 0)::BIGINT AS bought,
         coalesce(sum(c.sold) FILTER (WHERE c.start = m.start), 0)::BIGINT AS sold,
         bool_or(c.start = m.start) AS traded
  FROM months m JOIN changes c ON c.start <= m.start
  GROUP BY 1, 2, 3
),
agreed AS (
  SELECT timezone('UTC', timestamp) AS at, ticker, min(price) AS price FROM quotes
  GROUP BY 1, 2 HAVING min(price) = max(price)
),
closing AS (
  SELECT m.start, q.ticker, arg_max(q.price, q.at) AS closing_price
  FROM months m JOIN agreed q ON q.at < m.start + INTERVAL 1 MONTH
  GROUP BY 1, 2
)
SELECT strftime(p.start, '%Y-%m') AS month, p.user_id, p.ticker, opening_shares, bought, sold,
       opening_shares + bought - sold AS closing_shares, closing_price,
       (opening_shares + bought - sold) * closing_price AS market_value
FROM positions p LEFT JOIN closing c ON p.start = c.start AND p.ticker = c.ticker
WHERE traded OR opening_shares <> 0"""

REALIZED_GAINS_JOB_SQL = f"""WITH {TRADES_CTE},
counted AS (
  SELECT user_id, ticker, side, ts, round(price * 100)::HUGEINT AS cents, upto - shares AS before, upto
  FROM (SELECT *, sum(shares) OVER (PARTITION BY user_id, ticker, side ORDER BY ts, transaction_id, leg_no) AS upto
        FROM trades WHERE shares > 0 AND price IS NOT NULL)
),
matches AS (
  SELECT strftime(greatest(b.ts, s.ts), '%Y-%m') AS month, b.user_id, b.ticker,
         least(b.upto, s.upto) - greatest(b.before, s.before) AS n, b.cents AS paid, s.cents AS got
  FROM counted b JOIN counted s ON b.user_id = s.user_id AND b.ticker = s.ticker AND b.before < s.upto AND s.before < b.upto
  WHERE b.side = 1 AND s.side = -1
)
SELECT month, user_id, ticker, sum(n)::BIGINT AS shares, sum(n * paid)::DOUBLE / 100 AS cost,
       sum(n * got)::DOUBLE / 100 AS proceeds, sum(n * (got - paid))::DOUBLE / 100 AS gain
FROM matches GROUP BY 1, 2, 3"""

ACCOUNT_SESSIONS_SQL = f"""WITH {TRADES_CTE},
placed AS (
  SELECT user_id, ts, coalesce(list_sum(list_transform(transactions, lambda leg: leg.shares)), 0) AS shares FROM account_orders
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true)::INTEGER AS new FROM placed
  WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS orders, sum(shares)::BIGINT AS shares
FROM numbered GROUP BY user_id, session"""


WASH_TRADES_SQL = f"""WITH {TRADES_CTE},
counted AS (SELECT * FROM trades WHERE shares > 0)
SELECT ts::DATE AS trade_date, user_id, ticker, count(*) AS trades,
       coalesce(sum(shares) FILTER (WHERE side = 1), 0)::BIGINT AS bought,
       coalesce(sum(shares) FILTER (WHERE side = -1), 0)::BIGINT AS sold
FROM counted t
WHERE EXISTS (
  SELECT 1 FROM counted o WHERE o.user_id = t.user_id AND o.ticker = t.ticker AND o.side = -t.side
    AND o.ts BETWEEN t.ts - INTERVAL 5 MINUTE AND t.ts + INTERVAL 5 MINUTE)
GROUP BY 1, 2, 3"""
