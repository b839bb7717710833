"""Data-quality jobs over orders and the company table."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators import quality, trades
from tickledger.plans.oracle_sql import LEGS_CTE
from tickledger.session import run_dir, use_utc
from tickledger.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    use_utc(spark)
    return (
        read_table(spark, folder, "order_docs"),
        read_table(spark, folder, "companies"),
        read_table(spark, folder, "index_ticks"),
    )


def quarantine_bad_legs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the legs the fact build drops or distorts, with their reason, and return the stored table."""
    path = out or run_dir(spark, "quarantine_bad_legs")
    quality.quarantine_bad_legs(*_inputs(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected documents and legs counted by reason."""
    return quality.order_quality_summary(*_inputs(spark, folder))


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Traded tickers missing from the company table."""
    orders, companies, _ = _inputs(spark, folder)
    return quality.unknown_tickers(trades.normalize_trades(orders), companies)


def duplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers listed more than once in the company table."""
    return quality.duplicate_companies(read_table(spark, folder, "companies"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arriving documents and the worst delay per order date."""
    use_utc(spark)
    return quality.late_arrivals(read_table(spark, folder, "order_docs"))


_CLASSIFIED_CTE = f"""{LEGS_CTE},
known AS (SELECT DISTINCT ticker AS known FROM companies WHERE ticker IS NOT NULL),
tick_hours AS (SELECT DISTINCT date_trunc('hour', timezone('UTC', timestamp)) AS tick_hour FROM index_ticks),
classified AS (
  SELECT l.transaction_id, l.received_at, l.ticker, l.shares, l.price,
         CASE WHEN l.ts IS NULL THEN 'bad_timestamp'
              WHEN l.ticker IS NULL THEN 'null_ticker'
              WHEN k.known IS NULL THEN 'unknown_ticker'
              WHEN h.tick_hour IS NULL THEN 'no_index_tick'
              WHEN l.shares IS NULL THEN 'null_shares'
              WHEN l.shares <= 0 THEN 'nonpositive_shares'
              WHEN l.price IS NULL THEN 'null_price'
              WHEN l.price <= 0 THEN 'nonpositive_price' END AS reason
  FROM legs l
  LEFT JOIN known k ON l.ticker = k.known
  LEFT JOIN tick_hours h ON date_trunc('hour', l.ts) = h.tick_hour
)"""

QUARANTINE_BAD_LEGS_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT transaction_id, received_at, ticker, shares, price, reason FROM classified WHERE reason IS NOT NULL"""

ORDER_QUALITY_SUMMARY_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT coalesce(reason, 'ok') AS reason, count(*) AS rows FROM classified GROUP BY 1
UNION ALL
SELECT 'empty_order' AS reason, count(*) AS rows FROM order_docs
WHERE transactions IS NULL OR len(transactions) = 0
HAVING count(*) > 0"""

UNKNOWN_TICKERS_SQL = f"""WITH {LEGS_CTE}
SELECT ticker, count(*) AS legs, sum(shares)::BIGINT AS shares, min(ts) AS first_seen, max(ts) AS last_seen
FROM legs
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL)
GROUP BY ticker"""

DUPLICATE_COMPANIES_SQL = """
SELECT ticker, count(*) AS listings,
       coalesce(list_sort(list(DISTINCT company_name) FILTER (WHERE company_name IS NOT NULL)), []) AS names
FROM companies GROUP BY ticker HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = r"""
WITH timed AS (
  SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t,
         timezone('UTC', received_at) AS r
  FROM order_docs
)
SELECT t::DATE AS order_date, count(*) AS documents,
       count(*) FILTER (WHERE epoch_us(r) - epoch_us(t) > 3600000000) AS late,
       floor(max(epoch_us(r) - epoch_us(t)) / 1000000)::BIGINT AS max_delay_seconds
FROM timed WHERE t IS NOT NULL GROUP BY 1"""
