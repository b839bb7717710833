"""Price-series jobs: compounding returns and building price indices."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators import series
from tickledger.plans.market import load_facts
from tickledger.plans.oracle_sql import WITH_FACTS, round_cents
from tickledger.session import use_utc
from tickledger.sources.tables import read_table


def compound_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker prices compounded from returns and a base price."""
    use_utc(spark)
    return series.compound_returns(read_table(spark, folder, "returns"), read_table(spark, folder, "base_prices"))


def index_from_returns(spark: SparkSession, folder: str) -> DataFrame:
    """A market index built from compounded (unrounded) prices per timestamp."""
    use_utc(spark)
    prices = series.compound_prices(read_table(spark, folder, "returns"), read_table(spark, folder, "base_prices"))
    return series.index_from_prices(prices)


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """A market index from quotes: ten times the mean quote price at each timestamp."""
    use_utc(spark)
    return series.price_index(read_table(spark, folder, "quotes"))


def price_index_from_bars(spark: SparkSession, folder: str) -> DataFrame:
    """A traded-price index: ten times the mean hourly VWAP across tickers in each hour."""
    return series.price_index_from_bars(load_facts(spark, folder))


_COMPOUNDED_CTE = """compounded AS (
  SELECT r.return_id, timezone('UTC', r.timestamp) AS timestamp, r.ticker,
         b.price * product(1 + coalesce(r.ret, 0)) OVER (
           PARTITION BY r.ticker ORDER BY r.timestamp, r.return_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_raw
  FROM returns r JOIN base_prices b ON r.ticker = b.ticker
  WHERE b.price IS NOT NULL
)"""

COMPOUND_RETURNS_SQL = f"""WITH {_COMPOUNDED_CTE}
SELECT return_id, timestamp, ticker, round(price_raw, 2) AS price FROM compounded"""

INDEX_FROM_RETURNS_SQL = f"""WITH {_COMPOUNDED_CTE}
SELECT timestamp, round(10 * avg(price_raw), 2) AS index_value FROM compounded GROUP BY 1"""

PRICE_INDEX_SQL = f"""
SELECT timezone('UTC', timestamp) AS timestamp,
       {round_cents('10 * sum(round(price * 100)::HUGEINT)', 'count(price)')} AS index_value
FROM quotes GROUP BY 1"""

PRICE_INDEX_FROM_BARS_SQL = f"""{WITH_FACTS}
SELECT datetime,
       {round_cents('10 * sum(round(avg_stock_price * 100)::HUGEINT)', 'count(avg_stock_price)')} AS index_value,
       count(avg_stock_price) AS tickers
FROM facts GROUP BY 1"""
