"""Building blocks for the DuckDB statements that the query modules publish as tests.

Each query module defines top-level `*_SQL` constants: a DuckDB statement,
over views named like the input tables, of exactly what the query returns.
The tests run them and compare rows with the Spark result. DuckDB is a
second, independent engine: money is computed there in integer cents.
"""

# Order legs with the parsed order time (NULL when the text is not a valid
# `yyyy-MM-dd HH:mm:ss`), one per element of every stored leg array.
LEGS_CTE = r"""legs AS (
  SELECT o.transaction_id, o.user_id, o.timestamp AS ts_text,
         timezone('UTC', o.received_at) AS received_at,
         CASE WHEN regexp_full_match(o.timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(o.timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
         l.ticker AS ticker, l.action AS action, l.shares AS shares, l.price AS price
  FROM order_docs o, unnest(o.transactions) AS u(l)
)"""


def round_cents(num: str, den: str) -> str:
    """num / den (both in cents, integers) rounded half away from zero, as a double in units."""
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"WHEN (({num}) < 0) <> (({den}) < 0) "
        f"THEN -((2 * abs({num}) + abs({den})) // (2 * abs({den}))) "
        f"ELSE (2 * abs({num}) + abs({den})) // (2 * abs({den})) END)::DOUBLE / 100"
    )


PRICED = "shares IS NOT NULL AND price IS NOT NULL"

BAR_SUMS_CTE = f"""bar_sums AS (
  SELECT date_trunc('hour', ts) AS datetime, ticker,
         sum(shares)::BIGINT AS volume,
         sum(shares::HUGEINT * round(price * 100)::HUGEINT) FILTER (WHERE {PRICED}) AS n_cents,
         sum(shares::DOUBLE * price) FILTER (WHERE {PRICED}) AS n_double,
         count(*) FILTER (WHERE {PRICED}) AS priced
  FROM legs WHERE ts IS NOT NULL AND ticker IS NOT NULL
  GROUP BY 1, 2
)"""

BARS_CTE = """bars AS (
  SELECT datetime, ticker, volume,
         CASE WHEN volume <> 0 AND priced > 0 THEN n_double / volume END AS avg_stock_price
  FROM bar_sums
)"""

INDEX_SUMS_CTE = """index_sums AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS datetime,
         sum((index_value * 100)::HUGEINT) AS i_cents,
         count(index_value) AS i_n,
         avg(index_value::DOUBLE) AS market_index
  FROM index_ticks GROUP BY 1
)"""

FACTS_CTE = f"""facts AS (
  SELECT b.datetime, b.ticker, c.company_name,
         CASE WHEN b.volume <> 0 AND b.priced > 0 THEN {round_cents('b.n_cents', 'b.volume')} END AS avg_stock_price,
         coalesce(b.volume, 0)::BIGINT AS volume,
         {round_cents('i.i_cents', 'i.i_n')} AS market_index
  FROM bar_sums b
  JOIN companies c ON b.ticker = c.ticker
  JOIN index_sums i ON b.datetime = i.datetime
)"""

WITH_FACTS = f"WITH {LEGS_CTE},\n{BAR_SUMS_CTE},\n{INDEX_SUMS_CTE},\n{FACTS_CTE}"

QUARTER_LABEL = "strftime({ts}, '%Y') || ' Q' || quarter({ts})::VARCHAR"


def rollup_sql(period_expr: str, period: str, where: str = "TRUE") -> str:
    """Rollup of the facts CTE to (period, ticker, company_name)."""
    return f"""SELECT {period_expr} AS {period}, ticker, company_name,
       {round_cents('sum(round(avg_stock_price * 100)::HUGEINT)', 'count(avg_stock_price)')} AS avg_price,
       sum(volume)::BIGINT AS volume,
       {round_cents('sum(round(market_index * 100)::HUGEINT)', 'count(market_index)')} AS market_index
FROM facts WHERE {where}
GROUP BY 1, 2, 3"""
