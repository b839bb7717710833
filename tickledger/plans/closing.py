"""Month-end closing: each month's report as it stood when the month was over, and what changed since."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.operators import bars, reports
from tickledger.operators.trades import order_legs
from tickledger.plans.market import _MONTH
from tickledger.plans.oracle_sql import BAR_SUMS_CTE, FACTS_CTE, INDEX_SUMS_CTE, LEGS_CTE, rollup_sql
from tickledger.schemas import report_schema
from tickledger.session import ensure_checkpoint_dir, run_dir, use_utc
from tickledger.sources.tables import read_table

MEASURES = ("avg_price", "volume", "market_index")


def month_reports(orders: DataFrame, companies: DataFrame, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The monthly report as known at each month's end, and as known now.

    At the month's end, an order counts if it was received before the next month
    began. Both reports come from one pass over the orders, whose sums are kept
    apart by whether they were in time.
    """
    next_month = F.add_months(F.trunc("timestamp", "month"), 1).cast("timestamp")
    legs = order_legs(orders, "received_at", fields=("ticker", "shares", "price")).withColumn("late", F.col("received_at") >= next_month)
    sums = bars.bar_sums(legs, by=("late",)).checkpoint()
    hours = bars.index_sums(ticks).checkpoint()
    in_time = sums.where(~F.col("late")).drop("late")
    closed, current = (
        reports.rollup(bars.facts_from_sums(some, companies, hours), "monthly") for some in (in_time, bars.combined_sums(sums))
    )
    return closed, current


def restated_rows(published: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of the current monthly report that differ from the published one or are missing there; NULL equals NULL."""
    old = published.select(
        F.col("month").alias("_month"),
        F.col("ticker").alias("_ticker"),
        F.col("company_name").alias("_name"),
        *(F.col(name).alias(f"published_{name}") for name in MEASURES),
    )
    same_row = (F.col("month") == F.col("_month")) & (F.col("ticker") == F.col("_ticker")) & F.col("company_name").eqNullSafe(F.col("_name"))
    unchanged = F.col("_month").isNotNull()
    for name in MEASURES:
        unchanged &= F.col(name).eqNullSafe(F.col(f"published_{name}"))
    both = [column for name in MEASURES for column in (f"published_{name}", name)]
    return current.join(old, same_row, "left").where(~unchanged).select("month", "ticker", "company_name", *both)


def month_close_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store each month's report as published at its end under `out`, and return the rows that later orders restated."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    path = out or run_dir(spark, "month_close")
    tables = (read_table(spark, folder, name) for name in ("order_docs", "companies", "index_ticks"))
    published, current = month_reports(*tables)
    published.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)
    return restated_rows(spark.read.schema(report_schema("month")).parquet(path), current)


def _monthly_cte(name: str, legs: str) -> str:
    """The monthly report over a table of legs, as a CTE."""
    return f"""{name} AS (
  WITH {BAR_SUMS_CTE.replace("FROM legs", f"FROM {legs}")},
  {FACTS_CTE}
  {rollup_sql(_MONTH, "month")}
)"""


MONTH_CLOSE_JOB_SQL = f"""WITH {LEGS_CTE},
{INDEX_SUMS_CTE},
legs_in_time AS (SELECT * FROM legs WHERE received_at < date_trunc('month', ts) + INTERVAL 1 MONTH),
{_monthly_cte("published", "legs_in_time")},
{_monthly_cte("current", "legs")}
SELECT c.month, c.ticker, c.company_name, p.avg_price AS published_avg_price, c.avg_price,
       p.volume AS published_volume, c.volume, p.market_index AS published_market_index, c.market_index
FROM current c LEFT JOIN published p
  ON c.month = p.month AND c.ticker = p.ticker AND c.company_name IS NOT DISTINCT FROM p.company_name
WHERE p.month IS NULL OR c.avg_price IS DISTINCT FROM p.avg_price OR c.volume IS DISTINCT FROM p.volume
   OR c.market_index IS DISTINCT FROM p.market_index"""
