"""Price series: compounding returns into prices and building price indices.

Compounding is a running product per ticker. One ticker (even one ticker on
one day) may hold a large share of all rows, so the product is computed as a
parallel prefix scan instead of one window over a whole ticker: rows are
range-partitioned on (ticker, timestamp, return_id) into evenly sized,
ordered chunks; each chunk's growth factor is aggregated; an exclusive
running product over a ticker's chunks (one row per chunk) gives each chunk
its carry; and the running product inside each chunk is multiplied by that
carry. No task holds more than one chunk of any ticker.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.numeric import ratio_round_half_away, to_cents_decimal
from tickledger.operators.joins import broadcast_if_small
from tickledger.session import ensure_checkpoint_dir


def compound_prices(returns: DataFrame, base_prices: DataFrame, chunks: int | None = None) -> DataFrame:
    """Unrounded price per returns row: base x product of (1 + ret) up to and including the row.

    Rows of a ticker are ordered by (timestamp, return_id); a NULL ret counts
    as 0. Tickers without a base price (or with a NULL one) give no rows.
    `chunks` is the number of range partitions (default: the session's
    shuffle partitions). The chunked rows are checkpointed to the shared
    folder so both passes see the same chunk boundaries (range bounds are
    sampled, and a second sampling could draw them differently).
    Output: return_id, timestamp, ticker, price_raw (double).
    """
    spark = returns.sparkSession
    ensure_checkpoint_dir(spark)
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = broadcast_if_small(
        base_prices.where(F.col("price").isNotNull()).select("ticker", F.col("price").alias("_base"))
    )
    rows = (
        returns.join(base, "ticker", "inner")
        .select(
            "return_id",
            "timestamp",
            "ticker",
            "_base",
            (F.lit(1.0) + F.coalesce(F.col("ret"), F.lit(0.0))).alias("_growth"),
        )
        .repartitionByRange(n, "ticker", "timestamp", "return_id")
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )
    chunk_growth = rows.groupBy("ticker", "_chunk").agg(F.product("_growth").alias("_chunk_growth"))
    before = Window.partitionBy("ticker").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = chunk_growth.select(
        "ticker", "_chunk", F.coalesce(F.product("_chunk_growth").over(before), F.lit(1.0)).alias("_carry")
    )
    upto = (
        Window.partitionBy("ticker", "_chunk")
        .orderBy("timestamp", "return_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_chunk = rows.withColumn("_running", F.product("_growth").over(upto))
    joined = within_chunk.join(carries, ["ticker", "_chunk"], "inner")
    return joined.select(
        "return_id",
        "timestamp",
        "ticker",
        (F.col("_base") * F.col("_carry") * F.col("_running")).alias("price_raw"),
    )


def compound_returns(returns: DataFrame, base_prices: DataFrame) -> DataFrame:
    """Compounded prices rounded half away from zero to cents."""
    prices = compound_prices(returns, base_prices)
    return prices.select("return_id", "timestamp", "ticker", F.round("price_raw", 2).alias("price"))


def price_index(quotes: DataFrame, multiplier: int = 10) -> DataFrame:
    """Per timestamp: multiplier x mean of the non-NULL quote prices, rounded to cents exactly.

    Prices are read as two-place decimals; every quote row counts, repeated,
    conflicting and unknown-ticker rows included.
    """
    sums = quotes.groupBy("timestamp").agg(
        F.sum(to_cents_decimal(F.col("price"))).alias("_sum"), F.count("price").alias("_n")
    )
    return sums.select(
        "timestamp",
        ratio_round_half_away(F.col("_sum") * multiplier, F.col("_n")).cast("double").alias("index_value"),
    )


def index_from_prices(prices: DataFrame, multiplier: int = 10) -> DataFrame:
    """Per timestamp: multiplier x mean of unrounded prices, then rounded half away from zero."""
    means = prices.groupBy("timestamp").agg(F.avg("price_raw").alias("_mean"))
    return means.select("timestamp", F.round(F.col("_mean") * multiplier, 2).alias("index_value"))


def price_index_from_bars(facts: DataFrame, multiplier: int = 10) -> DataFrame:
    """Per fact hour: multiplier x mean hourly VWAP across fact rows, and how many were priced."""
    sums = facts.groupBy("datetime").agg(
        F.sum(to_cents_decimal(F.col("avg_stock_price"))).alias("_sum"),
        F.count("avg_stock_price").alias("tickers"),
    )
    return sums.select(
        "datetime",
        ratio_round_half_away(F.col("_sum") * multiplier, F.col("tickers")).cast("double").alias("index_value"),
        "tickers",
    )
