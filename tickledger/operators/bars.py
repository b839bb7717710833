"""Hourly bars, the hourly index and the hourly fact table.

A bar is one (hour, ticker) with its share volume and volume-weighted average
price (VWAP). Buys and sells both add to volume. The VWAP numerator sums
shares x price over legs with both values; the denominator sums every
non-NULL share count, so a leg without a price dilutes the average. Bars
keep the exact decimal numerator next to the double one, so the fact table
can round to cents without binary floating point.

The aggregations are plain `groupBy().agg()` with sums and counts: Spark
combines them map-side before the shuffle, so a ticker that carries a large
share of all legs still sends one partial row per hour and partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.functions.numeric import large_notional, limbs_to_decimal, notional_limbs, ratio_round_half_away, usable_price
from tickledger.functions.timefmt import hour_start
from tickledger.operators.joins import broadcast_if_small
from tickledger.operators.trades import unique_quote_prices


def _priced() -> F.Column:
    """A leg with both a share count and a price."""
    return F.col("shares").isNotNull() & F.col("price").isNotNull()


def bar_sums(trades: DataFrame, price: str = "price", by: tuple[str, ...] = ()) -> DataFrame:
    """Per (datetime, ticker) and columns in `by`: volume, exact and double notional, priced leg count.

    `trades` has timestamp, ticker, shares and a price column named `price`.
    Legs with NULL time or NULL ticker are left out. The exact notional is
    summed as three 64-bit limb sums of the per-leg product in millionths
    (see `functions.numeric.notional_limbs`) and rebuilt as a decimal once
    per bar, so each leg costs integer arithmetic only; the few legs too large
    for that are summed as decimals. A price that is infinite or not a number
    counts as NULL.
    """
    legs = trades.where(F.col("timestamp").isNotNull() & F.col("ticker").isNotNull())
    if price != "price":
        legs = legs.withColumnRenamed(price, "_price").drop("price").withColumnRenamed("_price", "price")
    legs = legs.withColumn("price", usable_price(F.col("price")))
    high, mid, low = notional_limbs(F.col("shares"), F.col("price"))
    sums = legs.groupBy(hour_start(F.col("timestamp")).alias("datetime"), "ticker", *by).agg(
        F.sum("shares").cast("bigint").alias("volume"),
        F.sum(F.when(_priced(), high)).alias("_high"),
        F.sum(F.when(_priced(), mid)).alias("_mid"),
        F.sum(F.when(_priced(), low)).alias("_low"),
        F.try_sum(large_notional(F.col("shares"), F.col("price"))).alias("_large"),
        F.sum(F.when(_priced(), F.col("shares") * F.col("price"))).alias("notional_double"),
        F.count(F.when(_priced(), F.lit(1))).alias("priced_legs"),
    )
    return sums.select(
        "datetime",
        "ticker",
        *by,
        "volume",
        limbs_to_decimal(F.col("_high"), F.col("_mid"), F.col("_low"), F.col("_large")).alias("notional"),
        "notional_double",
        "priced_legs",
    )


def combined_sums(sums: DataFrame) -> DataFrame:
    """Bar sums of several parts of the trades (see `by` of `bar_sums`) as those of all."""
    return sums.groupBy("datetime", "ticker").agg(
        F.sum("volume").cast("bigint").alias("volume"),
        F.try_sum("notional").cast("decimal(38,6)").alias("notional"),
        F.sum("notional_double").alias("notional_double"),
        F.sum("priced_legs").alias("priced_legs"),
    )


def _vwap_double() -> F.Column:
    ok = (F.col("volume") != 0) & (F.col("priced_legs") > 0)
    return F.when(ok, F.try_divide(F.col("notional_double"), F.col("volume")))


def vwap_cents(volume: F.Column, notional: F.Column, priced_legs: F.Column) -> F.Column:
    """The bar's VWAP rounded half away from zero to cents, exactly; NULL when undefined."""
    ok = (volume != 0) & (priced_legs > 0)
    return F.when(ok, ratio_round_half_away(notional, volume, 2))


def hourly_bars(trades: DataFrame, price: str = "price") -> DataFrame:
    """datetime, ticker, volume (bigint) and unrounded avg_stock_price (double)."""
    sums = bar_sums(trades, price)
    return sums.select("datetime", "ticker", "volume", _vwap_double().alias("avg_stock_price"))


def hourly_volume(trades: DataFrame) -> DataFrame:
    legs = trades.where(F.col("timestamp").isNotNull() & F.col("ticker").isNotNull())
    return legs.groupBy(hour_start(F.col("timestamp")).alias("datetime"), "ticker").agg(
        F.sum("shares").cast("bigint").alias("volume")
    )


def hourly_vwap(trades: DataFrame) -> DataFrame:
    return hourly_bars(trades).select("datetime", "ticker", "avg_stock_price")


def quoted_bars(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Hourly bars whose legs are all priced from the quote of their hour and ticker.

    The legs of a bar share one quote, so their VWAP is that quote (NULL when
    the bar has no net shares), and only finished bars are joined to quotes.
    """
    quoted = unique_quote_prices(quotes).withColumnRenamed("timestamp", "datetime")
    price = F.when(F.col("volume") != 0, usable_price(F.col("quote_price")))
    bars = hourly_volume(trades).join(quoted, ["datetime", "ticker"], "left")
    return bars.select("datetime", "ticker", "volume", price.alias("avg_stock_price"))


def index_sums(ticks: DataFrame) -> DataFrame:
    """Per hour holding a tick: exact sum and count of non-NULL values, and their double mean."""
    return ticks.groupBy(hour_start(F.col("timestamp")).alias("datetime")).agg(
        F.sum("index_value").alias("index_sum"),
        F.count("index_value").alias("index_count"),
        F.avg(F.col("index_value").cast("double")).alias("market_index"),
    )


def hourly_index(ticks: DataFrame) -> DataFrame:
    """datetime and the unrounded mean market_index of the hour; every stored tick counts."""
    return index_sums(ticks).select("datetime", "market_index")


def join_companies(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Bars inner-joined to companies on exact ticker; a ticker listed twice gives two rows.

    The company table is a dimension of a few hundred rows: it is broadcast
    after a size check, so the bars are never shuffled for this join.
    """
    dim = broadcast_if_small(companies.select("ticker", "company_name"))
    joined = bars.join(dim, "ticker", "inner")
    return joined.select("datetime", "ticker", "company_name", *[c for c in bars.columns if c not in ("datetime", "ticker")])


def join_index(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Bars inner-joined to the hourly index of the same hour (not an as-of join).

    The hourly index has one row per hour, so its size follows the time span,
    not the trade volume. It is itself an aggregate, so adaptive execution
    knows its exact size once its shuffle stage has run and then plans a
    broadcast join (below spark.sql.adaptive.autoBroadcastJoinThreshold) or a
    sort-merge join (above it), without an extra pass over the ticks.
    """
    return bars.join(index, "datetime", "inner")


def facts_from_sums(
    bar_sums_df: DataFrame, companies: DataFrame, index_sums_df: DataFrame, fill_volume: bool = True
) -> DataFrame:
    """The hourly fact table from bar sums, companies and index sums (unordered).

    avg_stock_price and market_index are rounded half away from zero to cents
    from exact decimals; volume NULL becomes 0 when `fill_volume`.
    """
    with_names = join_companies(bar_sums_df, companies)
    joined = join_index(with_names, index_sums_df.select("datetime", "index_sum", "index_count"))
    volume = F.coalesce(F.col("volume"), F.lit(0).cast("bigint")) if fill_volume else F.col("volume")
    return joined.select(
        "datetime",
        "ticker",
        "company_name",
        vwap_cents(F.col("volume"), F.col("notional"), F.col("priced_legs")).cast("double").alias("avg_stock_price"),
        volume.cast("bigint").alias("volume"),
        ratio_round_half_away(F.col("index_sum"), F.col("index_count"), 2).cast("double").alias("market_index"),
    )


def hourly_facts(trades: DataFrame, companies: DataFrame, ticks: DataFrame) -> DataFrame:
    """Hourly fact table ordered by datetime, ticker (company_name breaks ties)."""
    facts = facts_from_sums(bar_sums(trades), companies, index_sums(ticks))
    return facts.orderBy("datetime", "ticker", "company_name")
