"""Data-quality checks on orders and the company table.

Each check is an ordinary aggregation or join, so it runs at the scale of
the data it checks. Lookups against the company table and the set of index
hours use small, size-checked broadcast sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.functions.timefmt import hour_start, order_time
from tickledger.operators.joins import broadcast_if_small
from tickledger.operators.trades import order_legs

# Rules a leg can break, in the order they are checked; a leg is reported
# under the first one that applies.
LEG_RULES = (
    "bad_timestamp",
    "null_ticker",
    "unknown_ticker",
    "no_index_tick",
    "null_shares",
    "nonpositive_shares",
    "null_price",
    "nonpositive_price",
)


def _known_tickers(companies: DataFrame) -> DataFrame:
    return broadcast_if_small(
        companies.select(F.col("ticker").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    )


def _index_hours(ticks: DataFrame) -> DataFrame:
    """Hours holding at least one tick row (its value may be NULL).

    Their number follows the time span, not the ticks, so they are nearly
    always small enough to broadcast, and the legs stay where they are.
    """
    return broadcast_if_small(ticks.select(hour_start(F.col("timestamp")).alias("_tick_hour")).distinct())


def classify_legs(orders: DataFrame, companies: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every leg with its document's id and arrival time and the first rule it breaks.

    reason is NULL for a leg that breaks no rule.
    """
    legs = order_legs(orders, "transaction_id", "received_at", fields=("ticker", "shares", "price")).withColumn(
        "_hour", hour_start(F.col("timestamp"))
    )
    known = _known_tickers(companies)
    hours = _index_hours(ticks)
    flagged = legs.join(known, F.col("ticker") == F.col("_known"), "left").join(
        hours, F.col("_hour") == F.col("_tick_hour"), "left"
    )
    reason = (
        F.when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(F.col("ticker").isNull(), "null_ticker")
        .when(F.col("_known").isNull(), "unknown_ticker")
        .when(F.col("_tick_hour").isNull(), "no_index_tick")
        .when(F.col("shares").isNull(), "null_shares")
        .when(F.col("shares") <= 0, "nonpositive_shares")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("price") <= 0, "nonpositive_price")
    )
    return flagged.select("transaction_id", "received_at", "ticker", "shares", "price", reason.alias("reason"))


def quarantine_bad_legs(orders: DataFrame, companies: DataFrame, ticks: DataFrame) -> DataFrame:
    """Legs that the fact build drops or distorts, each with the first rule it breaks."""
    return classify_legs(orders, companies, ticks).where(F.col("reason").isNotNull())


def order_quality_summary(orders: DataFrame, companies: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count of legs per reason ('ok' for clean legs) and of documents without legs."""
    legs = classify_legs(orders, companies, ticks).select(F.coalesce("reason", F.lit("ok")).alias("reason"))
    empty = orders.where(F.col("transactions").isNull() | (F.size("transactions") == 0)).select(
        F.lit("empty_order").alias("reason")
    )
    return legs.unionByName(empty).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def unknown_tickers(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers traded but missing from the company table, with leg counts, shares and time span."""
    known = _known_tickers(companies)
    unknown = trades.where(F.col("ticker").isNotNull()).join(
        known, F.col("ticker") == F.col("_known"), "left_anti"
    )
    return unknown.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("shares").cast("bigint").alias("shares"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Tickers listed more than once, with the distinct names sorted by code point."""
    grouped = companies.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_set("company_name")).alias("names"),
    )
    return grouped.where(F.col("listings") >= 2)


def late_arrivals(orders: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per order date: documents, documents arriving more than an hour late, worst delay.

    Only documents with a valid order time count; every stored copy counts.
    """
    timed = orders.select(order_time(F.col("timestamp")).alias("_t"), "received_at").where(
        F.col("_t").isNotNull()
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("_t")
    return timed.groupBy(F.to_date("_t").alias("order_date")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(delay_us > late_after_seconds * 1_000_000, F.lit(1))).alias("late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )
