"""Order documents and their legs.

An order document carries an order time as text and an array of legs
(ticker, action, shares, price). These operators unnest the legs, type the
order time, deduplicate re-delivered documents, nest legs back into
documents and price legs from hourly quotes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.timefmt import hour_start, order_time
from tickledger.operators.joins import broadcast_if_small
from tickledger.session import ensure_checkpoint_dir


def flatten_orders(orders: DataFrame) -> DataFrame:
    """One row per leg, carrying the document's fields and the leg's 1-based position.

    Null and empty leg arrays give no rows; every stored document counts,
    re-deliveries included.
    """
    exploded = orders.select(
        "transaction_id",
        "user_id",
        "timestamp",
        "received_at",
        F.posexplode("transactions").alias("pos", "leg"),
    )
    return exploded.select(
        "transaction_id",
        "user_id",
        "timestamp",
        "received_at",
        (F.col("pos") + 1).cast("int").alias("leg_no"),
        F.col("leg.ticker").alias("ticker"),
        F.col("leg.action").alias("action"),
        F.col("leg.shares").alias("shares"),
        F.col("leg.price").alias("price"),
    )


# Hours and tickers with a quote that are broadcast: some tens of megabytes.
QUOTE_KEYS = 1_500_000

LEG_FIELDS = ("ticker", "action", "shares", "price")


def order_legs(orders: DataFrame, *carry: str, fields=LEG_FIELDS) -> DataFrame:
    """Legs with the parsed order time as `timestamp`, plus any document columns in `carry`.

    Output columns: timestamp, *carry, then the leg `fields`. When only some
    leg fields are needed, each is selected as an array of its own and the
    arrays are zipped back into legs: the Parquet scan then reads just those
    fields of the nested legs instead of whole leg structs.
    """
    if tuple(fields) == LEG_FIELDS:
        legs = F.inline("transactions")
    else:
        legs = F.inline(F.arrays_zip(*[F.col(f"transactions.{f}").alias(f) for f in fields]))
    return orders.select(
        order_time(F.col("timestamp")).alias("timestamp"),
        *[F.col(c) for c in carry],
        legs,
    )


def normalize_trades(orders: DataFrame) -> DataFrame:
    """Typed trades: order time, ticker, shares and price per leg, values unchanged.

    The order time is NULL when the text is not a valid `yyyy-MM-dd HH:mm:ss`;
    such rows are kept. Action, user and order id are dropped.
    """
    return order_legs(orders, fields=("ticker", "shares", "price"))


def dedupe_order_docs(orders: DataFrame) -> DataFrame:
    """One row per transaction_id: the earliest received copy.

    Copies of one id received at the same instant are identical, so the pick
    is deterministic. The aggregation runs map-side first, so only one
    candidate per id and partition crosses the shuffle, even for an id with
    very many copies. Because the kept document holds the leg array, Spark
    runs it as a sort-based aggregate, which spills to disk instead of
    running out of memory.
    """
    cols = [c for c in orders.columns if c != "transaction_id"]
    picked = orders.groupBy("transaction_id").agg(
        F.min_by(F.struct(*cols), F.col("received_at")).alias("doc")
    )
    return picked.select("transaction_id", *[F.col(f"doc.{c}").alias(c) for c in cols]).select(
        *orders.columns
    )


def nest_orders(legs: DataFrame) -> DataFrame:
    """Inverse of `flatten_orders`: one document per transaction_id with its legs.

    Legs are sorted ascending by (ticker, action, shares, price), NULLs first,
    duplicates kept, so the result does not depend on shuffle order. Expects
    one stored document per id (see `dedupe_order_docs`).
    """
    return legs.groupBy("transaction_id").agg(
        F.first("user_id", ignorenulls=True).alias("user_id"),
        F.first("timestamp", ignorenulls=True).alias("timestamp"),
        F.sort_array(
            F.collect_list(F.struct("ticker", "action", "shares", "price"))
        ).alias("transactions"),
    )


def unique_quote_prices(quotes: DataFrame) -> DataFrame:
    """One row per (timestamp, ticker) of quotes with the price they agree on.

    quote_price is NULL when the non-NULL prices disagree or all are NULL.
    """
    return quotes.groupBy("timestamp", "ticker").agg(
        F.when(F.min("price") == F.max("price"), F.min("price")).alias("quote_price")
    )


def price_legs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with `quote_price`: its ticker's quote for the trade's hour.

    A left join against quotes reduced to one row per key, so no trade is
    duplicated or lost; trades with NULL time or ticker get NULL. The reduced
    quotes are computed once and broadcast up to QUOTE_KEYS rows; beyond that,
    Spark shuffles both sides and splits keys that hold very many trades.
    """
    ensure_checkpoint_dir(trades.sparkSession)
    q = unique_quote_prices(quotes).withColumnRenamed("timestamp", "quote_hour").withColumnRenamed(
        "ticker", "quote_ticker"
    )
    q = broadcast_if_small(q.checkpoint(), QUOTE_KEYS)
    t = trades.withColumn("_hour", hour_start(F.col("timestamp")))
    joined = t.join(
        q,
        (F.col("_hour") == F.col("quote_hour")) & (F.col("ticker") == F.col("quote_ticker")),
        "left",
    )
    return joined.select(*trades.columns, "quote_price")


def quotes_at_trade_time(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with its ticker's latest quote at or before its time, however old: quote_time and quote_price.

    A quote time counts if the known prices quoted then agree. The quotes of each
    ticker and day are gathered in one row, with the last quote before that day:
    only days are put in order, never trades. So a busy ticker's trades are joined
    where they are, or split over tasks where the quotes are too many to broadcast.
    Trades without a time, ticker or earlier quote get NULL.
    """
    ensure_checkpoint_dir(trades.sparkSession)
    quote = F.struct(F.col("timestamp").alias("time"), F.col("quote_price").alias("price"))
    agreed = unique_quote_prices(quotes).where(F.col("quote_price").isNotNull()).select("ticker", F.to_date("timestamp").alias("day"), quote.alias("quote"))
    traded = trades.select("ticker", F.to_date("timestamp").alias("day")).where("ticker IS NOT NULL AND day IS NOT NULL").distinct()
    days = agreed.unionByName(traded, allowMissingColumns=True).groupBy("ticker", "day").agg(F.sort_array(F.collect_list("quote")).alias("quotes"))
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        F.col("ticker").alias("_ticker"), F.col("day").alias("_day"), "quotes", F.last(F.get("quotes", F.size("quotes") - 1), True).over(before).alias("carried")
    )
    joined = trades.join(
        broadcast_if_small(known.checkpoint(), QUOTE_KEYS), (F.col("ticker") == F.col("_ticker")) & (F.to_date("timestamp") == F.col("_day")), "left"
    )
    # Structs compare by time first.
    latest = F.coalesce(F.array_max(F.filter("quotes", lambda at: at["time"] <= F.col("timestamp"))), F.col("carried"))
    return joined.withColumn("_latest", latest).select(
        *trades.columns, F.col("_latest.time").alias("quote_time"), F.col("_latest.price").alias("quote_price")
    )
