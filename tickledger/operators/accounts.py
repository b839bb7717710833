"""What accounts trade: execution costs, monthly statements, trading sessions, realized gains and wash trades.

An order received twice counts once. A trade is an order leg with an account, a
valid time, a ticker and a side: its action is buy or sell, whatever the case and
the spaces around it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.numeric import usable_price
from tickledger.functions.timefmt import hour_start, month_label, order_time
from tickledger.operators import bars
from tickledger.operators.joins import broadcast_if_small
from tickledger.operators.trades import dedupe_order_docs, normalize_trades, unique_quote_prices


def with_account_and_time(orders: DataFrame) -> DataFrame:
    """The orders that have an account and a valid time, with that time as `timestamp`."""
    timed = orders.withColumn("timestamp", order_time(F.col("timestamp")))
    return timed.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def account_orders(orders: DataFrame) -> DataFrame:
    """The first copy of each order that has an account and a valid time, with that time as `timestamp`."""
    return with_account_and_time(dedupe_order_docs(orders.select("transaction_id", "user_id", "timestamp", "transactions", "received_at")))


def account_trades(orders: DataFrame) -> DataFrame:
    """One row per trade: order, account, time, place in the order, ticker, side (1 to buy, -1 to sell), shares and price."""
    legs = account_orders(orders).select("transaction_id", "user_id", "timestamp", F.posexplode("transactions").alias("leg_no", "leg"))
    action = F.lower(F.trim("leg.action"))
    side = F.when(action == "buy", 1).when(action == "sell", -1)
    trades = legs.select("transaction_id", "user_id", "timestamp", "leg_no", "leg.ticker", side.alias("side"), "leg.shares", "leg.price")
    return trades.where(F.col("ticker").isNotNull() & F.col("side").isNotNull())


def _cents(price: Column) -> Column:
    """A price as an exact number of two places; infinite and absurd ones as NULL."""
    return usable_price(price).cast("decimal(23,2)")


def execution_costs(orders: DataFrame) -> DataFrame:
    """Per month and account: number of trades, traded value, and what they cost against the market.

    A trade's benchmark is the hour's volume-weighted price of its ticker, in
    cents, over all stored legs. Buying above and selling below it are costs.
    Trades without shares, price or benchmark are left out. The benchmarks, one
    per hour and ticker, are computed once and broadcast while they are small, so
    that a busy ticker's trades stay where they are.
    """
    sums = bars.bar_sums(normalize_trades(orders))
    vwap = bars.vwap_cents(F.col("volume"), F.col("notional"), F.col("priced_legs")).cast("decimal(23,2)")
    benchmarks = sums.select(F.col("datetime").alias("hour"), "ticker", vwap.alias("benchmark")).where(F.col("benchmark").isNotNull())
    trades = account_trades(orders).select(
        "user_id", "timestamp", hour_start(F.col("timestamp")).alias("hour"), "ticker", "side", "shares", _cents(F.col("price")).alias("price")
    )
    priced = trades.where(F.col("shares").isNotNull() & F.col("price").isNotNull()).join(
        broadcast_if_small(benchmarks.checkpoint()), ["hour", "ticker"]
    )
    paid, signed = F.col("shares").cast("decimal(10,0)") * F.col("price"), (F.col("side") * F.col("shares").cast("bigint")).cast("decimal(10,0)")
    return priced.groupBy(month_label(F.col("timestamp")).alias("month"), "user_id").agg(
        F.count("*").alias("trades"),
        F.sum(paid).cast("double").alias("notional"),
        F.sum(signed * (F.col("price") - F.col("benchmark"))).cast("double").alias("cost"),
    )


def _month_number(month: str) -> int:
    year, number = month.split("-")
    return 12 * int(year) + int(number) - 1


def _months(ts: Column) -> Column:
    """Months since the year 0."""
    return 12 * F.year(ts) + F.month(ts) - 1


def _label(months: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(months / 12), months % 12 + 1)


def closing_prices(quotes: DataFrame, first: int, last: int) -> DataFrame:
    """For every ticker and month from first to last, the price of the latest quote before the month's end.

    A quote counts if all prices of its ticker and time that are known agree.
    """
    month = F.greatest(_months(F.col("timestamp")), F.lit(first))
    agreed = unique_quote_prices(quotes).where(F.col("quote_price").isNotNull()).withColumn("month", month)
    latest = agreed.where(F.col("month") <= last).groupBy("ticker", "month").agg(F.max_by("quote_price", "timestamp").alias("closing_price"))
    until = F.coalesce(F.lead("month").over(Window.partitionBy("ticker").orderBy("month")), F.lit(last + 1)) - 1
    return latest.withColumn("until", until).select("ticker", F.explode(F.sequence("month", "until")).alias("month"), "closing_price")


def account_statements(orders: DataFrame, quotes: DataFrame, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Monthly statements of every account and ticker, from month `first` to `last` (yyyy-MM).

    There is one for each month with a trade or with a position at its start.
    Trades before the first month count towards its opening position. Trades are
    summed up by month before positions are added up, so an account's history is
    as long as its months, not its trades.
    """
    start, end = _month_number(first), _month_number(last)
    shares = F.coalesce(F.col("shares").cast("bigint"), F.lit(0))
    total = lambda side: F.sum(F.when(F.col("side") == side, shares).otherwise(0)).alias({1: "bought", -1: "sold"}[side])
    trades = account_trades(orders).withColumn("month", F.greatest(_months(F.col("timestamp")), F.lit(start - 1)))
    monthly = trades.where(F.col("month") <= end).groupBy("user_id", "ticker", "month").agg(total(1), total(-1))

    history = Window.partitionBy("user_id", "ticker").orderBy("month")
    held = monthly.withColumn("closing", F.sum(F.col("bought") - F.col("sold")).over(history)).withColumn(
        "until", F.coalesce(F.lead("month").over(history), F.lit(end + 1)) - 1
    )
    # A position lasts through the months without trades that follow.
    of_months = F.sequence("month", F.when(F.col("closing") != 0, F.col("until")).otherwise(F.col("month")))
    each = held.select("*", F.explode(of_months).alias("of_month")).where(F.col("of_month") >= start)
    in_month = lambda name: F.when(F.col("of_month") == F.col("month"), F.col(name)).otherwise(0)
    bought, sold = in_month("bought"), in_month("sold")
    statements = each.select(
        F.col("of_month").alias("month"),
        "user_id",
        "ticker",
        (F.col("closing") - bought + sold).alias("opening_shares"),
        bought.alias("bought"),
        sold.alias("sold"),
        F.col("closing").alias("closing_shares"),
    )
    prices = broadcast_if_small(closing_prices(quotes, start, end).checkpoint())
    return statements.join(prices, ["ticker", "month"], "left").select(
        _label(F.col("month")).alias("month"),
        "user_id",
        "ticker",
        "opening_shares",
        "bought",
        "sold",
        "closing_shares",
        "closing_price",
        (F.col("closing_shares") * F.col("closing_price")).alias("market_value"),
    )


def merge_sessions(rows: DataFrame, gap: str, *within: str) -> DataFrame:
    """Join what overlaps or is less than `gap` apart, in each group of `within`.

    `rows` has the columns of sessions. Single moments may lie inside of longer ones.
    """
    in_order = Window.partitionBy(*within).orderBy("session_start")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") >= before + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = rows.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(in_order))
    return numbered.groupBy(*within, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"),
        F.sum("shares").alias("shares"),
    ).drop("session")


def order_moments(orders: DataFrame) -> DataFrame:
    """Orders and shares of every account at every moment it orders, as sessions of one moment."""
    known = F.filter("transactions.shares", lambda shares: shares.isNotNull())
    shares = F.coalesce(F.aggregate(known, F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0).cast("bigint"))
    placed = orders.groupBy("user_id", "timestamp").agg(F.count("*").alias("orders"), F.sum(shares).alias("shares"))
    return placed.select("user_id", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"), "orders", "shares")


def daily_sessions(moments: DataFrame, gap: str) -> DataFrame:
    """Sessions cut at midnight, from moments and other such sessions."""
    by_day = moments.withColumn("day", F.to_date("session_start"))
    return merge_sessions(by_day, gap, "user_id", "day").select("user_id", "session_start", "session_end", "orders", "shares")


def whole_sessions(daily: DataFrame, gap: str) -> DataFrame:
    """Sessions that may run past midnight, from those cut there."""
    return merge_sessions(daily, gap, "user_id").select("user_id", "session_start", "session_end", "orders", "shares")


def account_sessions(orders: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Trading sessions of each account: runs of orders less than `gap` apart, with their orders and shares.

    Orders are first joined within each day and then across days, so that a task
    holds a day of a busy account, or its sessions, but never all of its orders.
    """
    return whole_sessions(daily_sessions(order_moments(account_orders(orders)), gap), gap)


def share_positions(trades: DataFrame) -> DataFrame:
    """Trades with the numbers of their shares: those after `before` up to `upto`, counted per account, ticker and side.

    Shares are numbered by time, order and place in the order. They are counted
    within each day first, and only the days' sums are added up along an account's
    history, so that a task holds a day of a busy account but not all of its trades.
    """
    keys = ["user_id", "ticker", "side", "day"]
    by_day = trades.withColumn("day", F.to_date("timestamp")).withColumn("shares", F.col("shares").cast("bigint"))
    earlier = Window.partitionBy("user_id", "ticker", "side").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.groupBy(*keys).agg(F.sum("shares").alias("of_day"))
    carried = days.select(*keys, F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy(*keys).orderBy("timestamp", "transaction_id", "leg_no").rowsBetween(Window.unboundedPreceding, 0)
    counted = by_day.withColumn("in_day", F.sum("shares").over(in_day)).join(carried, keys)
    upto = F.col("carried") + F.col("in_day")
    return counted.withColumn("upto", upto).withColumn("before", upto - F.col("shares")).drop("day", "in_day", "carried")


def realized_gains(orders: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per month, account and ticker: what the shares both bought and sold cost and brought, first in, first out.

    The n-th share bought is matched with the n-th share sold, whichever came
    first, in the month of the later trade. Share numbers are cut into blocks of
    `block`, and trades at the blocks' borders. Blocks are matched independently,
    so a task holds at most two trades for each of a block's shares, however
    much an account trades.
    """
    trades = account_trades(orders).withColumn("price", _cents(F.col("price"))).where((F.col("shares") > 0) & F.col("price").isNotNull())
    last = F.col("upto") - 1
    blocks = F.sequence(F.floor(F.col("before") / block), F.floor(last / block))
    pieces = share_positions(trades).withColumn("block", F.explode(blocks))
    pieces = pieces.withColumn("upto", F.least("upto", (F.col("block") + 1) * block))

    # Between two neighbouring ends of trades, all shares have one purchase and one sale:
    # on either side, the trade with the next end from there on.
    downwards = Window.partitionBy("user_id", "ticker", "block").orderBy(F.desc("upto"))
    trade = F.struct("timestamp", "price")
    matching = lambda side: F.last(F.when(F.col("side") == side, trade), ignorenulls=True).over(downwards)
    count = F.col("upto") - F.coalesce(F.lead("upto").over(downwards), F.col("block") * block)
    matches = pieces.select("user_id", "ticker", count.alias("count"), matching(1).alias("bought"), matching(-1).alias("sold"))
    matches = matches.where((F.col("count") > 0) & F.col("bought").isNotNull() & F.col("sold").isNotNull())

    value = lambda side: F.sum(F.col("count").cast("decimal(10,0)") * F.col(f"{side}.price"))
    later = F.greatest("bought.timestamp", "sold.timestamp")
    sums = matches.groupBy(month_label(later).alias("month"), "user_id", "ticker").agg(
        F.sum("count").alias("shares"), value("bought").alias("cost"), value("sold").alias("proceeds")
    )
    gain = F.col("proceeds") - F.col("cost")
    return sums.select(
        "month", "user_id", "ticker", "shares", F.col("cost").cast("double"), F.col("proceeds").cast("double"), gain.cast("double").alias("gain")
    )


def wash_trades(orders: DataFrame, minutes: int = 5) -> DataFrame:
    """Per day, account and ticker: trades with one of the other side at most `minutes` before or after, for review.

    Trades of one moment are summed up before moments are compared. They are
    compared within each day, which also gets the moments just before and after it,
    so that a task holds a day of a busy account but never all of its trades.
    """
    trades = account_trades(orders).where(F.col("shares") > 0)
    of_side = lambda side, value: F.sum(F.when(F.col("side") == side, value).otherwise(0))
    moments = trades.groupBy("user_id", "ticker", "timestamp").agg(
        of_side(1, 1).alias("buys"), of_side(-1, 1).alias("sells"), of_side(1, F.col("shares")).alias("bought"), of_side(-1, F.col("shares")).alias("sold")
    )
    reach = F.expr(f"INTERVAL {minutes} MINUTES")
    days = F.sequence(F.to_date(F.col("timestamp") - reach), F.to_date(F.col("timestamp") + reach))
    near = Window.partitionBy("user_id", "ticker", "trade_date").orderBy(F.unix_seconds("timestamp")).rangeBetween(-60 * minutes, 60 * minutes)
    marked = moments.withColumn("trade_date", F.explode(days)).select(
        "*", (F.sum("sells").over(near) > 0).alias("near_sell"), (F.sum("buys").over(near) > 0).alias("near_buy")
    )
    suspect = marked.where(F.col("trade_date") == F.to_date("timestamp")).where("near_sell AND buys > 0 OR near_buy AND sells > 0")
    if_suspect = lambda near_other, name: F.sum(F.when(F.col(near_other), F.col(name)).otherwise(0))
    return suspect.groupBy("trade_date", "user_id", "ticker").agg(
        (if_suspect("near_sell", "buys") + if_suspect("near_buy", "sells")).alias("trades"),
        if_suspect("near_sell", "bought").alias("bought"),
        if_suspect("near_buy", "sold").alias("sold"),
    )
