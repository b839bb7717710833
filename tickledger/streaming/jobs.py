"""Streaming jobs. Each `start_*` function starts a query and returns it.

A query runs until stopped; `trigger={"availableNow": True}` works off what
has landed and stops, `{"processingTime": "1 minute"}` keeps polling. Every
query needs a checkpoint folder, which must be on shared storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickledger.functions.numeric import large_notional, limbs_to_decimal, notional_limbs, usable_price
from tickledger.functions.timefmt import hour_start, month_label
from tickledger.operators import accounts, bars, ingest, reports, trades
from tickledger.schemas import HOURLY_FACTS, report_schema
from tickledger.session import use_utc
from tickledger.streaming.sinks import exchange_months, finish_exchange, read_month_table, read_stored, replace_months, upsert_months

BAR_STATE = T.StructType(
    [
        T.StructField("datetime", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("notional", T.DecimalType(38, 6)),
        T.StructField("notional_double", T.DoubleType()),
        T.StructField("priced_legs", T.LongType()),
    ]
)

INDEX_STATE = T.StructType(
    [
        T.StructField("datetime", T.TimestampType()),
        T.StructField("index_sum", T.DecimalType(28, 2)),
        T.StructField("index_count", T.LongType()),
        T.StructField("market_index", T.DoubleType()),
    ]
)

# One row per (hour, kind, ticker): kind "bar" rows hold bar sums, kind
# "index" rows (ticker "") hold the hour's index sums.
HOUR_STATE = T.StructType(
    [
        T.StructField("datetime", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("notional", T.DecimalType(38, 6)),
        T.StructField("notional_double", T.DoubleType()),
        T.StructField("priced_legs", T.LongType()),
        T.StructField("index_sum", T.DecimalType(28, 2)),
        T.StructField("index_count", T.LongType()),
    ]
)

SESSION_STATE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("orders", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, mode: str, batch_fn=None, path=None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(path)


def start_hourly_bars(
    spark: SparkSession, orders: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep hourly bar sums per (hour, ticker) current in the table at `table`.

    The aggregation has no watermark: a leg arriving any time later still
    updates its hour. State holds one row per bar (hours x tickers), not per
    leg. Each micro-batch upserts the bars it changed into their months.
    """
    use_utc(spark)
    sums = bars.bar_sums(trades.normalize_trades(orders))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_months(batch.sparkSession, table, batch, ["datetime", "ticker"], BAR_STATE)

    return _start(sums, "hourly_bars", checkpoint, trigger or {"availableNow": True}, "update", write)


def read_hourly_bars(spark: SparkSession, table: str) -> DataFrame:
    """The bar table kept by `start_hourly_bars`, as hourly bars."""
    state = read_month_table(spark, table, BAR_STATE)
    ok = (F.col("volume") != 0) & (F.col("priced_legs") > 0)
    return state.select(
        "datetime",
        "ticker",
        "volume",
        F.when(ok, F.try_divide(F.col("notional_double"), F.col("volume"))).alias("avg_stock_price"),
    )


def start_hourly_index(
    spark: SparkSession, ticks: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the hourly index sums and mean current in the table at `table`."""
    use_utc(spark)
    sums = bars.index_sums(ticks)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_months(batch.sparkSession, table, batch, ["datetime"], INDEX_STATE)

    return _start(sums, "hourly_index", checkpoint, trigger or {"availableNow": True}, "update", write)


def read_hourly_index(spark: SparkSession, table: str) -> DataFrame:
    return read_month_table(spark, table, INDEX_STATE).select("datetime", "market_index")


def _hour_events(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Legs and ticks as one stream of per-hour contributions (one aggregation for both)."""
    legs = trades.normalize_trades(orders).where(F.col("timestamp").isNotNull() & F.col("ticker").isNotNull())
    legs = legs.withColumn("price", usable_price(F.col("price")))
    priced = F.col("shares").isNotNull() & F.col("price").isNotNull()
    high, mid, low = notional_limbs(F.col("shares"), F.col("price"))
    leg_rows = legs.select(
        hour_start(F.col("timestamp")).alias("datetime"),
        F.lit("bar").alias("kind"),
        "ticker",
        F.col("shares").cast("bigint").alias("shares"),
        F.when(priced, high).alias("_high"),
        F.when(priced, mid).alias("_mid"),
        F.when(priced, low).alias("_low"),
        large_notional(F.col("shares"), F.col("price")).cast("decimal(38,6)").alias("_large"),
        F.when(priced, F.col("shares") * F.col("price")).alias("notional_double"),
        F.when(priced, F.lit(1)).alias("priced"),
        F.lit(None).cast("decimal(18,2)").alias("index_value"),
    )
    tick_rows = ticks.select(
        hour_start(F.col("timestamp")).alias("datetime"),
        F.lit("index").alias("kind"),
        F.lit("").alias("ticker"),
        F.lit(None).cast("bigint").alias("shares"),
        F.lit(None).cast("bigint").alias("_high"),
        F.lit(None).cast("bigint").alias("_mid"),
        F.lit(None).cast("bigint").alias("_low"),
        F.lit(None).cast("decimal(38,6)").alias("_large"),
        F.lit(None).cast("double").alias("notional_double"),
        F.lit(None).cast("int").alias("priced"),
        F.col("index_value"),
    )
    return leg_rows.unionByName(tick_rows)


def _hour_sums(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Sums of both streams per (hour, kind, ticker), in the layout of HOUR_STATE."""
    return _hour_events(orders, ticks).groupBy("datetime", "kind", "ticker").agg(
        F.sum("shares").alias("volume"),
        F.sum("_high").alias("_high"),
        F.sum("_mid").alias("_mid"),
        F.sum("_low").alias("_low"),
        F.try_sum("_large").alias("_large"),
        F.sum("notional_double").alias("notional_double"),
        F.count("priced").alias("priced_legs"),
        F.sum("index_value").alias("index_sum"),
        F.count("index_value").alias("index_count"),
    ).withColumn("notional", limbs_to_decimal(F.col("_high"), F.col("_mid"), F.col("_low"), F.col("_large")))


def _update_facts(batch: DataFrame, companies: DataFrame, state_table: str, facts_table: str) -> list[str]:
    """Store a micro-batch of hour sums and rebuild the facts of the months it touched; returns these."""
    session = batch.sparkSession
    months = upsert_months(session, state_table, batch, ["datetime", "kind", "ticker"], HOUR_STATE)
    if months:
        current = read_month_table(session, state_table, HOUR_STATE).where(F.col("month").isin(months))
        bar_sums = current.where(F.col("kind") == "bar").select(
            "datetime", "ticker", "volume", "notional", "notional_double", "priced_legs"
        )
        index_sums = current.where(F.col("kind") == "index").select("datetime", "index_sum", "index_count")
        replace_months(bars.facts_from_sums(bar_sums, companies, index_sums), facts_table)
    return months


def start_hourly_facts(
    spark: SparkSession,
    orders: DataFrame,
    ticks: DataFrame,
    companies: DataFrame,
    state_table: str,
    facts_table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the hourly fact table current as orders and index ticks stream in.

    Legs and ticks feed one aggregation per (hour, kind, ticker). Each
    micro-batch upserts the changed hours into `state_table` and rebuilds the
    facts of the months it touched from that table, so an hour whose tick
    arrives after its trades gains its fact rows then. `companies` is a
    static dimension.
    """
    use_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        _update_facts(batch, companies, state_table, facts_table)

    return _start(_hour_sums(orders, ticks), "hourly_facts", checkpoint, trigger or {"availableNow": True}, "update", write)


def start_live_reports(
    spark: SparkSession,
    orders: DataFrame,
    ticks: DataFrame,
    companies: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the hourly, daily, monthly and Q4 reports under `out` current as orders and index ticks stream in.

    Means of rounded hourly values can't be corrected by adding to them. So each
    micro-batch first brings the hourly facts of the months it touched up to
    date, and then rebuilds from the stored facts the reports of these months
    and of the fourth quarters they lie in. A batch that is repeated after a
    crash writes the same rows again.
    """
    use_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        months = _update_facts(batch, companies, f"{out}/hour_sums", f"{out}/hourly_facts")
        if not months:
            return
        fourth = {month[:4] for month in months if month[5:] in ("10", "11", "12")}
        needed = sorted({*months, *(f"{year}-{month}" for year in fourth for month in (10, 11, 12))})
        facts = read_month_table(batch.sparkSession, f"{out}/hourly_facts", HOURLY_FACTS).where(F.col("month").isin(needed))
        changed = reports.all_reports(facts).withColumn("span", F.substring("period", 1, F.when(F.col("report") == "q4", 4).otherwise(7)))
        changed = changed.where((F.col("report") == "q4") | F.col("span").isin(months))
        (
            changed.hint("rebalance", "report", "span")  # splits the large ones, too
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report", "span")
            .parquet(f"{out}/reports")
        )

    return _start(_hour_sums(orders, ticks), "live_reports", checkpoint, trigger or {"availableNow": True}, "update", write)


def read_live_reports(spark: SparkSession, out: str) -> DataFrame:
    """The reports kept by `start_live_reports` as one table: report, period, ticker, ..."""
    columns = T.StructType([T.StructField("report", T.StringType()), *report_schema("period").fields])
    full = T.StructType([*columns.fields, T.StructField("span", T.StringType())])
    return read_stored(spark, f"{out}/reports", full).select(columns.names)


def read_hourly_facts(spark: SparkSession, table: str) -> DataFrame:
    return read_month_table(spark, table, HOURLY_FACTS).select(*HOURLY_FACTS.fieldNames())


# The order ids of a micro-batch are compared in so many groups: a thousand rows each in a batch of a million.
ID_GROUPS = 1024


def _earliest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest received row of each order id.

    Only the earliest rows so far are kept between Arrow batches, so an id with
    very many copies needs no more memory than one batch.
    """
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
        ids = rows["transaction_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        order = np.lexsort((rows["received_at"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(), ids))
        first = np.diff(ids[order], prepend=-1) != 0
        kept = rows.take(order[first]).combine_chunks().to_batches()[0]
    yield kept


def first_copies(orders: DataFrame) -> DataFrame:
    """Stream of each order id once, as first received.

    State holds the ids seen (checkpointed with the query). All copies of an id
    within a micro-batch are compared first, so the earliest copy wins even when
    re-deliveries share a batch; a copy arriving in a later batch is dropped.
    """
    group = F.pmod(F.xxhash64("transaction_id"), F.lit(ID_GROUPS))
    return orders.groupBy(group).applyInArrow(_earliest_copies, orders.schema).dropDuplicates(["transaction_id"])


def start_dedupe_orders(
    spark: SparkSession, orders: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each order id once, as first received, to the Parquet table at `table`.

    The file sink commits each batch exactly once.
    """
    use_utc(spark)
    return _start(first_copies(orders), "dedupe_orders", checkpoint, trigger or {"availableNow": True}, "append", path=table)


def start_account_sessions(
    spark: SparkSession, orders: DataFrame, table: str, checkpoint: str, gap: str = "30 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Keep each account's trading sessions current in the table at `table`.

    The table holds sessions cut at midnight, so an order, however late, only
    changes its account's sessions of one day: it starts one, lengthens one or
    joins two. `read_account_sessions` joins them across days. Rows carry the
    micro-batch that last changed them, by which a batch that is repeated after a
    crash finds that it has been applied.
    """
    use_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        finish_exchange(session, table, SESSION_STATE, "session_start")
        new = accounts.order_moments(accounts.with_account_and_time(batch)).persist()
        try:
            months = [row["month"] for row in new.select(month_label(F.col("session_start")).alias("month")).distinct().collect()]
            stored = read_month_table(session, table, SESSION_STATE).where(F.col("month").isin(months)).drop("month")
            if not months or not stored.where(F.col("batch_id") == batch_id).isEmpty():
                return
            day = F.to_date("session_start").alias("day")
            touched = new.select("user_id", day).distinct()
            by_day = stored.select("*", day)
            changed = by_day.join(touched, ["user_id", "day"], "left_semi").select(new.columns)
            merged = accounts.daily_sessions(changed.unionByName(new), gap).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            kept = by_day.join(touched, ["user_id", "day"], "left_anti").select(SESSION_STATE.names)
            exchange_months(kept.unionByName(merged), table, SESSION_STATE, "session_start")
        finally:
            new.unpersist()

    # Of the legs, sessions need the shares alone.
    shares = F.arrays_zip(F.col("transactions.shares").alias("shares")).alias("transactions")
    needed = orders.select("transaction_id", "user_id", "timestamp", shares, "received_at")
    return _start(first_copies(needed), "account_sessions", checkpoint, trigger or {"availableNow": True}, "append", write)


def read_account_sessions(spark: SparkSession, table: str, gap: str = "30 minutes") -> DataFrame:
    """The sessions kept by `start_account_sessions` with the same gap, those past midnight in one piece."""
    return accounts.whole_sessions(read_month_table(spark, table, SESSION_STATE), gap)


def start_bars_watermark(
    spark: SparkSession,
    orders: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly bars that close: each hour is written once, after the watermark passes it.

    Legs whose order time is more than `lateness` behind the latest order
    time seen are dropped instead of reopening a closed hour; state holds only
    the open hours.
    """
    use_utc(spark)
    legs = trades.normalize_trades(orders).where(F.col("timestamp").isNotNull() & F.col("ticker").isNotNull())
    priced = F.col("shares").isNotNull() & F.col("price").isNotNull()
    closed = (
        legs.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour"), "ticker")
        .agg(
            F.sum("shares").cast("bigint").alias("volume"),
            F.sum(F.when(priced, F.col("shares") * F.col("price"))).alias("_notional"),
            F.count(F.when(priced, F.lit(1))).alias("_priced"),
        )
    )
    ok = (F.col("volume") != 0) & (F.col("_priced") > 0)
    out = closed.select(
        F.col("window.start").alias("datetime"),
        "ticker",
        "volume",
        F.when(ok, F.try_divide(F.col("_notional"), F.col("volume"))).alias("avg_stock_price"),
    )
    return _start(out, "bars_watermark", checkpoint, trigger or {"availableNow": True}, "append", path=table)


def start_validate_orders(
    spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse raw order lines as they arrive: documents to `<out>/orders`, bad lines to `<out>/quarantine`.

    Each micro-batch writes both outputs under its batch number, replacing
    that batch's files if the batch is replayed, so every line lands once.
    """
    parsed = ingest.parse_order_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, rows in (
                ("orders", ingest.valid_orders(batch)),
                ("quarantine", ingest.quarantined_lines(batch)),
            ):
                (
                    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(f"{out}/{name}")
                )
        finally:
            batch.unpersist()

    return _start(parsed, "validate_orders", checkpoint, trigger or {"availableNow": True}, "append", write)
