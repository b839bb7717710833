"""Declared schemas of the input tables and of the layers the jobs store.

Readers always pass one of these instead of inferring a schema, so a scan
never samples the data and a malformed file cannot change column types.
"""

from pyspark.sql import types as T

LEG = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("shares", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# An order document as delivered by the document store, without arrival time.
ORDER_DOCUMENT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("transactions", T.ArrayType(LEG)),
    ]
)

ORDER_DOCS = T.StructType(ORDER_DOCUMENT.fields + [T.StructField("received_at", T.TimestampType())])

ORDER_JSON = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("body", T.StringType())]
)

INDEX_TICKS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("index_value", T.DecimalType(18, 2)),
    ]
)

QUOTES = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

RETURNS = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ret", T.DoubleType()),
    ]
)

COMPANIES = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("company_name", T.StringType())]
)

BASE_PRICES = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("price", T.DoubleType())]
)

HOLIDAYS = T.StructType(
    [T.StructField("holiday_date", T.DateType()), T.StructField("name", T.StringType())]
)

# Silver layer: one row per (hour, ticker, company row).
HOURLY_FACTS = T.StructType(
    [
        T.StructField("datetime", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("avg_stock_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("market_index", T.DoubleType()),
    ]
)


def report_schema(period_column: str) -> T.StructType:
    """Gold layer: a period label, then ticker, company and the three measures."""
    return T.StructType(
        [
            T.StructField(period_column, T.StringType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("company_name", T.StringType()),
            T.StructField("avg_price", T.DoubleType()),
            T.StructField("volume", T.LongType()),
            T.StructField("market_index", T.DoubleType()),
        ]
    )


TABLES = {
    "order_docs": ORDER_DOCS,
    "order_json": ORDER_JSON,
    "index_ticks": INDEX_TICKS,
    "quotes": QUOTES,
    "returns": RETURNS,
    "companies": COMPANIES,
    "base_prices": BASE_PRICES,
    "holidays": HOLIDAYS,
}
