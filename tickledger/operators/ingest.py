"""Parsing raw JSON Lines of order documents with a declared schema.

Each line is parsed by Spark's JSON reader against the order-document
schema, with share counts and prices first read as text: a number and a
numeric string then convert the same way ("250" and 250 give 250, "10.7"
gives 10, truncated toward zero; "12.50" gives 12.5), and other text gives
NULL. Lines that are not one JSON object (truncated, prefixed with other
text) go to the quarantine instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RAW_LEG = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("shares", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

_RAW_DOCUMENT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("transactions", T.StringType()),
    ]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: F.Column) -> F.Column:
    """Plain numeric text as a double; words such as NaN and suffixed numbers are no numbers."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _typed_leg(leg: F.Column) -> F.Column:
    return F.struct(
        leg["ticker"].alias("ticker"),
        leg["action"].alias("action"),
        _number(leg["shares"]).try_cast("int").alias("shares"),
        _number(leg["price"]).alias("price"),
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Lines (line_id, body) with the parsed document and a validity flag.

    Output: line_id, body, valid, transaction_id, user_id, timestamp, transactions.
    """
    text = F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")
    # Read as an array, a line with anything before, after or beside its one object fails as a whole.
    docs = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_RAW_DOCUMENT), _JSON_OPTIONS)
    parsed = lines.select("line_id", "body", text.alias("_text"), docs.alias("_docs")).withColumn("_doc", F.get("_docs", F.lit(0)))
    valid = (F.size("_docs") == 1) & F.col("_doc").isNotNull() & F.col("_text").startswith("{")
    # A field that holds something else than legs leaves the document valid, without legs.
    legs = F.when(
        F.col("_doc.transactions").startswith("["), F.from_json("_doc.transactions", T.ArrayType(_RAW_LEG), _JSON_OPTIONS)
    )
    return parsed.select(
        "line_id",
        "body",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.col("_doc.transaction_id").alias("transaction_id"),
        F.col("_doc.user_id").alias("user_id"),
        F.col("_doc.timestamp").alias("timestamp"),
        F.transform(legs, _typed_leg).alias("transactions"),
    )


def valid_orders(parsed: DataFrame) -> DataFrame:
    """Documents from lines that parsed: line_id and the order-document fields."""
    return parsed.where("valid").select("line_id", "transaction_id", "user_id", "timestamp", "transactions")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse as one JSON object, with their text."""
    return parsed.where(~F.col("valid")).select("line_id", "body")
