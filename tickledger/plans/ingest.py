"""Ingesting raw JSON Lines exports of order documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.operators import ingest
from tickledger.session import run_dir
from tickledger.sources.tables import read_table


def ingest_lines(lines: DataFrame, out: str) -> DataFrame:
    """Parse `lines` in one pass into the table `<out>/order_lines`, and return it.

    The table is partitioned by `valid`: `operators.ingest.valid_orders` takes
    the order documents from it and `quarantined_lines` the other lines, and
    each reads only its own folder. Only quarantined lines keep their text.
    """
    path = f"{out}/order_lines"
    parsed = ingest.parse_order_lines(lines).withColumn("body", F.when(~F.col("valid"), F.col("body")))
    written = parsed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    written.partitionBy("valid").parquet(path)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path)


def ingest_order_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the raw order_json lines: store parsed documents and quarantined lines, return the documents."""
    path = out or run_dir(spark, "ingested_orders")
    return ingest.valid_orders(ingest_lines(read_table(spark, folder, "order_json"), path))


_VALID_CTE = r"""lines AS (
  SELECT line_id, body, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM order_json
),
parsed AS (
  SELECT line_id, body, b, CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END AS valid FROM lines
)"""

INGEST_ORDER_JSON_SQL = f"""WITH {_VALID_CTE}
SELECT line_id, b->>'transaction_id' AS transaction_id, b->>'user_id' AS user_id, b->>'timestamp' AS timestamp,
       CASE WHEN json_type(b->'transactions') = 'ARRAY' THEN
         list_transform(
           from_json(b->'transactions', '[{{"ticker":"VARCHAR","action":"VARCHAR","shares":"JSON","price":"JSON"}}]'),
           lambda l: {{'ticker': l.ticker, 'action': l.action,
                 'shares': TRY_CAST(trunc(TRY_CAST(trim(l.shares::VARCHAR, '"') AS DOUBLE)) AS INTEGER),
                 'price': TRY_CAST(trim(l.price::VARCHAR, '"') AS DOUBLE)}})
       END AS transactions
FROM parsed WHERE valid"""

INGEST_QUARANTINE_SQL = f"""WITH {_VALID_CTE}
SELECT line_id, body FROM parsed WHERE NOT valid"""
