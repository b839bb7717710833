"""Streams of order documents, index ticks and raw order lines from Parquet folders.

Files are taken oldest first. A micro-batch reads all that has landed, unless
`files_per_trigger` bounds it to work off a backlog in several batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tickledger.schemas import INDEX_TICKS, ORDER_DOCS, ORDER_JSON


def _stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(path)


def order_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, ORDER_DOCS, files_per_trigger)


def tick_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, INDEX_TICKS, files_per_trigger)


def order_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, ORDER_JSON, files_per_trigger)
