"""Parquet tables read with their declared schemas.

A table named `name` lives at `<folder>/<name>.parquet`. Declaring the schema
skips footer-based inference across files; Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickledger.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known input tables from `folder` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def replace_table(rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Store rows by month at `path`, replacing the whole table there, and return it as stored."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)
