"""Replacing months of stored tables, and idempotent micro-batch sinks built on it.

`upsert_months` replaces the rows of the given keys inside the months they
fall in and leaves every other month's files untouched. Replaying a batch
applies the same absolute values again, so a batch committed twice (after a
failure between write and commit) leaves the same table. The new months are
written in full beside the table before the old ones are touched: after a crash
in the middle of the exchange, the next change to the table finishes it first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.functions.timefmt import month_label


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at `path`; without rows as long as nothing has been stored."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_month_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A month-partitioned table written by `upsert_months` (with its `month` column)."""
    return read_stored(spark, path, T.StructType(schema.fields + [T.StructField("month", T.StringType())]))


def _prepared(path: str) -> str:
    """The folder beside a table that holds its next months until they have replaced the old ones."""
    return f"{path.rstrip('/')}_prepared"


def finish_exchange(spark: SparkSession, path: str, schema: T.StructType, ts: str = "datetime") -> None:
    """Put prepared months into the table at `path`, if a complete set of them is waiting."""
    prepared = _prepared(path)
    if not table_exists(spark, f"{prepared}/_SUCCESS"):
        return
    rows = spark.read.schema(schema).parquet(prepared)
    if rows.isEmpty():
        return
    replace_months(rows, path, ts)
    # An empty set says that nothing is waiting.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(prepared)


def exchange_months(rows: DataFrame, path: str, schema: T.StructType, ts: str = "datetime") -> None:
    """Replace the months of `rows` in the table at `path`; `rows` may be derived from that table."""
    rows.select(schema.names).write.mode("overwrite").parquet(_prepared(path))
    finish_exchange(rows.sparkSession, path, schema, ts)


def upsert_months(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    schema: T.StructType,
    ts: str = "datetime",
) -> list[str]:
    """Upsert `updates` (unique on `keys`) into the table at `path`, partitioned by month of `ts`.

    Returns the months that were rewritten (a handful per batch: the months
    of the hours the batch touched).
    """
    finish_exchange(spark, path, schema, ts)
    rows = updates.select([F.col(f.name) for f in schema.fields]).withColumn("month", month_label(F.col(ts)))
    rows = rows.persist()
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())
    if not months:
        rows.unpersist()
        return months
    if table_exists(spark, path):
        # Naming the months lets the scan skip every other month's folder.
        current = read_month_table(spark, path, schema).where(F.col("month").isin(months))
        cond = [current[k].eqNullSafe(rows[k]) for k in keys]
        kept = current.join(rows.select(*keys), cond, "left_anti")
        merged = kept.unionByName(rows)
    else:
        merged = rows
    exchange_months(merged, path, schema, ts)
    rows.unpersist()
    return months


def replace_months(df: DataFrame, path: str, ts: str = "datetime") -> None:
    """Replace, in the month-partitioned table at `path`, every month present in `df`.

    Each file is sorted by time and, where there is one, ticker.
    """
    order = [ts, *(name for name in df.columns if name == "ticker")]
    (
        df.withColumn("month", month_label(F.col(ts)))
        .repartitionByRange(*order)
        .sortWithinPartitions("month", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
