"""Order documents read from a document store collection.

The store's Spark connector is named by `fmt` (for MongoDB's connector that
is "mongodb", which takes `database` and `collection` options). The declared
order-document schema is always passed, so the connector does not sample the
collection to infer one. A collection exported as JSON Lines files under
`<root>/<database>/<collection>` can be read the same way with fmt="json".
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.schemas import ORDER_DOCS
from tickledger.sources.files import JSON_TIMESTAMP_FORMAT


def read_order_documents(
    spark: SparkSession,
    database: str,
    collection: str,
    fmt: str = "mongodb",
    root: str | None = None,
    options: dict[str, str] | None = None,
    schema=ORDER_DOCS,
) -> DataFrame:
    """All documents of `database.collection` with the order-document schema."""
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        df = reader.load(f"{root.rstrip('/')}/{database}/{collection}")
    else:
        df = reader.option("database", database).option("collection", collection).load()
    return df.select([F.col(f.name) for f in schema.fields])
