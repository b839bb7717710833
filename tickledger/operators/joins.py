"""Join helpers that broadcast a side only when its size is known to be small.

A broadcast side is copied to every executor, so it must not grow with the
data. `broadcast_if_small` measures at most `max_rows + 1` rows of the candidate
side and returns a broadcast-hinted DataFrame only when both its rows and the
bytes of its text stay within bounds; otherwise the plain DataFrame comes back and
Spark plans a shuffle join, which adaptive execution may still convert at
run time once real sizes are known. A side that takes work to compute should be
stored first (`checkpoint()`), as it is read twice: to measure it and to join it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables (companies, holidays, base prices) stay far below both.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_TEXT_BYTES = 64_000_000
# A struct of a few numbers in an array.
ELEMENT_BYTES = 40


def fits(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_TEXT_BYTES) -> bool:
    """True when `df` has at most `max_rows` rows with `max_bytes` of text and arrays (measures no more than max_rows + 1 rows)."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    texts += [F.greatest(F.size(f.name), F.lit(0)) * ELEMENT_BYTES for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    size = sum(texts, F.lit(0).cast("bigint"))
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint when it is proven small, else `df` unchanged."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if fits(df, max_rows) else df
