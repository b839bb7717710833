"""Column functions on odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickledger.functions.timefmt import hour_start, month_label, order_time, quarter_label

CASES = [
    ("2024-10-01 09:00:00", dt.datetime(2024, 10, 1, 9, 0, 0)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-02-30 10:00:00", None),
    ("2023-13-01 09:00:00", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05T09:30:00", None),
    ("2024-1-05 09:30:00 ", None),
    (" 2024-01-05 09:30:00", None),
    ("2024-01-05 09:30:00 ", None),
    ("2023/03/07 10:15:00", None),
    ("07.03.2023 10:15", None),
    ("NaN", None),
    ("junk", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_order_time_accepts_only_the_exact_layout(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r[0] for r in df.select(order_time(F.col("t"))).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [expected for _, expected in CASES]


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 16, 59, 59),)], "ts timestamp")
    row = df.select(
        hour_start(F.col("ts")).alias("h"), month_label(F.col("ts")).alias("m"), quarter_label(F.col("ts")).alias("q")
    ).first()
    assert (row["h"], row["m"], row["q"]) == (dt.datetime(2024, 12, 31, 16, 0, 0), "2024-12", "2024 Q4")
