"""Replacing months of a stored table in the middle of a stream."""

import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from tickledger.streaming import sinks

BARS = T.StructType().add("datetime", "timestamp").add("ticker", "string").add("volume", "long")


def test_a_crash_while_months_are_exchanged_loses_no_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "bars")

    def upsert(*rows):
        batch = [(datetime(2024, month, 3, 10), ticker, volume) for month, ticker, volume in rows]
        return sinks.upsert_months(spark, path, spark.createDataFrame(batch, BARS), ["datetime", "ticker"], BARS)

    def stored():
        return sorted((r.datetime.month, r.ticker, r.volume) for r in sinks.read_month_table(spark, path, BARS).collect())

    assert upsert((5, "A", 1), (5, "B", 2), (6, "A", 3)) == ["2024-05", "2024-06"]

    def crash(rows, table, ts):
        os.rename(f"{table}/month=2024-05", tmp_path / "lost")
        raise RuntimeError("crash")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_months", crash)
        with pytest.raises(RuntimeError):
            upsert((5, "A", 10))
    assert stored() == [(6, "A", 3)]
    upsert((5, "A", 10))
    assert stored() == [(5, "A", 10), (5, "B", 2), (6, "A", 3)]
    upsert((6, "C", 4))
    assert stored() == [(5, "A", 10), (5, "B", 2), (6, "A", 3), (6, "C", 4)]
