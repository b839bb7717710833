"""Extreme legs, malformed JSON lines and rewritten months."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickledger.operators import bars, ingest
from tickledger.plans.ingest import ingest_lines


def test_extreme_legs_do_not_stop_the_bars(spark):
    hour = datetime(2024, 3, 4, 10)
    legs = [
        (hour, "BIG", 2_000_000_000, 5000.0),
        (hour, "BIG", 1_000_000_000, 2000.0),
        (hour, "HUGE", 3, 1e14),
        (hour, "HUGE", 0, 1e20),
        (hour, "INF", 100, math.inf),
        (hour, "INF", 100, 10.0),
        (hour, "NAN", 100, math.nan),
    ]
    trades = spark.createDataFrame(legs, "timestamp timestamp, ticker string, shares int, price double")
    sums = bars.bar_sums(trades).withColumn("vwap", bars.vwap_cents(F.col("volume"), F.col("notional"), F.col("priced_legs")))
    found = {row.ticker: row.vwap for row in sums.collect()}
    assert {k: v and float(v) for k, v in found.items()} == {"BIG": 4000.0, "HUGE": 1e14, "INF": 5.0, "NAN": None}


# Lines made up for the test: body, whether it is one JSON object, and its legs' (shares, price).
LINES = [
    ('{"transaction_id":"a","transactions":[{"shares":"10.7","price":"12.50"}]}', True, [(10, 12.5)]),
    ('  {"transaction_id":"b","transactions":[{"shares":"12d","price":"NaN"},{"price":"12.5f"}]} ', True, [(None, None), (None, None)]),
    ('{"transaction_id":"c","transactions":{"shares":1}}', True, None),
    ('{"transaction_id":"d","transactions":7}', True, None),
    ('{"transaction_id":"e"}', True, None),
    ('{"a":1} junk', False, None),
    ('{"a":1} {"b":2}', False, None),
    ('{"a":1},{"b":2}', False, None),
    ("{'transaction_id':'f'}", False, None),
    ('{"transaction_id":"g"', False, None),
    ("[]", False, None),
    ("", False, None),
]


def test_only_lines_of_one_json_object_are_orders(spark):
    lines = spark.createDataFrame([(i, body) for i, (body, _, _) in enumerate(LINES)], "line_id long, body string")
    parsed = ingest.parse_order_lines(lines)
    orders = {row.line_id: row.transactions for row in ingest.valid_orders(parsed).collect()}
    assert {i: legs and [(leg.shares, leg.price) for leg in legs] for i, legs in orders.items()} == {
        i: legs for i, (_, valid, legs) in enumerate(LINES) if valid
    }
    assert {row.line_id: row.body for row in ingest.quarantined_lines(parsed).collect()} == {
        i: body for i, (body, valid, _) in enumerate(LINES) if not valid
    }


def test_ingest_stores_orders_and_quarantined_lines_apart(spark, tmp_path):
    lines = spark.createDataFrame([(i, body) for i, (body, _, _) in enumerate(LINES)], "line_id long, body string")
    for _ in range(2):  # the second run replaces the first
        stored = ingest_lines(lines, str(tmp_path))
    assert sorted(path.name for path in (tmp_path / "order_lines").glob("valid=*")) == ["valid=false", "valid=true"]
    assert {row.line_id for row in ingest.valid_orders(stored).collect()} == {i for i, line in enumerate(LINES) if line[1]}
    assert {row.line_id: row.body for row in ingest.quarantined_lines(stored).collect()} == {
        i: body for i, (body, valid, _) in enumerate(LINES) if not valid
    }
    assert ingest.valid_orders(ingest_lines(lines.where("false"), str(tmp_path))).count() == 0
