"""Compounding over a skewed returns table, against a plain Python running product."""

import datetime as dt
import math
import random

from tickledger.operators import series
from tickledger.schemas import BASE_PRICES, RETURNS


def test_hot_ticker_split_across_chunks_matches_sequential_product(spark):
    rnd = random.Random(11)
    start = dt.datetime(2024, 1, 2, 9, 0, 0)
    rows = []
    rid = 0
    for ticker, n in (("HOT", 600), ("B", 25), ("C", 5), ("D", 5)):
        for i in range(n):
            rid += 1
            ts = start + dt.timedelta(hours=i // 3)  # three rows share each timestamp
            ret = None if i % 17 == 0 else rnd.uniform(-0.01, 0.01)
            rows.append((rid, ts, ticker, ret))
    rnd.shuffle(rows)
    returns = spark.createDataFrame(rows, RETURNS)
    base = spark.createDataFrame([("HOT", 100.0), ("B", 20.0), ("D", None)], BASE_PRICES)

    got = {r["return_id"]: r["price_raw"] for r in series.compound_prices(returns, base, chunks=7).collect()}

    expected = {}
    for ticker, b in (("HOT", 100.0), ("B", 20.0)):
        price = b
        for rid, ts, t, ret in sorted((r for r in rows if r[2] == ticker), key=lambda r: (r[1], r[0])):
            price *= 1 + (ret or 0.0)
            expected[rid] = price
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in expected)
