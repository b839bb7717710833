"""Physical-plan properties that matter at scale."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickledger.functions.numeric import ratio_round_half_away
from tickledger.plans import market


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_plan_is_jvm_only_with_broadcast_companies_and_no_sort(spark, sf0001):
    plan = _plan(market.load_facts(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Sort " not in plan and "SortMergeJoin" not in plan


def test_bar_scan_reads_only_needed_columns(spark, sf0001):
    plan = market.hourly_bars(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_docs" in line][0]
    assert "user_id" not in scan and "received_at" not in scan and "transaction_id" not in scan
    # Only the leg fields the bars use are read from the nested legs.
    assert "transactions:array<struct<ticker:string,shares:int,price:double>>" in scan


@settings(max_examples=200, deadline=None)
@given(
    num=st.integers(min_value=-(10**15), max_value=10**15),
    den=st.integers(min_value=-(10**9), max_value=10**9).filter(lambda d: d != 0),
)
def test_exact_rounding_matches_python_decimal(spark, num, den):
    # num is an amount in millionths; the expected value is rounded half away from zero.
    n = Decimal(num) / Decimal(10**6)
    expected = (n / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    row = (
        spark.range(1)
        .select(ratio_round_half_away(F.lit(n).cast("decimal(38,6)"), F.lit(den).cast("bigint")).alias("r"))
        .first()
    )
    assert row["r"] == expected


@settings(max_examples=60, deadline=None)
@given(
    legs=st.lists(
        st.tuples(
            st.integers(min_value=-(2**31), max_value=2**31 - 1),
            st.integers(min_value=0, max_value=4_000_000_000).map(lambda u: u / 1_000_000),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_limb_sums_rebuild_exact_notional(spark, legs):
    from tickledger.functions.numeric import limbs_to_decimal, notional_limbs

    df = spark.createDataFrame(legs, "shares int, price double")
    high, mid, low = notional_limbs(F.col("shares"), F.col("price"))
    row = df.agg(limbs_to_decimal(F.sum(high), F.sum(mid), F.sum(low)).alias("n")).first()
    expected = sum(Decimal(s) * Decimal(round(p * 1_000_000)) for s, p in legs) / Decimal(1_000_000)
    assert row["n"] == expected
