"""Reports rolled up from the hourly fact table.

Every rollup reads hourly facts, never another rollup: means are taken over
hours. avg_price is the plain mean of the hourly (already rounded) prices,
not volume-weighted; market_index the mean of the hourly index values of the
hours the ticker traded; volume the sum of hourly volumes. Means are rounded
half away from zero to cents from exact decimal sums. An hour with a NULL
price still counts toward the index mean. A NULL company_name is a group of
its own.

One grain-parameterized rollup serves days, months and quarters.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.numeric import exact_mean_2, to_cents_decimal
from tickledger.functions.timefmt import day_label, hour_label, month_label, quarter_label, week_label, year_label

PERIOD_COLUMNS = {
    "hourly": "datetime",
    "daily": "date",
    "weekly": "week",
    "monthly": "month",
    "q4": "quarter",
    "quarterly": "quarter",
    "yearly": "year",
}

_LABELS = {
    "daily": day_label,
    "weekly": week_label,
    "monthly": month_label,
    "quarterly": quarter_label,
    "q4": quarter_label,
    "yearly": year_label,
}


def fill_missing_volume(df: DataFrame) -> DataFrame:
    """Replace a NULL volume with 0; no other column is filled."""
    return df.na.fill({"volume": 0})


def filter_quarter(facts: DataFrame, quarters: Iterable[int] = (4,)) -> DataFrame:
    """Fact rows whose hour lies in one of the calendar `quarters` of any year.

    When the facts come from the stored table partitioned by `month`
    (yyyy-MM), the same condition is also stated on that partition column so
    the scan skips the other months' files.
    """
    quarters = sorted(set(int(q) for q in quarters))
    cond = F.quarter("datetime").isin(quarters)
    if "month" in facts.columns:
        months = [f"{m:02d}" for q in quarters for m in range(3 * q - 2, 3 * q + 1)]
        cond = F.substring("month", 6, 2).isin(months) & cond
    return facts.where(cond)


def rollup(facts: DataFrame, grain: str) -> DataFrame:
    """Per (period, ticker, company_name): mean price, total volume, mean index (unordered).

    grain is "daily", "weekly" (weeks start on Monday), "monthly",
    "quarterly", "q4" (quarterly restricted to October to December) or
    "yearly".
    """
    if grain == "q4":
        facts = filter_quarter(facts, (4,))
    period = PERIOD_COLUMNS[grain]
    grouped = facts.groupBy(_LABELS[grain](F.col("datetime")).alias(period), "ticker", "company_name").agg(
        F.sum(to_cents_decimal(F.col("avg_stock_price"))).alias("_price_sum"),
        F.count("avg_stock_price").alias("_price_n"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum(to_cents_decimal(F.col("market_index"))).alias("_index_sum"),
        F.count("market_index").alias("_index_n"),
    )
    return grouped.select(
        period,
        "ticker",
        "company_name",
        exact_mean_2(F.col("_price_sum"), F.col("_price_n")).alias("avg_price"),
        "volume",
        exact_mean_2(F.col("_index_sum"), F.col("_index_n")).alias("market_index"),
    )


def moving_averages(daily: DataFrame, spans: tuple[int, ...] = (5, 20)) -> DataFrame:
    """The daily report's prices with their means over the latest `spans` rows of the same ticker and company.

    A row without a price takes up a place but doesn't count in the mean. A mean
    is NULL until there are enough rows, and where none of them has a price.
    Means of the rounded prices are exact, then rounded half away from zero to
    cents. A window holds one row per trading day.
    """
    history = Window.partitionBy("ticker", "company_name").orderBy("date")
    price = to_cents_decimal(F.col("avg_price"))

    def mean(span: int) -> Column:
        latest = history.rowsBetween(1 - span, 0)
        full = F.count(F.lit(1)).over(latest) == span
        return F.when(full, exact_mean_2(F.sum(price).over(latest), F.count(price).over(latest))).alias(f"ma_{span}")

    return daily.select("date", "ticker", "company_name", "avg_price", *map(mean, spans))


def hourly_rows(facts: DataFrame) -> DataFrame:
    """The hourly report without ordering: hour as text, price renamed to avg_price."""
    return facts.select(
        hour_label(F.col("datetime")).alias("datetime"),
        "ticker",
        "company_name",
        F.col("avg_stock_price").alias("avg_price"),
        "volume",
        "market_index",
    )


def report(facts: DataFrame, kind: str) -> DataFrame:
    """One of the published reports, ordered by period, ticker, company_name."""
    rows = hourly_rows(facts) if kind == "hourly" else rollup(facts, kind)
    period = PERIOD_COLUMNS[kind]
    return rows.orderBy(period, "ticker", "company_name")


def report_hourly(facts: DataFrame) -> DataFrame:
    return report(facts, "hourly")


def report_daily(facts: DataFrame) -> DataFrame:
    return report(facts, "daily")


def report_monthly(facts: DataFrame) -> DataFrame:
    return report(facts, "monthly")


def report_weekly(facts: DataFrame) -> DataFrame:
    return report(facts, "weekly")


def report_q4(facts: DataFrame) -> DataFrame:
    return report(facts, "q4")


def report_quarterly(facts: DataFrame) -> DataFrame:
    return report(facts, "quarterly")


def report_yearly(facts: DataFrame) -> DataFrame:
    return report(facts, "yearly")


PUBLISHED = ("hourly", "daily", "monthly", "q4")


def as_published(rows: DataFrame, kind: str) -> DataFrame:
    """A report's rows under the common layout: report, period, then the report columns."""
    period = PERIOD_COLUMNS[kind]
    return rows.select(
        F.lit(kind).alias("report"),
        F.col(period).alias("period"),
        "ticker",
        "company_name",
        "avg_price",
        "volume",
        "market_index",
    )


def all_reports(facts: DataFrame) -> DataFrame:
    """The four published reports as one table: report, period, ticker, ... (unordered)."""
    parts = [as_published(hourly_rows(facts) if k == "hourly" else rollup(facts, k), k) for k in PUBLISHED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_head(facts: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows of each published report, as the job previews them.

    Each report is cut with an ordered limit (a per-partition top-n, no full
    sort); rank numbers the at most `n` rows that remain.
    """
    parts = []
    for kind in PUBLISHED:
        rows = as_published(hourly_rows(facts) if kind == "hourly" else rollup(facts, kind), kind)
        top = rows.orderBy(F.col("period").asc_nulls_first(), F.col("ticker").asc_nulls_first(), F.col("company_name").asc_nulls_first()).limit(n)
        w = Window.partitionBy("report").orderBy(
            F.col("period").asc_nulls_first(), F.col("ticker").asc_nulls_first(), F.col("company_name").asc_nulls_first()
        )
        parts.append(top.withColumn("rank", F.row_number().over(w)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", "rank", "period", "ticker", "company_name", "avg_price", "volume", "market_index")


def period_labels(facts: DataFrame) -> DataFrame:
    """One row per distinct fact hour with its hour, day, month and quarter labels."""
    hours = facts.select("datetime").distinct()
    ts = F.col("datetime")
    return hours.select(
        "datetime",
        hour_label(ts).alias("hour_label"),
        day_label(ts).alias("date_label"),
        month_label(ts).alias("month_label"),
        quarter_label(ts).alias("quarter_label"),
    )


def reconcile_report_volumes(facts: DataFrame, monthly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Per (quarter, ticker) of the facts: volume from hours, from months and from the quarter.

    matches is true when the three totals agree.
    """
    hourly = facts.groupBy(quarter_label(F.col("datetime")).alias("quarter"), "ticker").agg(
        F.sum("volume").cast("bigint").alias("hourly_volume")
    )
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    by_month = monthly.groupBy(quarter_label(month_start).alias("quarter"), "ticker").agg(
        F.sum("volume").cast("bigint").alias("monthly_volume")
    )
    by_quarter = quarterly.groupBy("quarter", "ticker").agg(
        F.sum("volume").cast("bigint").alias("quarterly_volume")
    )
    out = hourly.join(by_month, ["quarter", "ticker"], "left").join(by_quarter, ["quarter", "ticker"], "left")
    agree = (F.col("hourly_volume") == F.col("monthly_volume")) & (
        F.col("hourly_volume") == F.col("quarterly_volume")
    )
    return out.select(
        "quarter",
        "ticker",
        "hourly_volume",
        "monthly_volume",
        "quarterly_volume",
        F.coalesce(agree, F.lit(False)).alias("matches"),
    )
