"""Time parsing, hour buckets and period labels.

Labels are rendered in the session time zone; the jobs in `tickledger.plans`
pin it to UTC, which is how all reports are defined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDER_TIME_LENGTH = len("2024-10-01 09:00:00")


def order_time(text: Column) -> Column:
    """Order-time text `yyyy-MM-dd HH:mm:ss` as a timestamp; NULL when not a valid time.

    Only text of exactly this layout counts: the parser is strict about
    two-digit fields and separators, and the length check rejects trailing or
    leading extras (a cheaper test than a regular expression, evaluated for
    every leg). Other layouts, words, empty text and impossible dates (month
    13, February 30) give NULL instead of an error, whatever the session's
    ANSI setting.
    """
    return F.when(
        F.length(text) == ORDER_TIME_LENGTH, F.try_to_timestamp(text, F.lit(ORDER_TIME_FORMAT))
    )


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its hour."""
    return F.date_trunc("hour", ts)


def hour_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def day_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def week_label(ts: Column) -> Column:
    """The Monday that starts the timestamp's week, as yyyy-MM-dd."""
    return F.date_format(F.date_trunc("week", ts), "yyyy-MM-dd")


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def year_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy")


def quarter_label(ts: Column) -> Column:
    """'<yyyy> Q<n>', for example '2024 Q4'."""
    return F.concat(F.date_format(ts, "yyyy"), F.lit(" Q"), F.quarter(ts).cast("string"))
