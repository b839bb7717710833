"""tickledger: trade and market-index analytics on Spark.

Order documents, a company table and market-index ticks become hourly volume
and volume-weighted price bars, an hourly fact table and hourly, daily,
monthly and quarterly reports. Every operator is a DataFrame transformation
built from Spark's own functions, so Catalyst plans it and Tungsten runs it.

Packages:
    functions  column expressions: exact rounding, time parsing, period labels
    sources    readers and writers: Parquet tables, CSV, JSON Lines, JDBC, documents
    operators  DataFrame -> DataFrame steps: trades, bars, facts, reports, calendar,
               series, quality checks and analytics
    plans      jobs that read tables from a folder, run operators and store results
    streaming  Structured Streaming versions of the bar, index and fact jobs
"""

__version__ = "0.1.0"
