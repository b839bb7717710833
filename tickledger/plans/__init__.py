"""Jobs: read the input tables from a folder, run operators, store or return results.

Each job takes the session and the folder holding the tables
(`<folder>/<table>.parquet`) and returns a DataFrame; jobs that store layers
write them under the session's shared folder (spark.checkpoint.dir) unless
given a path. Jobs pin the session time zone to UTC, the zone in which hours,
days, months and quarters are defined.
"""
