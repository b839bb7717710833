"""Structured Streaming versions of the bar, index, fact, dedupe and ingest jobs.

Streams read Parquet files as they land in a folder. Aggregations keep their
state in the query's checkpoint (under the shared folder), and results go to
month-partitioned Parquet tables that each micro-batch updates in place, so a
restarted query resumes from its last committed batch and a replayed batch
writes the same rows again.
"""
