"""Structured Streaming versions of the refresh stages.

Sources are folders of Parquet files that land over time (rows in any
order and batching).  Each query runs with a checkpoint folder, so a
restart resumes where it stopped, and writes its table per micro-batch
with idempotent upserts, so a replayed micro-batch changes nothing.
"""
