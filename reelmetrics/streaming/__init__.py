"""Structured Streaming jobs: continuous curate, run-status monitoring, statistics upsert.

Each job reads a stream, and in foreachBatch merges the batch into stored Parquet tables
by key, replacing only the partitions the batch touches. The merge picks winners with the
same deterministic order as the batch jobs, so replaying a batch after a failure (the
checkpoint had not recorded it yet) leaves the tables unchanged: nothing is lost or
counted twice, and arrival order does not matter.
"""
