"""Streaming jobs: arrivals in any order, repeats, and a restart on the same checkpoint."""

import datetime as dt
import json

import pytest
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.operators.runs import run_history
from reelmetrics.streaming import run_monitor

D = "2024-03-08"


def _feed(spark, batches, schema, in_dir, start_fn):
    """Write each batch as a new file and drain it; restart the stream after the first half."""
    half = len(batches) // 2
    for part in (batches[:half], batches[half:]):
        for rows in part:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(in_dir)
        stream = spark.readStream.schema(spark.createDataFrame([], schema).schema) \
            .option("maxFilesPerTrigger", 1).parquet(in_dir)
        start_fn(stream).awaitTermination()


def test_run_monitor_equals_the_batch_history(spark, scratch):
    # Made-up log lines, shuffled and partly repeated.
    t = lambda s: dt.datetime(2024, 3, 8, 2, 0, s)
    lines = [(i, 10 + i % 2, D, t(i), "ERROR" if i % 5 == 0 else "INFO", i,
              "Processing error: e" if i % 5 == 0 else f"Processing: m ({i})") for i in range(1, 21)]
    schema = run_monitor.LOG_SCHEMA
    batches = [lines[10:], lines[:5] + lines[12:14], lines[5:10], lines[3:8]]
    status = f"{scratch}/status"
    _feed(spark, batches, schema, f"{scratch}/in",
          lambda s: run_monitor.start(s, f"{scratch}/lines", status, f"{scratch}/cp"))
    got = sorted(tuple(r) for r in run_monitor.stored_status(spark, status).collect())
    want = sorted(tuple(r) for r in run_history(spark.createDataFrame(lines, schema)).collect())
    assert got == want
