"""Ingest run status records: from the ingest log, and for a run of this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Message prefixes that mark a whole run as failed, and the one that marks a processed item.
FAILURE_PREFIXES = ["Media fetch failed: ", "Token retrieval failed: ", "Unexpected error: "]
PROCESSED_PREFIX = "Processing: "

RUN_HISTORY_COLUMNS = ["run_id", "execution_date", "status", "status_code", "media_processed",
                       "records_ingested", "errors", "start_time", "end_time",
                       "duration_seconds"]


def distinct_log_lines(log: DataFrame) -> DataFrame:
    """Log lines shipped twice share a log_id and are identical; keep one of each."""
    return log.dropDuplicates(["log_id"])


def run_history(log: DataFrame) -> DataFrame:
    """One status record per run_id, rebuilt from its log lines.

    Lines are first made unique by log_id (a shuffle on log_id, which spreads evenly), then
    aggregated per run with map-side partial aggregation, so a very large run is combined
    before it reaches its reducer. The error list keeps every ERROR line in order of
    logged_at, then log_id.
    """
    lines = distinct_log_lines(log)
    msg = F.col("message")
    failed = F.greatest(*[msg.startswith(p) for p in FAILURE_PREFIXES])
    processed = (F.col("level") == "INFO") & msg.startswith(PROCESSED_PREFIX)
    err = F.when(F.col("level") == "ERROR", F.struct("logged_at", "log_id", "message"))
    g = lines.groupBy("run_id").agg(
        F.min("execution_date").alias("execution_date"),
        F.max(failed).alias("_failed"),
        F.count_if(processed).cast("bigint").alias("media_processed"),
        F.array_sort(F.collect_list(err)).alias("_errors"),
        F.min("logged_at").alias("start_time"),
        F.max("logged_at").alias("end_time"))
    status = F.when(F.col("_failed"), F.lit("FAILED")).otherwise(F.lit("SUCCESS"))
    return g.select(
        "run_id", "execution_date", status.alias("status"),
        F.when(F.col("_failed"), F.lit(500)).otherwise(F.lit(200)).cast("int").alias("status_code"),
        "media_processed", F.col("media_processed").alias("records_ingested"),
        F.transform("_errors", lambda e: e["message"]).alias("errors"),
        F.col("start_time").cast("timestamp").alias("start_time"),
        F.col("end_time").cast("timestamp").alias("end_time"),
        ((F.unix_micros(F.col("end_time").cast("timestamp"))
          - F.unix_micros(F.col("start_time").cast("timestamp"))).cast("double") / 1e6)
        .alias("duration_seconds"))


def ingest_error_frequency(log: DataFrame) -> DataFrame:
    """Item-level processing errors ranked by text: lines, distinct media, runs, first and
    last seen."""
    prefix = "Processing error: "
    lines = distinct_log_lines(log).where(
        (F.col("level") == "ERROR") & F.col("message").startswith(prefix))
    return lines.select(F.substring("message", len(prefix) + 1, 1 << 30).alias("error_text"),
                        "media_id", "run_id", "logged_at").groupBy("error_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("media_id").cast("bigint").alias("distinct_media"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.min("logged_at").cast("timestamp").alias("first_at"),
        F.max("logged_at").cast("timestamp").alias("last_at"))
