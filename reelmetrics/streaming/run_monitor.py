"""Live run-status records from the ingest log stream.

Log lines arrive in any order and some arrive twice. Each micro-batch appends the lines
not yet stored (by log_id) to a date-partitioned line table, then recomputes the status of
every run of the dates it touched from the stored lines and replaces those dates in the
status table. The status of a run therefore always equals the batch rebuild over the lines
seen so far, and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmetrics.operators.runs import RUN_HISTORY_COLUMNS, run_history
from reelmetrics.schemas import struct_of
from reelmetrics.streaming.merge import replace_partitions, touched_partitions
from reelmetrics.tables import read_table

LOG_SCHEMA = struct_of(
    "log_id bigint, run_id bigint, execution_date string, logged_at timestamp, level string, "
    "media_id bigint, message string")


def monitor_batch(batch: DataFrame, lines_path: str, status_path: str) -> None:
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["log_id"])
    dates = touched_partitions(fresh, "execution_date")
    if not dates:
        return
    stored = read_table(spark, lines_path, LOG_SCHEMA).where(F.col("execution_date").isin(dates))
    new_lines = fresh.join(stored.select("log_id"), "log_id", "left_anti")
    new_lines.select(*LOG_SCHEMA.fieldNames()).write.mode("append").partitionBy(
        "execution_date").parquet(lines_path)
    lines = spark.read.schema(LOG_SCHEMA).parquet(lines_path).where(
        F.col("execution_date").isin(dates))
    replace_partitions(run_history(lines).select(*RUN_HISTORY_COLUMNS), status_path,
                       "execution_date")


def start(stream: DataFrame, lines_path: str, status_path: str, checkpoint_location: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda b, _e: monitor_batch(b, lines_path, status_path))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_status(spark: SparkSession, status_path: str) -> DataFrame:
    return spark.read.parquet(status_path).select(*RUN_HISTORY_COLUMNS)
