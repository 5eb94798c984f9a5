"""Both curated tables published together, version by version.

Each version is written to a folder of its own. Readers learn from a small table of commits which
folder counts, and that table gets its row only after both curated tables are complete. So a reader
sees both tables of one version, and keeps them while newer ones are published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.plans import jobs
from reelmetrics.schemas import DIM_MEDIA_SCHEMA, FACT_ENGAGEMENT_SCHEMA, struct_of
from reelmetrics.tables import read_table

COMMITS = struct_of("version int, folder string")
KEYS = ["execution_date", "media_id"]


def newest_commit(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(version, folder) that readers use; (0, None) before the first one."""
    commits = read_table(spark, f"{root}/commits", COMMITS)
    row = commits.orderBy(F.desc("version"), F.desc("folder")).first()  # one row per version
    return (row.version, row.folder) if row else (0, None)


def publish(spark: SparkSession, root: str, valid: DataFrame, load_ts, rejected: DataFrame | None = None) -> int:
    """Write both tables of the next version from valid envelopes and switch readers to it; returns
    its number. Both inputs are read more than once, so they should be stored. A run that breaks off leaves the published version as it is, and the next run starts
    in a new folder."""
    version = newest_commit(spark, root)[0] + 1
    folder = f"version={version}-{uuid.uuid4().hex[:8]}"
    dim_path, fact_path, quarantine_path = jobs.curated_paths(f"{root}/{folder}")
    if rejected is not None:
        jobs.replace_dates(rejected, quarantine_path, [])
    jobs.write_both(valid, load_ts, dim_path, fact_path)
    spark.createDataFrame([(version, folder)], COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return version


def published(spark: SparkSession, root: str) -> tuple[int, DataFrame, DataFrame]:
    """(version, dimension, fact) as published now. Both tables stay on that version."""
    version, folder = newest_commit(spark, root)
    if folder is None:
        return 0, spark.createDataFrame([], DIM_MEDIA_SCHEMA), spark.createDataFrame([], FACT_ENGAGEMENT_SCHEMA)
    dim_path, fact_path, _ = jobs.curated_paths(f"{root}/{folder}")
    return version, jobs.read_dim_media(spark, dim_path), jobs.read_fact_engagement(spark, fact_path)


def consistency(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per run date: rows of both tables, plays, and the media that are in one table only or whose
    names or load times differ. In tables of one version nothing differs."""
    both = dim.select(*KEYS, F.struct(F.col("title").alias("name"), "load_timestamp").alias("dim")).join(
        fact.select(*KEYS, "plays", F.struct(F.col("media_name").alias("name"), "load_timestamp").alias("fact")),
        KEYS, "full")
    return both.groupBy("execution_date").agg(
        F.count("dim").cast("bigint").alias("dim_rows"), F.count("fact").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.count_if(~F.col("dim").eqNullSafe(F.col("fact"))).cast("bigint").alias("mismatches"))
