"""Curation: winning raw envelopes to the media dimension and the engagement fact.

Both tables are plain renamed projections of the same envelope rows: nothing is trimmed,
re-cased, parsed, rounded or filled. Both carry the one load timestamp of the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.dates import timestamp_literal
from reelmetrics.schemas import DIM_MEDIA_COLUMNS, FACT_ENGAGEMENT_COLUMNS


# The envelope columns that each table is made from.
DIM_MEDIA_SOURCES = ["media_id", "name", "hashed_id", "description", "created", "updated", "duration", "media_type",
                     "status", "archived", "project_id", "project_name", "execution_date"]
FACT_ENGAGEMENT_SOURCES = ["media_id", "name", "load_count", "play_count", "play_rate", "hours_watched",
                           "engagement", "visitors", "execution_date"]
CURATED_SOURCES = list(dict.fromkeys(DIM_MEDIA_SOURCES + FACT_ENGAGEMENT_SOURCES))


def _ts(load_ts: dt.datetime | str | Column) -> Column:
    return load_ts if isinstance(load_ts, Column) else timestamp_literal(load_ts)


def project_dim_media(latest: DataFrame, load_ts: dt.datetime | str | Column,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Media dimension rows (14 columns) from one-per-key envelopes. Columns named in `keep` are
    carried along after them."""
    return latest.select(
        F.col("media_id"),
        F.col("name").alias("title"),
        F.col("hashed_id"),
        F.col("description"),
        F.col("created").alias("created_at"),
        F.col("updated").alias("updated_at"),
        F.col("duration").alias("duration_seconds"),
        F.col("media_type"),
        F.col("status"),
        F.col("archived"),
        F.col("project_id"),
        F.col("project_name"),
        _ts(load_ts).alias("load_timestamp"),
        F.col("execution_date"),
        *keep,
    )


def project_fact_engagement(latest: DataFrame, load_ts: dt.datetime | str | Column,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Engagement fact rows (10 columns): statistics copied and renamed, never computed.
    Columns named in `keep` are carried along after them."""
    return latest.select(
        F.col("media_id"),
        F.col("name").alias("media_name"),
        F.col("load_count").alias("page_loads"),
        F.col("play_count").alias("plays"),
        F.col("play_rate"),
        F.col("hours_watched"),
        F.col("engagement").alias("engagement_pct"),
        F.col("visitors").alias("unique_visitors"),
        _ts(load_ts).alias("load_timestamp"),
        F.col("execution_date"),
        *keep,
    )


def write_curated(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write curated rows partitioned by execution_date, replacing only the dates present.

    Dynamic partition overwrite stages the new files and swaps whole date folders at commit,
    so a rerun of a date repairs a half-finished earlier attempt and other dates stay as they
    are. Rows are rebalanced by date, so the number of files follows a date's size.
    """
    (df.select(*columns).hint("rebalance", "execution_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("execution_date").parquet(path))


def write_dim_media(dim: DataFrame, path: str) -> None:
    write_curated(dim, path, DIM_MEDIA_COLUMNS)


def write_fact_engagement(fact: DataFrame, path: str) -> None:
    write_curated(fact, path, FACT_ENGAGEMENT_COLUMNS)
