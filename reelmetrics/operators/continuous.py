"""An unbroken daily history for each media item, from snapshots with gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = {"title": "name", "project_id": "project_id", "project_name": "project_name"}
MEASURES = {"page_loads": "load_count", "plays": "play_count", "play_rate": "play_rate",
            "unique_visitors": "visitors", "hours_watched": "hours_watched", "engagement_pct": "engagement"}


def continuous_history(latest: DataFrame) -> DataFrame:
    """One row per media item and calendar day from its first to its last snapshot.

    `latest` holds one envelope per run date and media. Days without a snapshot repeat the attributes
    of the last one. Each measure is its own last known value, so a failed statistics lookup leaves no
    dip. Each snapshot is carried to the day before the next, so the days need no calendar table and
    no join: one shuffle by media, whose groups hold at most one row per run date. Rows of a folder that
    names no calendar date are left out.
    """
    by_day = Window.partitionBy("media_id").orderBy("day")
    known = [F.last(source, ignorenulls=True).over(by_day).alias(name) for name, source in MEASURES.items()]
    day = F.when(F.col("execution_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("execution_date"))
    filled = latest.withColumn("day", day).where(F.col("day").isNotNull()).select(
        "media_id", "day", *[F.col(source).alias(name) for name, source in ATTRIBUTES.items()], *known,
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day").alias("until"))
    days = filled.withColumn("date", F.explode(F.sequence("day", "until")))
    return days.select("media_id", F.date_format("date", "yyyy-MM-dd").alias("execution_date"),
                       (F.col("date") == F.col("day")).alias("observed"), *ATTRIBUTES, *MEASURES)
