"""What media gained over a period, from cumulative daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cumulative counter of an envelope, and the name of its gain.
GAINS = {"play_count": "plays_gained", "load_count": "page_loads_gained",
         "visitors": "visitors_gained", "hours_watched": "hours_watched_gained"}


def _date_of(text: Column) -> Column:
    """The UTC date of a time given as text; null when it does not start with a date."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(text)).cast("date")


def period_gains(latest: DataFrame, days: int | None, as_of: str) -> DataFrame:
    """Gains of each media item over the `days` dates ending at `as_of`; None is all time.

    `latest` holds one envelope per run date and media. A gain is the counter's last value in the
    period less its last value before it. Without an earlier value, media created in the period
    (and all media over all time) start at 0, and others at their first value in the period.
    One grouped aggregate reads each snapshot once, whatever the number of dates.
    """
    date = F.col("execution_date")
    if days is None:
        inside, is_new = F.lit(True), F.lit(True)
    else:
        start = (dt.date.fromisoformat(as_of) - dt.timedelta(days=days - 1)).isoformat()
        inside = date >= start
        is_new = F.coalesce(_date_of(F.col("about.created_at"))
                            .between(F.lit(start).cast("date"), F.lit(as_of).cast("date")),
                            F.lit(False))
    picks = []
    for counter in GAINS:
        known = F.col(counter).isNotNull()
        picks += [F.max_by(counter, F.when(inside & known, date)).alias(f"last_{counter}"),
                  F.min_by(counter, F.when(inside & known, date)).alias(f"first_{counter}"),
                  F.max_by(counter, F.when(~inside & known, date)).alias(f"before_{counter}")]
    about = F.struct(F.col("name").alias("title"), F.col("created").alias("created_at"),
                     "project_id", "project_name")
    media = latest.where(date <= as_of).groupBy("media_id").agg(
        F.max(inside).alias("present"), F.max_by(about, F.when(inside, date)).alias("about"), *picks)
    return media.where("present").select(
        "media_id", "about.*",
        *[(F.col(f"last_{c}") - F.coalesce(f"before_{c}", F.when(is_new, F.lit(0)), f"first_{c}"))
          .alias(name) for c, name in GAINS.items()])
