"""Analytics across run dates: increments, trends, churn and change tracking.

Counters in the fact are cumulative snapshots. Per-media windows partition by media_id and
order by run date; a media has at most one row per date, so each window group is bounded
by the number of run dates, whatever the number of media.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _by_media():
    return Window.partitionBy("media_id").orderBy("execution_date")


def daily_play_deltas(fact: DataFrame) -> DataFrame:
    """Per-day increments of plays, page loads and hours for each media, against its
    previous present date (gaps allowed). Negative increments are kept."""
    w = _by_media()
    prev = fact.select(
        "media_id", "execution_date",
        F.lag("execution_date").over(w).alias("prev_execution_date"),
        (F.col("plays") - F.lag("plays").over(w)).alias("plays_delta"),
        (F.col("page_loads") - F.lag("page_loads").over(w)).alias("page_loads_delta"),
        (F.col("hours_watched") - F.lag("hours_watched").over(w)).alias("hours_watched_delta"))
    return prev.where(F.col("prev_execution_date").isNotNull())


def plays_by_execution_date(fact: DataFrame) -> DataFrame:
    """Headline measures per run date."""
    return fact.groupBy("execution_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("media"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce(F.sum("page_loads"), F.lit(0)).cast("bigint").alias("total_page_loads"),
        F.coalesce(F.sum("unique_visitors"), F.lit(0)).cast("bigint").alias("total_visitors"),
        F.coalesce(F.sum(F.col("hours_watched")), F.lit(0.0)).alias("total_hours_watched"),
        F.coalesce(F.avg(F.col("engagement_pct")), F.lit(0.0)).alias("avg_engagement"))


def new_media_by_date(envelopes: DataFrame) -> DataFrame:
    """Media first seen on each run date, next to all media present that date."""
    pairs = envelopes.select("execution_date", "media_id").distinct()
    present = pairs.groupBy("execution_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("present"))
    first = (pairs.groupBy("media_id").agg(F.min("execution_date").alias("execution_date"))
             .groupBy("execution_date").agg(F.count(F.lit(1)).cast("bigint").alias("new_media")))
    return present.join(first, "execution_date", "left").select(
        "execution_date", F.coalesce("new_media", F.lit(0).cast("bigint")).alias("new_media"),
        "present")


def consecutive_dates(dates: DataFrame) -> DataFrame:
    """(prev_date, execution_date) for consecutive distinct run dates. One row per date,
    so the single ordered window here holds only the calendar of run dates."""
    w = Window.orderBy("execution_date")
    return (dates.select("execution_date").distinct()
            .select(F.lag("execution_date").over(w).alias("prev_date"), "execution_date")
            .where(F.col("prev_date").isNotNull()))


def removed_media_by_date(latest: DataFrame) -> DataFrame:
    """Media present on a run date and missing on the next one, with their last title."""
    steps = consecutive_dates(latest)
    before = latest.select(F.col("execution_date").alias("prev_date"), "media_id",
                           F.col("name").alias("last_title"))
    candidates = before.join(steps, "prev_date", "inner")
    after = latest.select("execution_date", "media_id")
    return (candidates.join(after, ["execution_date", "media_id"], "left_anti")
            .select("execution_date", "media_id", "last_title"))


def title_changes(dim: DataFrame) -> DataFrame:
    """Dimension rows whose title differs (exactly, null-safe) from the media's title on
    its previous present date."""
    w = _by_media()
    d = dim.select("media_id", "execution_date", "title",
                   F.lag("title").over(w).alias("old_title"),
                   F.lag("execution_date").over(w).alias("_prev"))
    return (d.where(F.col("_prev").isNotNull() & ~F.col("title").eqNullSafe(F.col("old_title")))
            .select("media_id", "execution_date", "old_title", F.col("title").alias("new_title")))


def status_transitions(dim: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive present dates of each media."""
    w = _by_media()
    d = dim.select("media_id", F.lag("status").over(w).alias("from_status"),
                   F.col("status").alias("to_status"),
                   F.lag("execution_date").over(w).alias("_prev"))
    changed = d.where(F.col("_prev").isNotNull()
                      & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct("media_id").cast("bigint").alias("media"))


COUNTERS = ["page_loads", "plays", "unique_visitors", "hours_watched"]


def counter_regressions(fact: DataFrame) -> DataFrame:
    """Cumulative counters that went down between consecutive present dates."""
    w = _by_media()
    lagged = fact.select("media_id", "execution_date",
                         *[F.col(c).cast("double").alias(c) for c in COUNTERS],
                         *[F.lag(F.col(c).cast("double")).over(w).alias("_p_" + c)
                           for c in COUNTERS])
    cols = [F.struct(F.lit(c).alias("counter"), F.col("_p_" + c).alias("previous"),
                     F.col(c).alias("current")) for c in COUNTERS]
    d = lagged.select("media_id", "execution_date", F.explode(F.array(*cols)).alias("_c"))
    return (d.where(F.col("_c.current") < F.col("_c.previous"))
            .select("media_id", "execution_date", "_c.counter", "_c.previous", "_c.current"))


def play_anomaly_days(deltas: DataFrame, min_deltas: int = 5, threshold: float = 2.5) -> DataFrame:
    """Run dates whose play increment is more than `threshold` sample standard deviations
    from the media's mean increment, for media with at least `min_deltas` increments."""
    known = deltas.where(F.col("plays_delta").isNotNull())
    w = Window.partitionBy("media_id")
    # Moments of the integer increments are exact (sum of squares as a wide decimal), so the
    # mean and deviation are the same whatever order the rows are met in.
    x = F.col("plays_delta")
    n = F.count(F.lit(1)).over(w)
    s1 = F.sum(x.cast("decimal(38,0)")).over(w)
    s2 = F.sum(x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).over(w)
    stats = known.select("media_id", "execution_date", "plays_delta", n.alias("_n"),
                         s1.alias("_s1"), s2.alias("_s2"))
    spread = (F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    stats = stats.select(
        "media_id", "execution_date", "plays_delta", "_n",
        (F.col("_s1").cast("double") / F.col("_n")).alias("mean_delta"),
        F.sqrt(F.try_divide(spread, (F.col("_n") * (F.col("_n") - 1)).cast("double")))
        .alias("stddev_delta"))
    return (stats.where((F.col("_n") >= min_deltas) & (F.col("stddev_delta") > 0)
                        & (F.abs(F.col("plays_delta") - F.col("mean_delta"))
                           > threshold * F.col("stddev_delta")))
            .select("media_id", "execution_date", "plays_delta", "mean_delta", "stddev_delta"))


def distinct_media_by_project(envelopes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct media per project with mergeable HLL sketches (relative error
    about 1/sqrt(2^lg_k)); small groups stay in the sketch's exact list mode."""
    return envelopes.groupBy("project_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("media_id", lg_k))).cast("bigint")
        .alias("media"))


def next_day_plays_forecast(fact: DataFrame) -> DataFrame:
    """Cumulative plays forecast for the day after the last run date.

    Per media, a least-squares line of plays over day number (from its non-null
    snapshots) is extended to the forecast day; the forecast never falls below the last
    observed value, since the counter is cumulative. With fewer than two points the last
    value carries forward.
    """
    day = F.datediff(F.try_to_date(F.col("execution_date")), F.lit("1970-01-01").cast("date"))
    pts = fact.where(F.col("plays").isNotNull()).select(
        "media_id", "execution_date", day.cast("double").alias("x"),
        F.col("plays").cast("double").alias("y"))
    last_date = fact.agg(F.max("execution_date").alias("_last"))
    per = pts.groupBy("media_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.max("execution_date").alias("last_snapshot_date"),
        F.max_by("y", "x").alias("last_plays"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"))
    fdate = F.date_add(F.try_to_date(F.col("_last")), 1)
    fx = F.datediff(fdate, F.lit("1970-01-01").cast("date")).cast("double")
    trend = F.col("intercept") + F.col("slope") * fx
    predicted = F.when(F.col("slope").isNull(), F.col("last_plays")).otherwise(
        F.greatest(trend, F.col("last_plays")))
    return per.crossJoin(F.broadcast(last_date)).select(
        "media_id", F.date_format(fdate, "yyyy-MM-dd").alias("forecast_date"),
        "last_snapshot_date", F.col("last_plays").cast("bigint").alias("last_plays"),
        F.col("slope").alias("plays_per_day"), "snapshots",
        F.round(predicted).cast("bigint").alias("predicted_plays"))


def project_engagement_trend(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per project and run date: media, plays, visitors, hours and mean engagement, over
    dimension and fact matched on media id and date (a trend line per project)."""
    j = dim.select("media_id", "execution_date", "project_id").join(
        fact.select("media_id", "execution_date", "plays", "unique_visitors", "hours_watched",
                    "engagement_pct"), ["media_id", "execution_date"], "inner")
    return j.groupBy("project_id", "execution_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("media"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum("unique_visitors"), F.lit(0)).cast("bigint").alias("unique_visitors"),
        F.coalesce(F.sum(F.col("hours_watched")), F.lit(0.0)).alias("hours_watched"),
        F.avg(F.col("engagement_pct")).alias("avg_engagement"))
