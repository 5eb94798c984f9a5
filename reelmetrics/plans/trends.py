"""Queries across every curated run date: trends, churn, change tracking, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.operators import clusters as C
from reelmetrics.operators import history as H
from reelmetrics.operators import reports as R
from reelmetrics.operators import trends as TR
from reelmetrics.operators.continuous import continuous_history
from reelmetrics.operators.periods import period_gains
from reelmetrics.plans.context import (curated_all_dates, curated_for_date, latest_envelopes,
                                       latest_valid_date, raw_listing)
from reelmetrics.session import new_workspace
from reelmetrics.sources import raw_zone as RZ


def daily_play_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day increments of plays, page loads and hours of each media against its previous
    present date."""
    return TR.daily_play_deltas(curated_all_dates(spark, base_dir)[1])


def plays_by_execution_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline measures per run date: media, plays, loads, visitors, hours and mean
    engagement."""
    return TR.plays_by_execution_date(curated_all_dates(spark, base_dir)[1])


def new_media_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media seen for the first time on each run date, next to all media present."""
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(RZ.scan_objects(raw_listing(spark, base_dir)))))
    return TR.new_media_by_date(env)


def removed_media_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media present on a run date and missing on the next, with their last title."""
    return TR.removed_media_by_date(latest_envelopes(raw_listing(spark, base_dir)))


def title_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media whose title changed from one present run date to the next."""
    return TR.title_changes(curated_all_dates(spark, base_dir)[0])


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of status changes between consecutive present run dates."""
    return TR.status_transitions(curated_all_dates(spark, base_dir)[0])


def counter_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative counters that went down between consecutive present run dates."""
    return TR.counter_regressions(curated_all_dates(spark, base_dir)[1])


def play_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run dates whose play increment is far outside the media's usual range."""
    return TR.play_anomaly_days(TR.daily_play_deltas(curated_all_dates(spark, base_dir)[1]))


def snapshots_in_date_range(spark: SparkSession, base_dir: str, days: int | None = 7,
                            as_of: str | None = None) -> DataFrame:
    """Fact snapshots of the `days` calendar days ending at `as_of` (default: the latest
    run date with a valid envelope); `days=None` keeps all time."""
    if as_of is None:
        as_of = latest_valid_date(raw_listing(spark, base_dir))
    fact = curated_all_dates(spark, base_dir)[1]
    if as_of is None:
        return fact.where(F.lit(False))
    return R.filter_date_range(fact, days, as_of)


def media_engagement_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension and fact of every curated date matched on media id and run date."""
    dim, fact = curated_all_dates(spark, base_dir)
    return R.join_media_engagement(dim, fact).select(
        "execution_date", "media_id", "title", "media_type", "project_id", "project_name",
        "page_loads", "plays", "unique_visitors", "engagement_pct", "hours_watched")


def media_engagement_join_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original dashboard's join on media_id alone over all dates: a media present on
    N dates gives N x N rows (N is bounded by the number of run dates)."""
    dim, fact = curated_all_dates(spark, base_dir)
    return R.join_media_engagement(dim, fact, match_date=False).select(
        "media_id", "dim_execution_date", "fact_execution_date", "title", "plays")


def total_plays_all_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays summed over every date's snapshots, as a date-blind dashboard would."""
    return R.total_plays(curated_all_dates(spark, base_dir)[1])


def distinct_media_approx_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct media per project over all landed run dates (HLL sketches)."""
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(RZ.scan_objects(raw_listing(spark, base_dir)))))
    return TR.distinct_media_by_project(env)


def next_day_plays_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per media, cumulative plays forecast for the day after the last run date."""
    return TR.next_day_plays_forecast(curated_all_dates(spark, base_dir)[1])


def media_engagement_clusters(spark: SparkSession, base_dir: str, run_date: str | None = None,
                              k: int = 4) -> DataFrame:
    """K-means clusters of media by plays, engagement, hours and duration on the run date."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return C.media_engagement_clusters(dim, fact, k=k)


def _stored_dimension(spark: SparkSession, base_dir: str, root: str):
    """Write the curated dimension of every date once, partitioned by run date, and return
    its path with the sorted run dates (a calendar-sized list)."""
    dim = curated_all_dates(spark, base_dir)[0]
    path = f"{root}/dim_media"
    dim.write.mode("overwrite").partitionBy("execution_date").parquet(path)
    stored = spark.read.schema(dim.schema).parquet(path)
    dates = sorted(r.execution_date for r in stored.select("execution_date").distinct().collect())
    return stored, dates


def media_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every curated date, in date order, into a stored history table and return the
    stored result. Each merge reads one date partition of the stored dimension, and is
    written as a new table version that the next merge reads, which persists the table and
    cuts the plan lineage between dates."""
    root = new_workspace(spark, "media_history")
    dim, dates = _stored_dimension(spark, base_dir, root)
    history = H.empty_history(spark)
    for i, d in enumerate(dates):
        merged = H.merge_media_history(history, R.select_execution_date(dim, d), d, d)
        path = f"{root}/history/v{i:05d}"
        merged.write.parquet(path)
        history = spark.read.parquet(path)
    return history


def media_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every curated date into a stored current-media table keyed by media_id."""
    root = new_workspace(spark, "media_current")
    dim, dates = _stored_dimension(spark, base_dir, root)
    current = spark.createDataFrame([], H.build_media_current(dim).schema)
    for i, d in enumerate(dates):
        merged = H.upsert_media_current(current, R.select_execution_date(dim, d))
        path = f"{root}/current/v{i:05d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    return current.select(*H.CURRENT_COLUMNS)


def project_engagement_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project and run date: media, plays, visitors, hours and mean engagement."""
    dim, fact = curated_all_dates(spark, base_dir)
    return TR.project_engagement_trend(dim, fact)


def period_engagement_report(spark: SparkSession, base_dir: str, days: int | None = 7,
                             as_of: str | None = None) -> DataFrame:
    """Plays, page loads, visitors and hours each media item gained over the `days` dates ending
    at `as_of` (default: the latest run date with a valid envelope); `days=None` is all time."""
    listing = raw_listing(spark, base_dir)
    # Without any valid envelope there is no date and no row.
    as_of = as_of or latest_valid_date(listing) or "1970-01-01"
    return period_gains(latest_envelopes(listing), days, as_of)


def continuous_engagement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily attributes and measures of each media item without gaps, for trend charts: days on which
    its ingest or statistics failed take the last known values."""
    return continuous_history(latest_envelopes(raw_listing(spark, base_dir)))
