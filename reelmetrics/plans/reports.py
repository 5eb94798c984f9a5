"""Dashboard and per-date report queries.

Each query builds run date D's dimension and fact from the raw zone (D defaults to the
latest date with a valid envelope) and applies one report operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import reports as R
from reelmetrics.plans import jobs
from reelmetrics.plans.context import (curated_for_date, default_load_ts, raw_listing,
                                       resolve_run_date)
from reelmetrics.session import new_workspace


def _stored_partition(spark: SparkSession, base_dir: str, run_date: str | None,
                      load_ts) -> tuple[DataFrame, DataFrame]:
    """Curate one run date into fresh tables and return its stored partitions. Fails before any
    write when the date has no valid envelope."""
    listing = raw_listing(spark, base_dir)
    run_date = resolve_run_date(listing, run_date)
    if run_date is None:
        raise jobs.NoDataToProcess(jobs.NO_DATA)
    dim_path, fact_path, quarantine_path = jobs.curated_paths(new_workspace(spark, "curate"))
    jobs.curate(spark, listing, run_date, load_ts or default_load_ts(run_date), dim_path,
                fact_path, quarantine_path)
    return (R.select_execution_date(jobs.read_dim_media(spark, dim_path), run_date),
            R.select_execution_date(jobs.read_fact_engagement(spark, fact_path), run_date))


def curate_dim_media(spark: SparkSession, base_dir: str, run_date: str | None = None,
                     load_ts=None) -> DataFrame:
    """Media dimension of one run date, as stored: one flattened, renamed row per media id."""
    return _stored_partition(spark, base_dir, run_date, load_ts)[0]


def curate_fact_engagement(spark: SparkSession, base_dir: str, run_date: str | None = None,
                           load_ts=None) -> DataFrame:
    """Engagement fact of one run date, as stored: one row of copied statistics per media id."""
    return _stored_partition(spark, base_dir, run_date, load_ts)[1]


def key_metrics(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """The dashboard's four headline numbers for one run date (default: the latest)."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.key_metrics(dim, fact)


def total_videos(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Number of videos in the run date's media dimension."""
    return R.total_videos(curated_for_date(spark, base_dir, run_date)[0])


def total_plays(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Sum of the run date's plays, 0 when there is none."""
    return R.total_plays(curated_for_date(spark, base_dir, run_date)[1])


def total_visitors(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Sum of per-video visitor counts of the run date, 0 when there is none."""
    return R.total_visitors(curated_for_date(spark, base_dir, run_date)[1])


def avg_engagement(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Unweighted mean engagement of the run date, 0.0 when there is none."""
    return R.avg_engagement(curated_for_date(spark, base_dir, run_date)[1])


def top_videos(spark: SparkSession, base_dir: str, run_date: str | None = None,
               k: int = 20) -> DataFrame:
    """The k most-played videos of the run date with duration, project, visitors and rounded
    engagement."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.top_videos(dim, fact, k)


def top_videos_by_plays(spark: SparkSession, base_dir: str, run_date: str | None = None,
                        k: int = 10) -> DataFrame:
    """The bar-chart slice: the first k most-played videos with plays and rounded
    engagement."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.top_videos_by_plays(dim, fact, k)


def engagement_leaders(spark: SparkSession, base_dir: str, run_date: str | None = None,
                       k: int = 15) -> DataFrame:
    """The k played videos with the highest rounded engagement, with plays, visitors and
    hours."""
    return R.engagement_leaders(curated_for_date(spark, base_dir, run_date)[1], k)


def watch_time_leaders(spark: SparkSession, base_dir: str, run_date: str | None = None,
                       k: int = 10) -> DataFrame:
    """The watch-time panel as the dashboard shows it: the first k engagement leaders with
    hours."""
    return R.watch_time_leaders(curated_for_date(spark, base_dir, run_date)[1], k)


def watch_time_leaders_by_hours(spark: SparkSession, base_dir: str,
                                run_date: str | None = None, k: int = 10) -> DataFrame:
    """The k played videos with the most hours watched."""
    return R.watch_time_leaders(curated_for_date(spark, base_dir, run_date)[1], k,
                                rank_by="hours")


def video_library(spark: SparkSession, base_dir: str, run_date: str | None = None,
                  k: int = 50) -> DataFrame:
    """The k newest media of the run date by creation text, with type, status, project and
    duration."""
    return R.video_library(curated_for_date(spark, base_dir, run_date)[0], k)


def preview_dim_media(spark: SparkSession, base_dir: str, run_date: str | None = None,
                      k: int = 100) -> DataFrame:
    """The k dimension rows of the run date with the smallest media ids, all columns."""
    return R.preview(curated_for_date(spark, base_dir, run_date)[0], k)


def preview_fact_engagement(spark: SparkSession, base_dir: str, run_date: str | None = None,
                            k: int = 100) -> DataFrame:
    """The k fact rows of the run date with the smallest media ids, all columns."""
    return R.preview(curated_for_date(spark, base_dir, run_date)[1], k)


def played_media(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Fact rows of the run date whose video was played at least once."""
    return R.filter_played(curated_for_date(spark, base_dir, run_date)[1])


def project_engagement_rollup(spark: SparkSession, base_dir: str,
                              run_date: str | None = None) -> DataFrame:
    """Per project on the run date: videos, plays, visitors, hours and mean engagement."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.project_engagement_rollup(dim, fact)


def media_type_breakdown(spark: SparkSession, base_dir: str,
                         run_date: str | None = None) -> DataFrame:
    """Per media type and archived flag on the run date: videos, plays and hours."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.media_type_breakdown(dim, fact)


def project_top_videos(spark: SparkSession, base_dir: str, run_date: str | None = None,
                       k: int = 3) -> DataFrame:
    """The k most-played videos of each project on the run date, ranked."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.project_top_videos(dim, fact, k)


def plays_weighted_engagement(spark: SparkSession, base_dir: str,
                              run_date: str | None = None) -> DataFrame:
    """Engagement of the run date weighted by plays, with the number of rows used."""
    return R.plays_weighted_engagement(curated_for_date(spark, base_dir, run_date)[1])


def project_hours_share(spark: SparkSession, base_dir: str,
                        run_date: str | None = None) -> DataFrame:
    """Each project's hours watched on the run date and its share of the total."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.project_hours_share(dim, fact)


def engagement_percentiles_approx(spark: SparkSession, base_dir: str,
                                  run_date: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the run date's engagement."""
    return R.engagement_percentiles(curated_for_date(spark, base_dir, run_date)[1])


def column_null_profile(spark: SparkSession, base_dir: str,
                        run_date: str | None = None) -> DataFrame:
    """Null counts and shares of every column of the run date's dimension and fact."""
    dim, fact, _ = curated_for_date(spark, base_dir, run_date)
    return R.column_null_profile(dim, fact)


def play_rate_consistency_check(spark: SparkSession, base_dir: str,
                                run_date: str | None = None) -> DataFrame:
    """Fact rows of the run date whose statistics contradict each other or are missing, one
    row per issue."""
    return R.play_rate_consistency_check(curated_for_date(spark, base_dir, run_date)[1])
