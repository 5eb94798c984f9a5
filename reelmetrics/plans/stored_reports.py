"""Jobs that store the curated tables of all run dates and report from those alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.operators import reports as R
from reelmetrics.plans import ingest, jobs
from reelmetrics.plans.context import default_load_ts, raw_listing, run_dates_desc
from reelmetrics.plans.dashboard import panel_rows
from reelmetrics.session import new_workspace
from reelmetrics.sources import raw_zone as RZ


def _store_all_dates(spark: SparkSession, listing: DataFrame, root: str) -> tuple[list[str], str, str]:
    """Curate every run date; returns the stored dates and the paths of both tables."""
    dim_path, fact_path, quarantine_path = jobs.curated_paths(root)
    dates = run_dates_desc(listing)
    counts = jobs.curate_backfill(spark, listing, default_load_ts(dates[0] if dates else None),
                                  dim_path, fact_path, quarantine_path)
    return sorted(r.execution_date for r in counts.collect()), dim_path, fact_path


def curated_table_reader_reports(spark: SparkSession, base_dir: str,
                                 run_date: str | None = None) -> DataFrame:
    """Every dashboard panel of one run date (default: the latest stored), read from that date's
    partition of the stored tables; the raw zone is read only to store them."""
    root = new_workspace(spark, "stored-reports")
    dates, dim_path, fact_path = _store_all_dates(spark, raw_listing(spark, base_dir), root)
    run_date = run_date or (dates[-1] if dates else "none")
    return panel_rows(R.select_execution_date(jobs.read_dim_media(spark, dim_path), run_date),
                      R.select_execution_date(jobs.read_fact_engagement(spark, fact_path), run_date),
                      run_date)


def catch_up_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every captured run date next to the existing raw zone, curate every date and return
    each date's headline numbers, with whether this job landed anything for it."""
    listing = raw_listing(spark, base_dir)
    pages = tables.load(spark, base_dir, tables.CATALOG_PAGES)
    stats = tables.load(spark, base_dir, tables.STATS_RESPONSES)
    root = new_workspace(spark, "catch-up")
    landed = []
    for date in ingest.captured_dates(pages):
        status = ingest.ingest_run(spark, pages, stats, date, f"{root}/raw", f"{root}/run_status")
        if status.select("records_ingested").first()[0]:
            landed.append(date)
    if landed:
        listing = listing.select(*RZ.LISTING_COLUMNS).unionByName(
            RZ.list_raw_zone_files(spark, f"{root}/raw"))
    _, dim_path, fact_path = _store_all_dates(spark, listing, root)
    metrics = R.key_metrics_by_date(jobs.read_dim_media(spark, dim_path),
                                    jobs.read_fact_engagement(spark, fact_path))
    return metrics.select("execution_date", F.col("execution_date").isin(landed).alias("ingested"),
                          "total_videos", "total_plays", "total_visitors", "avg_engagement")
