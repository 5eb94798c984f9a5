"""Jobs for objects that land after their run date was curated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.dates import timestamp_literal
from reelmetrics.operators.curate import (CURATED_SOURCES, project_dim_media, project_fact_engagement,
                                          write_dim_media, write_fact_engagement)
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.plans import jobs
from reelmetrics.plans.context import default_load_ts, latest_valid_date, raw_listing
from reelmetrics.session import new_workspace, temporary_workspace
from reelmetrics.sources import dated_zone
from reelmetrics.sources import raw_zone as RZ

KEYS = ["execution_date", "media_id"]
CHANGES = ("execution_date string, late_objects bigint, media_added bigint, media_changed bigint, "
           "plays_before bigint, plays_after bigint")


def late_objects_by_date(listing: DataFrame, since: dt.datetime | str) -> dict[str, int]:
    """Objects written after `since` for each run date, from the listing's keys and times alone."""
    late = (listing.where(F.col("last_modified") > timestamp_literal(since)).select("object_key").distinct()
            .groupBy(RZ.execution_date_of(F.col("object_key")).alias("d")).count().where("d is not null"))
    return {r.d: r["count"] for r in late.collect()}  # one row per run date


def _attributes(dim: DataFrame, fact: DataFrame, name: str) -> DataFrame:
    """Per date and media: everything in both tables but the load time, as one column, and plays."""
    def rest(df: DataFrame) -> Column:
        return F.struct(*(c for c in df.columns if c not in (*KEYS, "load_timestamp")))
    return (dim.select(*KEYS, rest(dim).alias("d"))
            .join(fact.select(*KEYS, "plays", rest(fact).alias("f")), KEYS, "full")
            .select(*KEYS, F.struct("d", "f").alias(name), F.col("plays").alias(f"{name}_plays")))


def table_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Per run date in `after`: media added and changed, and the sum of plays before and after. Each
    argument is a dimension with its fact. Load times do not count, and null equals null."""
    both = _attributes(*before, "old").join(_attributes(*after, "new"), KEYS, "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return both.groupBy("execution_date").agg(
        F.count_if(new).alias("rows"), F.count_if(new & ~old).cast("bigint").alias("media_added"),
        F.count_if(new & old & ~F.col("old").eqNullSafe(F.col("new"))).cast("bigint").alias("media_changed"),
        total("old_plays").alias("plays_before"), total("new_plays").alias("plays_after")
    ).where("rows > 0").drop("rows")


def curate_late(spark: SparkSession, listing: DataFrame, since: dt.datetime | str, load_ts,
                dim_path: str, fact_path: str, quarantine_path: str) -> DataFrame:
    """Curate the run dates with objects written after `since` again, and report how their numbers
    changed. All other partitions stay as they are, and their objects are not read.

    A run that breaks off can be repeated with the same `since`.
    """
    late = late_objects_by_date(listing, since)
    if not late:
        return spark.createDataFrame([], CHANGES)
    dates = sorted(late)
    with temporary_workspace(spark, "late-documents") as work:
        typed = jobs.stored_at(RZ.typed_as_listed(RZ.restrict_to_dates(listing, dates)), f"{work}/typed")
        latest = jobs.stored_at(latest_raw_per_key(RZ.valid_rows(typed), CURATED_SOURCES), f"{work}/latest")
        stored = [t.where(F.col("execution_date").isin(dates)) for t in (
            jobs.read_dim_media(spark, dim_path), jobs.read_fact_engagement(spark, fact_path))]
        changes = table_changes(tuple(stored), (
            project_dim_media(latest, load_ts), project_fact_engagement(latest, load_ts))).collect()
        # Objects are only added, so no date loses its last rejected document.
        jobs.replace_dates(RZ.rejected_rows(typed), quarantine_path, [])
        write_dim_media(project_dim_media(latest, load_ts), dim_path)
        write_fact_engagement(project_fact_engagement(latest, load_ts), fact_path)
    return spark.createDataFrame([(r.execution_date, late[r.execution_date], *r[1:]) for r in changes], CHANGES)


def last_curate_time(listing: DataFrame) -> str:
    """When the last regular curate ran if none is given: the midnight that ends the newest run
    date with a valid envelope."""
    return default_load_ts(latest_valid_date(listing))


def curate_late_changes(spark: SparkSession, base_dir: str, since: dt.datetime | str | None = None) -> DataFrame:
    """Curate every date from the objects that had landed by `since`, then bring the tables up to
    date with those that came later; returns what changed per affected run date."""
    listing = raw_listing(spark, base_dir)
    since = since or last_curate_time(listing)
    paths = jobs.curated_paths(new_workspace(spark, "late-changes"))
    early = listing.where(F.col("last_modified") <= timestamp_literal(since))
    jobs.curate_backfill(spark, early, since, *paths)
    return curate_late(spark, listing, since, since, *paths)


def raw_zone_by_date(spark: SparkSession, base_dir: str, since: dt.datetime | str | None = None) -> DataFrame:
    """Store the raw objects by run date, those that had landed by `since` first and then the late
    ones; returns the stored zone."""
    listing = raw_listing(spark, base_dir)
    since = since or last_curate_time(listing)
    root = new_workspace(spark, "zone-by-date")
    dated_zone.add_objects(listing.where(F.col("last_modified") <= timestamp_literal(since)), root)
    dated_zone.add_objects(listing, root)
    return dated_zone.read_zone(spark, root)
