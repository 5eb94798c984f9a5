"""Shared inputs of the queries: the raw-zone listing, run-date resolution and the curated
dimension and fact derived from the raw zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.functions.dates import day_after, validate_run_date
from reelmetrics.operators.curate import project_dim_media, project_fact_engagement
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.session import apply_defaults
from reelmetrics.sources import raw_zone as RZ


def raw_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_defaults(spark)
    return tables.load(spark, base_dir, tables.RAW_OBJECTS)


def run_dates_desc(listing: DataFrame) -> list[str]:
    """Run dates named by object keys, newest first. Reads only the key column; the list
    is one entry per calendar day, so it is small whatever the data volume."""
    rows = (listing.select(RZ.execution_date_of(F.col("object_key")).alias("d"))
            .where(F.col("d").isNotNull()).distinct().collect())
    # A folder such as execution_date=unknown is no run date.
    return sorted((r.d for r in rows if re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.d)), reverse=True)


def latest_valid_date(listing: DataFrame) -> str | None:
    """The newest run date holding at least one valid envelope.

    Dates are tried newest first and only that date's objects are parsed, stopping at the
    first valid envelope, instead of parsing the whole zone to take a maximum.
    """
    for d in run_dates_desc(listing):
        docs = RZ.parse_documents(RZ.documents(RZ.restrict_to_date(listing, d)))
        if not docs.where(F.col("reason").isNull()).isEmpty():
            return d
    return None


def resolve_run_date(listing: DataFrame, run_date: str | None) -> str | None:
    """A given run date after validation, or the latest date with a valid envelope."""
    if run_date is not None:
        return validate_run_date(run_date)
    return latest_valid_date(listing)


def latest_envelopes(listing: DataFrame, run_date: str | None = None) -> DataFrame:
    """Winning envelopes per (execution_date, media_id), for one date or all dates."""
    docs = RZ.documents(RZ.scan_objects(listing, run_date))
    return latest_raw_per_key(RZ.envelopes(RZ.parse_documents(docs)))


def default_load_ts(run_date: str | None) -> str:
    """The load timestamp queries use when none is given: midnight after the run date, so
    repeated runs give identical rows."""
    return day_after(run_date) if run_date else "1970-01-01 00:00:00"


def curated_for_date(spark: SparkSession, base_dir: str, run_date: str | None = None,
                     load_ts: dt.datetime | str | None = None):
    """(dim, fact, run_date) of one run date built from the raw zone; the date defaults to
    the latest with a valid envelope. Without any, both tables are empty."""
    listing = raw_listing(spark, base_dir)
    d = resolve_run_date(listing, run_date)
    ts = load_ts if load_ts is not None else default_load_ts(d)
    if d is None:
        latest = latest_envelopes(listing).where(F.lit(False))
    else:
        latest = latest_envelopes(listing, d)
    return project_dim_media(latest, ts), project_fact_engagement(latest, ts), d


def curated_all_dates(spark: SparkSession, base_dir: str,
                      load_ts: dt.datetime | str | None = None):
    """(dim, fact) of every run date with a valid envelope, with one load timestamp."""
    listing = raw_listing(spark, base_dir)
    latest = latest_envelopes(listing)
    if load_ts is None:
        dates = run_dates_desc(listing)
        load_ts = default_load_ts(dates[0] if dates else None)
    return project_dim_media(latest, load_ts), project_fact_engagement(latest, load_ts)
