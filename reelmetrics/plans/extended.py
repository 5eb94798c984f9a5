"""A media dimension that gains columns from one run date on, without a rewrite of older dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions import json_values as J
from reelmetrics.functions.dates import validate_run_date
from reelmetrics.operators.curate import project_dim_media, write_curated, write_dim_media
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.plans import jobs
from reelmetrics.plans.context import default_load_ts, raw_listing, run_dates_desc
from reelmetrics.schemas import DIM_MEDIA_SCHEMA, EXTENDED_DIM_MEDIA_SCHEMA
from reelmetrics.session import new_workspace, temporary_workspace
from reelmetrics.sources import raw_zone as RZ

NEW_COLUMNS = EXTENDED_DIM_MEDIA_SCHEMA.names[len(DIM_MEDIA_SCHEMA):]


def catalog_extras(js: Column) -> list[Column]:
    """The further catalog fields of a parsed envelope. A value of the wrong JSON type is null, as is
    an element of tags that isn't text; an empty array stays empty."""
    tags = J.member(js, "$.media_info.tags")
    texts = F.transform(F.try_variant_get(tags, "$", "array<variant>"), lambda t: J.typed(t, J.STRING))
    return [J.field(js, "$.media_info.section", J.STRING).alias("section"),
            F.when(J.is_array(tags), texts).alias("tags"),
            J.field(js, "$.media_info.thumbnail.url", J.STRING).alias("thumbnail_url"),
            J.field(js, "$.media_info.embed_code", J.STRING).alias("embed_code")]


def read_extended_dim_media(spark: SparkSession, path: str) -> DataFrame:
    """The whole dimension; the newer columns are null on dates stored without them."""
    return spark.read.schema(EXTENDED_DIM_MEDIA_SCHEMA).parquet(path)


def store_extended(spark: SparkSession, listing: DataFrame, run_dates: list[str], load_ts,
                   dim_path: str, quarantine_path: str) -> None:
    """Curate some run dates with the further columns. Other partitions of the dimension, with or
    without these columns, are neither read nor written."""
    with temporary_workspace(spark, "extended-documents") as work:
        typed = jobs.stored_at(RZ.typed_documents(
            RZ.restrict_to_dates(listing, run_dates), more=catalog_extras), work)
        jobs.replace_dates(RZ.rejected_rows(typed), quarantine_path, [])
        latest = latest_raw_per_key(RZ.valid_rows(typed))
        write_curated(project_dim_media(latest, load_ts, keep=NEW_COLUMNS), dim_path,
                      EXTENDED_DIM_MEDIA_SCHEMA.names)


def extend_dim_media(spark: SparkSession, base_dir: str, since: str | None = None) -> DataFrame:
    """The dimension of every run date, stored with section, tags, thumbnail and embed code from run
    date `since` on (default: the latest with a valid envelope) and without them before."""
    listing = raw_listing(spark, base_dir)
    dates = run_dates_desc(listing)
    since = validate_run_date(since) if since else jobs.latest_valid_date(listing)
    root = new_workspace(spark, "extended-dimension")
    dim_path, _, quarantine_path = jobs.curated_paths(root)
    load_ts = default_load_ts(dates[0] if dates else None)
    old = [d for d in dates if since is None or d < since]
    with temporary_workspace(spark, "dimension-documents") as work:
        typed = jobs.stored_at(RZ.typed_documents(RZ.restrict_to_dates(listing, old)), work)
        jobs.replace_dates(RZ.rejected_rows(typed), quarantine_path, [])
        write_dim_media(project_dim_media(latest_raw_per_key(RZ.valid_rows(typed)), load_ts), dim_path)
    store_extended(spark, listing, [d for d in dates if d not in old], load_ts, dim_path, quarantine_path)
    return read_extended_dim_media(spark, dim_path)
