"""Queries over the landed raw zone: reading, quarantine, winners and zone health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.operators import raw_quality as RQ
from reelmetrics.operators.dedup import latest_raw_per_key as _latest
from reelmetrics.plans.context import raw_listing
from reelmetrics.schemas import RAW_ZONE_COLUMNS
from reelmetrics.session import new_workspace
from reelmetrics.sources import raw_zone as RZ


def read_raw_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid envelope of both layouts as one typed row, keyed by (object_key,
    line_number). Rejected documents are stored in a quarantine table."""
    quarantine_raw_objects(spark, base_dir)
    return RZ.read_raw_zone(raw_listing(spark, base_dir))


def quarantine_raw_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every rejected raw-zone document with its reason and size in a quarantine table,
    by run date, and return the stored rows."""
    rejected = RZ.quarantine(raw_listing(spark, base_dir))
    path = new_workspace(spark, "quarantine")
    RZ.write_by_date(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path).select(rejected.columns)


def latest_raw_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One envelope per (execution_date, media_id): the newest ingestion wins."""
    listing = raw_listing(spark, base_dir)
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(RZ.scan_objects(listing))))
    return _latest(env).select(*RAW_ZONE_COLUMNS)


def latest_execution_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest run date with at least one valid envelope (one row, null if none)."""
    listing = raw_listing(spark, base_dir)
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(RZ.scan_objects(listing))))
    return env.agg(F.max("execution_date").alias("execution_date"))


def raw_zone_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run date: objects, bytes, JSON Lines objects, documents, valid and rejected
    envelopes, distinct media and duplicate envelopes."""
    return RQ.raw_zone_inventory(raw_listing(spark, base_dir))


def raw_zone_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(run date, media) pairs landed more than once: copies, the winning copy, the
    ingestion time span and whether copies disagree."""
    return RQ.raw_zone_duplicates(RZ.read_raw_zone(raw_listing(spark, base_dir)))


def late_landed_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects written after their run date ended, with days late and the valid envelopes
    they carry."""
    return RQ.late_landed_objects(raw_listing(spark, base_dir))


def schema_drift_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undeclared fields carried by valid documents, per run date and dotted field path."""
    listing = RZ.scan_objects(raw_listing(spark, base_dir))
    parsed = RZ.parse_documents(RZ.documents(listing))
    return RQ.schema_drift_fields(parsed.where(F.col("reason").isNull()))


def raw_type_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared fields holding a value of the wrong JSON type, per run date and field."""
    listing = RZ.scan_objects(raw_listing(spark, base_dir))
    return RQ.raw_type_mismatches(RZ.parse_documents(RZ.documents(listing)))


def log_vs_raw_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media the ingest log says it processed but that have no valid envelope, and the
    reverse, per run date."""
    listing = raw_listing(spark, base_dir)
    log = tables.load(spark, base_dir, tables.INGEST_LOG)
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(RZ.scan_objects(listing))))
    return RQ.log_vs_raw_reconciliation(log, env, listing)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw-zone documents per run date and reason."""
    return RQ.quarantine_summary(RZ.quarantine(raw_listing(spark, base_dir)))
