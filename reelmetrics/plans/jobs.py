"""End-to-end jobs that write tables: curate, backfill, daily refresh, compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.functions.dates import day_after, utc_now, validate_run_date
from reelmetrics.operators import reports as R
from reelmetrics.operators.curate import (DIM_MEDIA_SOURCES, FACT_ENGAGEMENT_SOURCES, project_dim_media,
                                          project_fact_engagement, write_dim_media, write_fact_engagement)
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.plans import ingest as ING
from reelmetrics.plans.context import default_load_ts, latest_valid_date, raw_listing, run_dates_desc
from reelmetrics.schemas import DIM_MEDIA_SCHEMA, FACT_ENGAGEMENT_SCHEMA, RAW_ZONE_COLUMNS
from reelmetrics.session import apply_defaults, new_workspace, temporary_workspace
from reelmetrics.sources import raw_zone as RZ
from reelmetrics.tables import read_table

NO_DATA = "No data to process"


class NoDataToProcess(RuntimeError):
    """The run date holds no valid envelope; nothing was written."""


def replace_dates(rows: DataFrame, path: str, dates: list[str]) -> None:
    """Replace the stored partitions of the dates in `rows`, and empty those that are stored for others
    of `dates`. So a rerun clears stale rows too, such as documents rejected before."""
    day = "execution_date"  # all lists hold one entry per run date
    found = [r[day] for r in rows.select(day).distinct().collect()]
    if found:
        RZ.write_by_date(rows, path)
    stored = read_table(rows.sparkSession, path, rows.schema).select(day).distinct()
    nothing = rows.where(F.lit(False)).drop(day).coalesce(1)
    for r in stored.where(F.col(day).isin(sorted(set(dates) - set(found)))).collect():
        nothing.write.mode("overwrite").parquet(f"{path}/{day}={r[day]}")


def require_rows(valid_rows: int) -> None:
    """Stop a curate run before any write when its date has no valid envelope."""
    if valid_rows == 0:
        raise NoDataToProcess(NO_DATA)


def curate(spark: SparkSession, listing: DataFrame, run_date: str, load_ts, dim_path: str,
           fact_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Curate one run date into the dimension and fact tables; returns stage counts.

    The date is validated before it reaches a path. Documents are parsed once and stored typed,
    so a lost executor costs no second parse. The job fails with 'No data to process' before any
    write when the date has no valid envelope. Both tables get the same load timestamp and
    replace only partition D.
    """
    validate_run_date(run_date)
    with temporary_workspace(spark, "typed-documents") as work:
        typed = stored_at(RZ.typed_as_listed(listing, run_date), work)
        counts = RZ.each_document_once(typed.select(*RZ.DOCUMENT_KEY, "reason")).agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
        require_rows(counts.valid)
        if quarantine_path:
            replace_dates(RZ.rejected_rows(typed), quarantine_path, [run_date])
        dim_rows, fact_rows = write_both(RZ.valid_rows(typed), load_ts, dim_path, fact_path)
    stages = [("raw", counts.valid), ("rejected", counts.rejected),
              ("dim_media", dim_rows), ("fact_engagement", fact_rows)]
    return spark.createDataFrame(stages, "stage string, records bigint")


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new table at `path` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_both(valid: DataFrame, load_ts, dim_path: str, fact_path: str) -> tuple[int, int]:
    """Write the newest envelope of each date and media to both tables; returns their rows. `valid`
    is read for each table, so it should be stored."""
    dim = project_dim_media(latest_raw_per_key(valid, DIM_MEDIA_SOURCES), load_ts)
    fact = project_fact_engagement(latest_raw_per_key(valid, FACT_ENGAGEMENT_SOURCES), load_ts)
    n, seen = F.count(F.lit(1)).alias("rows"), (Observation("dim"), Observation("fact"))
    write_dim_media(dim.observe(seen[0], n), dim_path)
    write_fact_engagement(fact.observe(seen[1], n), fact_path)
    return seen[0].get["rows"], seen[1].get["rows"]


def curate_backfill(spark: SparkSession, listing: DataFrame, load_ts, dim_path: str,
                    fact_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Curate every run date with a valid envelope in one job (one parse, one partitioned write
    per table); returns per-date row counts. Dates holding only rejected documents are skipped
    without stopping the others."""
    with temporary_workspace(spark, "typed-documents") as work:
        typed = stored_at(RZ.typed_as_listed(listing), work)
        valid = F.col("reason").isNull()
        media, document = F.when(valid, F.col("media_id")), F.when(~valid, F.struct(*RZ.DOCUMENT_KEY))
        counts = typed.select("execution_date", media.alias("media"), document.alias("document")).distinct().groupBy(
            "execution_date").agg(F.count("media").alias("rows"), F.count("document").alias("rejected")
                                  ).collect()  # one row per run date
        curated = [r for r in counts if r.rows]
        if quarantine_path:
            replace_dates(RZ.rejected_rows(typed), quarantine_path,
                          [r.execution_date for r in curated if r.execution_date])
        write_both(RZ.valid_rows(typed), load_ts, dim_path, fact_path)
    # Both tables have one row per date and media.
    return spark.createDataFrame([(r.execution_date, r.rows, r.rows, r.rejected) for r in curated],
                                 "execution_date string, dim_rows bigint, fact_rows bigint, rejected bigint")


def read_curated(spark: SparkSession, dim_path: str, fact_path: str,
                 run_date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored dimension and fact, optionally pruned to one run-date partition, also
    registered as the SQL views `dim_media` and `fact_engagement`."""
    dim, fact = read_dim_media(spark, dim_path), read_fact_engagement(spark, fact_path)
    if run_date is not None:
        validate_run_date(run_date)
        dim, fact = R.select_execution_date(dim, run_date), R.select_execution_date(fact, run_date)
    dim.createOrReplaceTempView("dim_media")
    fact.createOrReplaceTempView("fact_engagement")
    return dim, fact


def read_dim_media(spark: SparkSession, path: str) -> DataFrame:
    """The stored dimension; the schema keeps execution_date as text."""
    return spark.read.schema(DIM_MEDIA_SCHEMA).parquet(path)


def read_fact_engagement(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_ENGAGEMENT_SCHEMA).parquet(path)


def compact_raw_zone(listing: DataFrame, out_root: str, quarantine_path: str | None = None) -> None:
    """Rewrite the raw zone into a few JSON Lines objects per run date holding only the
    winning envelopes, each with its original text (on one line). The compacted zone is a
    new folder, so the original objects stay readable until the rewrite has committed;
    rewriting a date replaces only that date."""
    parsed = RZ.parse_documents(RZ.documents(RZ.scan_objects(listing)))
    if quarantine_path:
        RZ.write_by_date(RZ.quarantine(listing), quarantine_path)
    valid = parsed.where(F.col("reason").isNull())
    winners = latest_raw_per_key(valid.select(RZ.one_line(F.col("doc")).alias("value"), *RZ.envelope_columns(
        F.col("js")), "execution_date", "object_key", "line_number", "last_modified"), ["value"])
    (winners.select("execution_date", "value")
     .hint("rebalance", "execution_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", RZ.MAX_ENVELOPES_PER_OBJECT)
     .partitionBy("execution_date").text(out_root))


# --- registered jobs -----------------------------------------------------------------


def curated_paths(root: str) -> tuple[str, str, str]:
    return f"{root}/dim_media", f"{root}/fact_engagement", f"{root}/quarantine"


def curate_daily(spark: SparkSession, base_dir: str, run_date: str | None = None,
                 load_ts=None) -> DataFrame:
    """Curate one run date (default: the latest raw-zone date) into fresh tables and
    return the stage counts."""
    listing = raw_listing(spark, base_dir)
    if run_date is None:
        run_date = latest_valid_date(listing)
        if run_date is None:
            raise NoDataToProcess(NO_DATA)
    dim_path, fact_path, q_path = curated_paths(new_workspace(spark, "curate"))
    ts = load_ts or day_after(run_date)
    return curate(spark, listing, run_date, ts, dim_path, fact_path, q_path)


def curate_backfill_all_dates(spark: SparkSession, base_dir: str, load_ts=None) -> DataFrame:
    """Curate every run date with a valid envelope in one job into fresh tables; per-date
    row counts."""
    listing = raw_listing(spark, base_dir)
    dim_path, fact_path, q_path = curated_paths(new_workspace(spark, "backfill"))
    if load_ts is None:
        dates = run_dates_desc(listing)
        load_ts = default_load_ts(dates[0] if dates else None)
    return curate_backfill(spark, listing, load_ts, dim_path, fact_path, q_path)


def raw_zone_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the raw zone into a fresh folder and read it back."""
    listing = raw_listing(spark, base_dir)
    root = new_workspace(spark, "compaction")
    compact_raw_zone(listing, f"{root}/raw", f"{root}/quarantine")
    back = RZ.read_raw_zone(RZ.list_raw_zone_files(spark, f"{root}/raw"), listed_once=True)
    return back.select(*[c for c in RAW_ZONE_COLUMNS
                         if c not in ("object_key", "line_number", "last_modified")])


def refresh(spark: SparkSession, pages: DataFrame, stats: DataFrame, run_date: str,
            root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily entry point: ingest D from captured responses into `root/raw`, curate D into
    `root/dim_media` and `root/fact_engagement`, and report D's headline metrics from the
    stored tables. Fails before any curated write when D has no valid envelope."""
    validate_run_date(run_date)
    run_ts = run_ts or utc_now()
    raw_root = f"{root}/raw"
    status = ING.ingest_run(spark, pages, stats, run_date, raw_root, f"{root}/run_status",
                            ingested_at=run_ts)
    if status.select("status").first().status != "SUCCESS":
        raise NoDataToProcess(NO_DATA)
    dim_path, fact_path, q_path = curated_paths(root)
    listing = RZ.list_raw_zone_files(spark, raw_root)
    curate(spark, listing, run_date, run_ts, dim_path, fact_path, q_path)
    dim, fact = read_curated(spark, dim_path, fact_path, run_date)
    return R.key_metrics(dim, fact).select(F.lit(run_date).alias("execution_date"), "*")


def daily_refresh(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Ingest a captured run date, curate it and report its headline metrics from the stored
    tables."""
    apply_defaults(spark)
    pages = tables.load(spark, base_dir, tables.CATALOG_PAGES)
    stats = tables.load(spark, base_dir, tables.STATS_RESPONSES)
    d = run_date or ING.captured_dates(pages)[-1]
    run_ts = dt.datetime.fromisoformat(day_after(d))
    return refresh(spark, pages, stats, d, new_workspace(spark, "refresh"), run_ts)
