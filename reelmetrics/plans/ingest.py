"""Ingest from captured API responses: catalog items, statistics, landing and run status."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelmetrics import tables
from reelmetrics.functions.dates import utc_now, validate_run_date
from reelmetrics.operators import ingest as I
from reelmetrics.operators import runs as RUNS
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.schemas import RUN_STATUS_SCHEMA
from reelmetrics.session import apply_defaults, new_workspace
from reelmetrics.sources import api, dated_zone
from reelmetrics.sources import raw_zone as RZ

log = logging.getLogger(__name__)

NUMBERED_RUNS = StructType([StructField("run_number", IntegerType()), *RUN_STATUS_SCHEMA.fields])

ENVELOPE_RESULT_COLUMNS = ["execution_date", "media_id", "name", "hashed_id", "media_type",
                           "status", "project_id", "load_count", "play_count", "play_rate",
                           "hours_watched", "engagement", "visitors"]


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_defaults(spark)
    return tables.load(spark, base_dir, tables.CATALOG_PAGES)


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_defaults(spark)
    return tables.load(spark, base_dir, tables.STATS_RESPONSES)


def _for_date(df: DataFrame, run_date: str | None) -> DataFrame:
    return df if run_date is None else df.where(F.col("execution_date") == F.lit(run_date))


# --- read-side queries ---------------------------------------------------------------


def read_catalog_items(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """One typed row per catalog item occurrence of each run date whose pages all have a
    usable response."""
    items = I.read_catalog_items(_for_date(_pages(spark, base_dir), run_date))
    return items.drop("item_text")


def default_media_identity(spark: SparkSession, base_dir: str,
                           run_date: str | None = None) -> DataFrame:
    """Ingest identity of each catalog item: media id, a name defaulting to 'unknown' only
    when absent, and usability."""
    items = I.read_catalog_items(_for_date(_pages(spark, base_dir), run_date))
    return I.default_media_identity(items)


def parse_stats_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed statistics row per (run date, media id) from the chosen successful
    response."""
    return I.parse_stats_responses(_stats(spark, base_dir))


def catalog_page_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run date and catalog page: attempts, failures, usability and the chosen
    response's item count."""
    return I.catalog_page_health(_pages(spark, base_dir))


def stats_lookup_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics lookups that gave no usable measures, with the reason and the attempts."""
    return I.stats_lookup_failures(_stats(spark, base_dir))


def orphan_stats_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics requests for media absent from the same run date's catalog."""
    items = I.read_catalog_items(_pages(spark, base_dir))
    return I.orphan_stats_requests(_stats(spark, base_dir), items)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run status history rebuilt from the ingest log, appended to a run history table in
    the work folder and read back."""
    apply_defaults(spark)
    hist = RUNS.run_history(tables.load(spark, base_dir, tables.INGEST_LOG))
    path = new_workspace(spark, "run_history")
    hist.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*RUNS.RUN_HISTORY_COLUMNS)


def ingest_error_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item processing errors of the ingest log ranked by text: lines, media, runs, first
    and last seen."""
    apply_defaults(spark)
    return RUNS.ingest_error_frequency(tables.load(spark, base_dir, tables.INGEST_LOG))


# --- the ingest job ------------------------------------------------------------------


UNEXPECTED = "Unexpected error: "


def complete_catalog(pages: DataFrame, run_date: str) -> DataFrame | None:
    """The catalog items of a run date, or None when one of its pages has no usable response."""
    pages_d = _for_date(pages, run_date)
    outcome = I.catalog_date_outcomes(I.catalog_responses(pages_d)).collect()  # one row per run date
    return I.read_catalog_items(pages_d) if outcome and outcome[0].ok else None


def land_items(items: DataFrame, stats: DataFrame, run_date: str, raw_root: str,
               ingested_at: str) -> int:
    """Land a run date's usable items as envelopes; returns their number."""
    ids = I.default_media_identity(items, keep=("item_text",))
    env = I.build_envelopes(I.landing_items(ids), I.stats_lookups(_for_date(stats, run_date)), ingested_at)
    landed = Observation("landed")
    RZ.write_raw_zone(env.observe(landed, F.count(F.lit(1)).alias("rows")), raw_root)
    return int(landed.get["rows"])


def _item_errors(items: DataFrame) -> list[str]:
    """The error texts of all rejected items, in catalog order, as the run record lists them."""
    place = F.struct("page_number", "position", "error")
    return I.rejected_items(I.default_media_identity(items)).agg(
        F.array_sort(F.collect_list(place))["error"].alias("errors")).first().errors


def land_run_date(pages: DataFrame, stats: DataFrame, run_date: str, raw_root: str, ingested_at: str,
                  errors: list[str]) -> int | None:
    """Land one run date; returns the number of envelopes, or None when its catalog is incomplete and
    nothing is landed. The errors of rejected items are added to `errors` first."""
    items = complete_catalog(pages, run_date)
    if items is None:
        return None
    errors.extend(_item_errors(items))
    return land_items(items, stats, run_date, raw_root, ingested_at)


def _first_line(error: Exception) -> str:
    return next(iter(str(error).splitlines()), "") or type(error).__name__


def ingest_run(spark: SparkSession, pages: DataFrame, stats: DataFrame, run_date: str,
               raw_root: str, status_path: str | None = None,
               ingested_at=None, run_number: int | None = None) -> DataFrame:
    """Ingest one run date from captured responses and return its status record.

    Steps: validate the date, land the usable items as envelopes (left-matched to their
    statistics), then build the single status row and append it to the run history at
    `status_path`. The errors of rejected items are recorded also when the run breaks off later;
    what broke it comes last. A failed status write is logged and does not fail the run. A
    `run_number` is stored as a further column.
    """
    validate_run_date(run_date)
    start = utc_now()
    ingested = ingested_at or start
    ingested_text = ingested.isoformat(timespec="microseconds") if hasattr(ingested, "isoformat") \
        else str(ingested)
    errors, failure, landed = [], None, 0
    try:
        landed = land_run_date(pages, stats, run_date, raw_root, ingested_text, errors)
        if landed is None:
            landed = 0
            failure = I.FETCH_FAILED + f"catalog of {run_date} has a page without a usable response"
    except Exception as error:  # any failure of a run is part of its record
        log.exception("ingest of %s broke off", run_date)
        failure = UNEXPECTED + _first_line(error)
    end = utc_now()
    record = (run_date, "FAILED" if failure else "SUCCESS", 500 if failure else 200, landed, landed,
              errors + [failure] * bool(failure), start.isoformat(timespec="microseconds"),
              end.isoformat(timespec="microseconds"), (end - start).total_seconds())
    if run_number is None:
        status = spark.createDataFrame([record], RUN_STATUS_SCHEMA)
    else:
        status = spark.createDataFrame([(run_number, *record)], NUMBERED_RUNS)
    if status_path:
        write_run_status(status, status_path)
    return status


def ingest_dates(spark: SparkSession, sources: Callable[[str], tuple[DataFrame, DataFrame]],
                 run_dates: Sequence[str], root: str) -> DataFrame:
    """Ingest run dates in ascending order, then repeat those whose run broke off; returns the run
    history with a run_number.

    `sources` opens the catalog pages and statistics for each run, so a repeated run reads them
    anew. Envelopes land under `root/raw`. A date whose catalog is incomplete is not repeated: the
    same responses would fail again.
    """
    broken, runs = [], 0

    def run(run_date: str) -> bool:
        nonlocal runs
        runs += 1
        status = ingest_run(spark, *sources(run_date), run_date, f"{root}/raw", f"{root}/run_status",
                            run_number=runs)
        return any(e.startswith(UNEXPECTED) for e in status.first().errors[-1:])

    for run_date in sorted(run_dates):
        if run(run_date):
            broken.append(run_date)
    for run_date in broken:
        run(run_date)
    return spark.read.schema(NUMBERED_RUNS).parquet(f"{root}/run_status")


def write_run_status(status: DataFrame, path: str) -> bool:
    """Append run status records to the run history at `path`. Best effort: a failed
    write is logged and reported as False, and does not fail the run."""
    try:
        status.write.mode("append").parquet(path)
        return True
    except Exception:
        log.exception("could not append the run status to %s", path)
        return False


def landed_envelopes(spark: SparkSession, raw_root: str, run_date: str | None = None) -> DataFrame:
    """The winning envelopes stored under a landed raw-zone folder, read back. Runs that land
    nothing leave no folder, which reads as no envelopes."""
    try:
        listing = RZ.list_raw_zone_files(spark, raw_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listing = spark.createDataFrame([], dated_zone.ZONE_SCHEMA).drop("execution_date")
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(RZ.scan_objects(listing, run_date))))
    return latest_raw_per_key(env)


def captured_dates(pages: DataFrame) -> list[str]:
    # One entry per run date: a calendar-sized list.
    return sorted(r.execution_date for r in pages.select("execution_date").distinct().collect())


def ingest_daily_run(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """Ingest one captured run date (default: the latest) into a fresh raw zone and return
    the envelopes stored for it, read back."""
    pages, stats = _pages(spark, base_dir), _stats(spark, base_dir)
    d = run_date or captured_dates(pages)[-1]
    root = new_workspace(spark, "ingest")
    ingest_run(spark, pages, stats, d, f"{root}/raw", f"{root}/run_status")
    return landed_envelopes(spark, f"{root}/raw", d).select(*ENVELOPE_RESULT_COLUMNS)


def ingest_run_status(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """The status record of one ingest run (default: the latest captured date), as appended
    to the run history."""
    pages, stats = _pages(spark, base_dir), _stats(spark, base_dir)
    d = run_date or captured_dates(pages)[-1]
    root = new_workspace(spark, "ingest")
    ingest_run(spark, pages, stats, d, f"{root}/raw", f"{root}/run_status")
    return spark.read.schema(RUN_STATUS_SCHEMA).parquet(f"{root}/run_status")


def ingest_all_captured_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every captured run date in ascending order; a failed date does not stop the
    later ones. Returns the run history they appended."""
    pages, stats = _pages(spark, base_dir), _stats(spark, base_dir)
    root = new_workspace(spark, "ingest")
    for d in captured_dates(pages):
        ingest_run(spark, pages, stats, d, f"{root}/raw", f"{root}/run_status")
    return spark.read.schema(RUN_STATUS_SCHEMA).parquet(f"{root}/run_status")


def ingest_live(spark: SparkSession, factory: api.TransportFactory, run_date: str | None, root: str,
                pages: Sequence[int] | None = None, page_attempts: int = 3,
                stats_attempts: int = 2) -> DataFrame:
    """Ingest one run date (None: today in UTC) from the live API: land the catalog pages and the statistics
    lookups of its usable items under `root/captured/`, then ingest from the landed rows
    into `root/raw`, appending the run status to `root/run_status`. `pages` names the catalog's page
    numbers if they are known. A page without a usable answer fails the run, and then no
    statistics are requested."""
    run_date = run_date or utc_now().date().isoformat()
    catalog = api.fetch_catalog_pages(spark, factory, run_date, f"{root}/captured/catalog_pages",
                                      max_attempts=page_attempts, pages=pages)
    items = I.read_catalog_items(catalog)
    ids = items.where(F.col("id").isNotNull()).select(F.col("id").alias("media_id"))
    stats = api.fetch_stats(ids, factory, run_date, f"{root}/captured/stats_responses",
                            max_attempts=stats_attempts)
    return ingest_run(spark, catalog, stats, run_date, f"{root}/raw", f"{root}/run_status")
