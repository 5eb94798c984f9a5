"""Live fetches from the media API into the captured-response tables.

Responses are landed first, one row per request (retries and failures included), in the
same shape as `catalog_pages` and `stats_responses`; ingest then works only from the landed
rows. A retried task or a re-evaluated plan therefore cannot change what a run saw, and the
run status is derived from data that can be inspected later.

A transport is a callable `(resource, params) -> (http_status, body)`; http_status is None
on a time-out. Returned None instead of a pair ends the attempts. Tasks build their own transport
from a picklable factory, so connections are opened on the executors and a credential stays
inside the factory, out of rows and plans.

The catalog can also be read by itself, as a data source with one partition for each page, or for
several pages of a very long catalog:

    spark.dataSource.register(catalog_source(factory))
    spark.read.format("media_catalog").option("runDate", "2024-03-08").option("pages", "1,2,3").load()
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from reelmetrics.functions.dates import validate_run_date
from reelmetrics.schemas import struct_of
from reelmetrics.tables import read_table

Transport = Callable[[str, dict], "tuple[int | None, str | None] | None"]
TransportFactory = Callable[[], Transport]

PAGES_SCHEMA = struct_of("page_id bigint, execution_date string, page_number int, "
                         "requested_at timestamp, http_status int, body string")
ANSWER_SCHEMA = StructType(PAGES_SCHEMA.fields[1:])  # as fetched, before landing numbers the rows
STATS_SCHEMA = struct_of("request_id bigint, execution_date string, media_id bigint, "
                         "requested_at timestamp, http_status int, body string")


MOST_PAGE_TASKS = 200  # each task opens a connection of its own


def http_transport(base_url: str, token: str, timeout: float = 30.0) -> Transport:
    """A transport over HTTPS with a bearer token; `resource` is a path under base_url."""
    def call(resource: str, params: dict):
        query = urllib.parse.urlencode(params)
        url = f"{base_url.rstrip('/')}/{resource}" + (f"?{query}" if query else "")
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (TimeoutError, urllib.error.URLError):
            return None, None
    return call


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON")


_DECODER = json.JSONDecoder(parse_constant=_no_constant)


def _usable(status: int | None, body: str | None, kind: type) -> bool:
    """HTTP 200 and a body that starts with a JSON value of this kind, which is what the later steps
    accept too."""
    if status != 200 or body is None:
        return False
    try:
        return isinstance(_DECODER.raw_decode(body.lstrip(" \t\r\n"))[0], kind)
    except (ValueError, RecursionError):
        return False


def _attempts(transport: Transport, resource: str, params: dict, kind: type,
              most: int) -> Iterator[tuple[dt.datetime, int | None, str | None]]:
    """Request until an answer is usable, at most `most` times; yields every answer with its time."""
    for _ in range(most):
        requested_at = dt.datetime.now(dt.timezone.utc)
        answer = transport(resource, params)
        if answer is None:
            return
        yield requested_at, *answer
        if _usable(*answer, kind):
            return


def _next_id(spark: SparkSession, path: str, column: str, schema) -> int:
    """The first request id of a new fetch: one past the largest id already landed at `path`
    (0 for a new table). Ids within a fetch come from monotonically_increasing_id, so they
    are unique without coordination between tasks."""
    current = read_table(spark, path, schema).agg(F.max(column)).first()[0]
    return 0 if current is None else int(current) + 1


class _CatalogReader(DataSourceReader):
    def __init__(self, options: dict, factory: TransportFactory):
        self.run_date = validate_run_date(options["runDate"])
        self.pages = [int(p) for p in options["pages"].split(",") if p.strip()]
        self.per_page = int(options.get("perPage", 100))
        self.max_attempts = int(options.get("maxAttempts", 3))
        self.resource = options.get("resource", "medias")
        self.factory = factory

    def partitions(self) -> list[InputPartition]:
        size = max(1, -(-len(self.pages) // MOST_PAGE_TASKS))
        return [InputPartition(self.pages[i:i + size]) for i in range(0, len(self.pages), size)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        transport = self.factory()
        for page in partition.value:
            params = {"page": page, "per_page": self.per_page}
            for answer in _attempts(transport, self.resource, params, list, self.max_attempts):
                yield self.run_date, page, *answer


def catalog_source(factory: TransportFactory) -> type[DataSource]:
    """The data source "media_catalog": one row for each request of a catalog page, failed ones
    included. Options: runDate, pages (numbers with commas between), and perPage, maxAttempts and
    resource if they differ from 100, 3 and "medias". Every evaluation asks the API anew, so store
    what it returns before using it twice."""
    class MediaCatalog(DataSource):
        @classmethod
        def name(cls) -> str:
            return "media_catalog"

        def schema(self) -> StructType:
            return ANSWER_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _CatalogReader(self.options, factory)

    return MediaCatalog


def fetch_catalog_pages(spark: SparkSession, factory: TransportFactory, run_date: str,
                        pages_path: str, pages_per_batch: int = 8, per_page: int = 100,
                        max_attempts: int = 3, resource: str = "medias",
                        pages: Sequence[int] | None = None) -> DataFrame:
    """Fetch the catalog pages of a run date into the captured table at `pages_path`.

    Each page is a task of its own (in a very long catalog, a few pages are) and is requested up to `max_attempts` times; every attempt is
    landed as a row. If the page numbers are known, `pages` names them. Otherwise pages are fetched
    a batch at a time until a batch holds an empty page or one without a usable answer; a short
    page can have others after it. Only that one number comes back to the driver per batch.
    Returns the landed rows of this fetch.
    """
    validate_run_date(run_date)
    spark.dataSource.register(catalog_source(factory))
    source = (spark.read.format("media_catalog").option("runDate", run_date).option("perPage", per_page)
              .option("maxAttempts", max_attempts).option("resource", resource))

    def land(numbers: Sequence[int]) -> DataFrame:
        base = _next_id(spark, pages_path, "page_id", PAGES_SCHEMA)
        answers = source.option("pages", ",".join(map(str, numbers))).load()
        (answers.withColumn("page_id", F.lit(base) + F.monotonically_increasing_id())
         .select(*PAGES_SCHEMA.names).write.mode("append").parquet(pages_path))
        return spark.read.schema(PAGES_SCHEMA).parquet(pages_path).where(F.col("page_id") >= base)

    fetch_base = _next_id(spark, pages_path, "page_id", PAGES_SCHEMA)
    if pages is not None:
        return land(pages)
    first = 1
    while True:
        landed = land(range(first, first + pages_per_batch))
        items = F.size(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"))
        per_page_items = landed.groupBy("page_number").agg(
            F.max(F.when(F.col("http_status") == 200, items)).alias("n"))
        smallest = per_page_items.agg(F.min(F.coalesce("n", F.lit(-1)))).first()[0]
        if smallest is None or smallest <= 0:
            break
        first += pages_per_batch
    return spark.read.schema(PAGES_SCHEMA).parquet(pages_path).where(
        (F.col("execution_date") == run_date) & (F.col("page_id") >= fetch_base))


def _stats_fetcher(factory: TransportFactory, run_date: str, max_attempts: int, resource: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = factory()
        for batch in batches:
            rows = [(0, run_date, media_id, *answer) for media_id in batch["media_id"].tolist()
                    for answer in _attempts(transport, f"{resource}/{media_id}/stats", {}, dict, max_attempts)]
            if rows:
                yield pd.DataFrame(rows, columns=STATS_SCHEMA.fieldNames())
    return fetch


def fetch_stats(ids: DataFrame, factory: TransportFactory, run_date: str, stats_path: str,
                partitions: int | None = None, max_attempts: int = 2,
                resource: str = "stats/medias") -> DataFrame:
    """Look up the statistics of every media id in `ids` (column media_id) into the captured
    table at `stats_path`, spread over `partitions` tasks (which caps the request rate),
    each requested until it is usable, at most `max_attempts` times. Returns the landed rows of this fetch."""
    validate_run_date(run_date)
    spark = ids.sparkSession
    base = _next_id(spark, stats_path, "request_id", STATS_SCHEMA)
    n = partitions or spark.sparkContext.defaultParallelism
    # In order of id, so that an API that stores neighbours together can answer from its cache.
    ordered = ids.select("media_id").distinct().repartitionByRange(n, "media_id").sortWithinPartitions("media_id")
    fetched = ordered.mapInPandas(
        _stats_fetcher(factory, run_date, max_attempts, resource), STATS_SCHEMA)
    fetched = fetched.withColumn("request_id", F.lit(base) + F.monotonically_increasing_id())
    fetched.write.mode("append").parquet(stats_path)
    return spark.read.schema(STATS_SCHEMA).parquet(stats_path).where(
        (F.col("execution_date") == run_date) & (F.col("request_id") >= base))
