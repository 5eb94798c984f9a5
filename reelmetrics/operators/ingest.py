"""Ingest from captured API responses: catalog pages, statistics lookups and envelopes.

Captured responses are tables with one row per request. Retries, repeated fetches and
failures are all present; each operator picks the usable response per request target
(latest requested, ties to the greater request id) with windows or grouped aggregates,
so the choice never depends on row order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions import json_values as J
from reelmetrics.operators.dedup import keep_first
from reelmetrics.schemas import CATALOG_FIELDS, STATS_FIELDS
from reelmetrics.sources.raw_zone import one_line

PROCESSING_ERROR = "Processing error: "
FETCH_FAILED = "Media fetch failed: "


# --- catalog -------------------------------------------------------------------------


def catalog_responses(pages: DataFrame) -> DataFrame:
    """Each catalog request with its parsed body and whether it is usable (HTTP 200 and a
    JSON array)."""
    js = J.parse(F.col("body"))
    usable = (F.col("http_status") == 200) & F.coalesce(J.is_array(js), F.lit(False))
    return pages.select("page_id", "execution_date", "page_number", "requested_at",
                        "http_status", "body", js.alias("js"), F.coalesce(usable, F.lit(False))
                        .alias("usable"))


def chosen_catalog_pages(responses: DataFrame) -> DataFrame:
    """The chosen response per (execution_date, page_number): the latest-requested usable
    one, ties to the greater page_id."""
    return keep_first(responses.where(F.col("usable")), ["execution_date", "page_number"],
                      [F.col("requested_at").desc(), F.col("page_id").desc()])


def catalog_date_outcomes(responses: DataFrame) -> DataFrame:
    """Per run date: ok when every page asked for has a usable response, and the first
    page (by number) without one."""
    per_page = responses.groupBy("execution_date", "page_number").agg(
        F.max(F.col("usable").cast("int")).alias("_ok"))
    return per_page.groupBy("execution_date").agg(
        (F.min("_ok") == 1).alias("ok"),
        F.min(F.when(F.col("_ok") == 0, F.col("page_number"))).alias("failed_page"))


def read_catalog_items(pages: DataFrame) -> DataFrame:
    """One typed row per catalog item occurrence of every run date whose pages all have a
    usable response; `item_text` keeps the whole object as it was received, unknown fields and
    the form of its numbers included."""
    responses = catalog_responses(pages)
    ok_dates = catalog_date_outcomes(responses).where(F.col("ok")).select("execution_date")
    # Pages move as text and are parsed again there: the parsed ones would more than double what moves.
    pages_to_move = responses.drop("js", "http_status")
    # One row per run date. A shuffle by date would bring a date's whole catalog into one task.
    chosen = chosen_catalog_pages(pages_to_move).join(F.broadcast(ok_dates), "execution_date", "left_semi")
    both = chosen.select("execution_date", "page_number",
                         F.try_variant_get(J.parse(F.col("body")), "$", "array<variant>").alias("item"),
                         F.from_json("body", "array<string>").alias("item_text"))
    items = (both.select("execution_date", "page_number", F.posexplode(
        F.arrays_zip("item", "item_text")).alias("position", "both"))
        .select("execution_date", "page_number", "position", "both.*")
        .where(J.is_object(F.col("item"))))
    it = F.col("item")
    return items.select(
        "execution_date", "page_number", F.col("position").cast("int").alias("position"),
        J.field(it, "$.id", J.INTEGER).alias("id"),
        J.field(it, "$.name", J.STRING).alias("name"),
        J.member(it, "$.name").isNotNull().alias("name_present"),
        *[J.field(it, path, kind).alias(col) for path, col, kind in CATALOG_FIELDS[2:]],
        "item_text")


def catalog_page_health(pages: DataFrame) -> DataFrame:
    """Per (execution_date, page_number): attempts, failed attempts, usable, the chosen
    response's item count and whether the page was retried."""
    responses = catalog_responses(pages)
    count_items = F.size(F.try_variant_get(F.col("js"), "$", "array<variant>"))
    order = F.when(F.col("usable"), F.struct(F.col("requested_at"), F.col("page_id")))
    g = responses.groupBy("execution_date", "page_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(~F.col("usable")).cast("bigint").alias("failed_attempts"),
        F.max(F.col("usable")).alias("usable"),
        F.max_by(count_items, order).alias("_items"))
    return g.select("execution_date", "page_number", "attempts", "failed_attempts", "usable",
                    F.when(F.col("usable"), F.col("_items")).cast("bigint").alias("items"),
                    (F.col("attempts") > 1).alias("retried"))


def default_media_identity(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ingest identity of each catalog item: media_id, and a name that is 'unknown'
    only when the name key is absent (an explicit null stays null). Columns named in `keep` are
    carried along."""
    return items.select(
        "execution_date", "page_number", "position", F.col("id").alias("media_id"),
        F.when(~F.col("name_present"), F.lit("unknown")).otherwise(F.col("name")).alias("name"),
        F.col("id").isNotNull().alias("usable"), *keep)


# --- statistics ----------------------------------------------------------------------


def stats_lookups(responses: DataFrame) -> DataFrame:
    """Per (execution_date, media_id): request count, the chosen HTTP-200 body (latest
    requested, ties to greater request_id), whether every request timed out, the status of
    the latest request that has one, and the status of the latest request overall."""
    when200 = F.when(F.col("http_status") == 200, F.struct("requested_at", "request_id"))
    with_status = F.when(F.col("http_status").isNotNull(), F.struct("requested_at", "request_id"))
    latest = F.struct("requested_at", "request_id")
    g = responses.groupBy("execution_date", "media_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max_by("body", when200).alias("chosen_body"),
        F.max(F.col("http_status") == 200).alias("has_200"),
        (F.count("http_status") == 0).alias("all_timeout"),
        F.max_by("http_status", with_status).alias("last_known_status"),
        F.max_by(F.struct(F.col("http_status").alias("s")), latest).alias("_latest"))
    js = J.parse(F.col("chosen_body"))
    ok = F.coalesce(F.col("has_200") & J.is_object(js), F.lit(False))
    return g.select(
        "execution_date", "media_id", "attempts", F.coalesce("has_200", F.lit(False))
        .alias("has_200"), "all_timeout", "last_known_status",
        F.col("_latest.s").alias("latest_status"), ok.alias("lookup_ok"),
        F.when(ok, js).alias("stats"), F.when(ok, F.col("chosen_body")).alias("stats_text"))


def stats_measures(stats) -> list:
    return [J.field(stats, "$." + name, kind).alias(name) for name, kind in STATS_FIELDS]


def parse_stats_responses(responses: DataFrame) -> DataFrame:
    """One typed statistics row per (execution_date, media_id); null measures where the
    lookup failed or the value has the wrong JSON type. Never filled with zero."""
    s = stats_lookups(responses)
    return s.select("execution_date", "media_id", "lookup_ok", *stats_measures(F.col("stats")))


def stats_lookup_failures(responses: DataFrame) -> DataFrame:
    """Lookups that gave no usable measures, with the reason and the number of attempts."""
    s = stats_lookups(responses)
    measures = stats_measures(F.col("stats"))
    s = s.select("*", *measures)
    all_null = ~F.greatest(*[F.col(n).isNotNull() for n, _ in STATS_FIELDS])
    reason = (F.when(F.col("lookup_ok"), F.lit("empty"))
              .when(F.col("has_200"), F.lit("unparseable"))
              .when(F.col("all_timeout"), F.lit("timeout"))
              .otherwise(F.concat(F.lit("http_"), F.col("last_known_status").cast("string"))))
    return s.where(all_null).select("execution_date", "media_id", reason.alias("reason"),
                                    "attempts")


def orphan_stats_requests(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Statistics requests for media absent from the same run date's catalog items."""
    s = stats_lookups(responses)
    ids = items.select("execution_date", F.col("id").alias("media_id")).where(
        F.col("media_id").isNotNull()).distinct()
    return s.join(ids, ["execution_date", "media_id"], "left_anti").select(
        "execution_date", "media_id", F.col("attempts").alias("requests"),
        F.col("latest_status").alias("last_status"))


# --- envelopes -----------------------------------------------------------------------


def landing_items(identities_with_items: DataFrame) -> DataFrame:
    """Usable items, one per media_id and date: a later (page_number, position) replaces an
    earlier one, as a later write replaces an object."""
    usable = identities_with_items.where(F.col("usable"))
    return keep_first(usable, ["execution_date", "media_id"],
                      [F.col("page_number").desc(), F.col("position").desc()])


def build_envelopes(items: DataFrame, lookups: DataFrame, ingested_at: str) -> DataFrame:
    """Join items to their statistics (left: a failed lookup keeps the item with `{}`) and
    build each envelope's JSON text. The catalog object and the statistics go in as they were
    received, so 5.0 stays 5.0 and long integers keep their digits."""
    j = items.join(lookups.select("execution_date", "media_id", "stats_text"),
                   ["execution_date", "media_id"], "left")
    identity = F.to_json(F.struct("media_id", "name"), {"ignoreNullFields": "false"})
    envelope = F.concat(
        F.left(identity, F.char_length(identity) - 1),
        F.lit(',"media_info":'), one_line(F.col("item_text")),
        F.lit(',"stats":'), F.coalesce(one_line(F.col("stats_text")), F.lit("{}")),
        F.lit(f',"ingestion_timestamp":{json.dumps(ingested_at)}}}'))
    return j.select("execution_date", "media_id", "name", "page_number", "position",
                    envelope.alias("envelope"))


def rejected_items(identities: DataFrame) -> DataFrame:
    """Item occurrences without a usable id, with their processing error text."""
    return identities.where(~F.col("usable")).select(
        "execution_date", "page_number", "position",
        F.format_string(PROCESSING_ERROR + "catalog item at page %d position %d has no usable id",
                        F.col("page_number"), F.col("position")).alias("error"))
