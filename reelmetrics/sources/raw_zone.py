"""The raw zone: landed JSON envelopes, partitioned by run date in the object key.

A raw-zone listing has one row per listed object: object_key, last_modified, size_bytes,
etag and body (the JSON text as written). Keys look like
`raw/execution_date=YYYY-MM-DD/...`; the run date exists only in the key. Two layouts
coexist: `.../media_id=<id>/data.json` holds one envelope indented over many lines, and
any other key (JSON Lines) holds one compact envelope per line.

Parsing is narrow (no shuffle): each object becomes its documents, each document is parsed
once to VARIANT and either yields a typed envelope row or a quarantine row with a reason. A
listing may repeat objects. Their documents are told apart by object key and line number after
parsing, so that no body is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions import json_values as J
from reelmetrics.schemas import ENVELOPE_FIELDS, RAW_ZONE_COLUMNS

LISTING_COLUMNS = ["object_key", "last_modified", "size_bytes", "etag", "body"]
DOCUMENT_SUFFIX = ".json"
REASON_UNPARSEABLE = "unparseable"
REASON_MISSING_ID = "missing_media_id"


def execution_date_of(object_key: Column) -> Column:
    """The text between 'execution_date=' and the next '/' of an object key."""
    d = F.regexp_extract(object_key, r"execution_date=([^/]*)/", 1)
    return F.when(d != "", d)


def list_raw_zone_files(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """List one or more landed raw-zone folders in the listing shape, one row per file.

    The object key is the file path; last_modified and size come from file metadata and
    the etag is the MD5 of the body, as object stores report it for single-part writes.
    """
    df = (spark.read.option("recursiveFileLookup", True)
          .text(root, wholetext=True).select("value", "_metadata"))
    return df.select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("last_modified"),
        F.col("_metadata.file_size").cast("bigint").alias("size_bytes"),
        F.md5(F.col("value").cast("binary")).alias("etag"),
        F.col("value").alias("body"),
    )


def restrict_to_dates(listing: DataFrame, run_dates: Sequence[str] | None) -> DataFrame:
    """Keep the objects of some run dates (None: all). In a zone stored by run date only their
    partitions are read. Otherwise the substring test reaches the Parquet scan as a pushed
    filter; the exact test on the extracted date follows."""
    if run_dates is None:
        return listing
    if "execution_date" in listing.columns:
        return listing.where(F.col("execution_date").isin(*run_dates))
    named = [F.col("object_key").contains(f"execution_date={d}/") for d in run_dates]
    return (listing.where(reduce(or_, named, F.lit(False)))
            .where(execution_date_of(F.col("object_key")).isin(*run_dates)))


def restrict_to_date(listing: DataFrame, run_date: str | None) -> DataFrame:
    """Keep the objects of one run date (None: all)."""
    return restrict_to_dates(listing, None if run_date is None else [run_date])


PARSE_PARTITIONS = "reelmetrics.parsePartitions"


def scan_objects(listing: DataFrame, run_date: str | None = None,
                 parse_partitions: int | None = None) -> DataFrame:
    """Objects to parse: those of one run date (or all), as often as they are listed.

    Parsing runs in the tasks of the scan. For a listing stored in fewer row groups than there
    are cores, `parse_partitions`, or the session setting reelmetrics.parsePartitions, names a
    number of partitions to deal the objects to first.
    """
    selected = restrict_to_date(listing, run_date)
    parts = parse_partitions or listing.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return selected.repartition(int(parts)) if parts else selected


DOCUMENT_KEY = ["object_key", "line_number"]


def each_document_once(df: DataFrame) -> DataFrame:
    """Drop the repeats that objects listed more than once cause. Use it on small columns, after
    the text and the parsed value of the documents are gone."""
    return df.dropDuplicates(DOCUMENT_KEY)


def documents(listing: DataFrame) -> DataFrame:
    """Split objects into documents: execution_date, object_key, line_number,
    last_modified, doc (text).

    A '.json' key is one document (its whole body, blank or not); any other key holds one
    document per non-blank line, numbered by its 1-based line index.
    """
    key = F.col("object_key")
    whole = key.endswith(DOCUMENT_SUFFIX)
    lines = F.when(whole, F.array(F.col("body"))).otherwise(F.split(F.col("body"), "\n"))
    exploded = listing.select(
        execution_date_of(key).alias("execution_date"), key.alias("object_key"),
        "last_modified", whole.alias("_whole"),
        F.posexplode(lines).alias("_pos", "doc"))
    kept = exploded.where(F.col("_whole") | ~F.col("doc").rlike(r"^\s*$"))
    return kept.select(
        "execution_date", "object_key", (F.col("_pos") + 1).cast("int").alias("line_number"),
        "last_modified", "doc")


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add the parsed document (`js`, VARIANT) and the rejection `reason` (null if valid)."""
    js = J.parse(F.col("doc"))
    parsed = docs.withColumn("js", js)
    reason = (F.when(F.col("js").isNull() | ~J.is_object(F.col("js")), F.lit(REASON_UNPARSEABLE))
              .when(~F.coalesce(J.is_integer(J.member(F.col("js"), "$.media_id")), F.lit(False)),
                    F.lit(REASON_MISSING_ID)))
    return parsed.withColumn("reason", reason)


def envelope_columns(js: Column) -> list[Column]:
    """Typed, flattened envelope fields of a parsed document, in declared order."""
    cols = [J.field(js, path, kind).alias(name) for path, name, kind in ENVELOPE_FIELDS]
    # Text without a date would be read as a time of today.
    text = J.field(js, "$.ingestion_timestamp", J.STRING)
    cols.append(F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(text))
                .alias("ingestion_ts"))
    return cols


def envelopes(parsed: DataFrame) -> DataFrame:
    """Valid documents as typed envelope rows (read_raw_zone columns); repeats kept."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.select("execution_date", "object_key", "line_number", "last_modified",
                        *envelope_columns(F.col("js")))


def typed_as_listed(listing: DataFrame, run_date: str | None = None,
                    more: Callable[[Column], list[Column]] = lambda js: []) -> DataFrame:
    """Every document as often as its object is listed, without its text: execution_date, object_key,
    line_number, last_modified, reason (of the rejection, or null), size_chars and the envelope's
    fields. `more` adds columns made from the parsed document. Nothing is shuffled: repeats
    change neither the newest envelopes nor `rejected_rows`."""
    parsed = parse_documents(documents(scan_objects(listing, run_date)))
    return parsed.select(
        "execution_date", *DOCUMENT_KEY, "last_modified", "reason",
        F.char_length("doc").cast("bigint").alias("size_chars"),
        *envelope_columns(F.col("js")), *more(F.col("js")))


def typed_documents(listing: DataFrame, run_date: str | None = None,
                    more: Callable[[Column], list[Column]] = lambda js: []) -> DataFrame:
    """Every document once, with the columns of `typed_as_listed`."""
    return each_document_once(typed_as_listed(listing, run_date, more))


def valid_rows(typed: DataFrame) -> DataFrame:
    """The valid envelopes among typed documents."""
    return typed.where(F.col("reason").isNull()).drop("reason", "size_chars")


def rejected_rows(typed: DataFrame) -> DataFrame:
    """The rejected ones, each once: execution_date, object_key, line_number, reason, size_chars
    (length in characters)."""
    return each_document_once(typed.where(F.col("reason").isNotNull()).select(
        "execution_date", *DOCUMENT_KEY, "reason", "size_chars"))


def read_raw_zone(listing: DataFrame, run_date: str | None = None, listed_once: bool = False) -> DataFrame:
    """One typed row per valid envelope, keyed by (object_key, line_number).

    Repeated listings of an object are read once; a listing known to have none, such as one of
    files, needs no shuffle (`listed_once`). Rejected documents are left out here and reported by
    `quarantine`.
    """
    parsed = parse_documents(documents(scan_objects(listing, run_date)))
    rows = envelopes(parsed).select(*RAW_ZONE_COLUMNS)
    return rows if listed_once else each_document_once(rows)


def quarantine(listing: DataFrame, run_date: str | None = None) -> DataFrame:
    """One row per rejected document, see `rejected_rows`."""
    parsed = parse_documents(documents(scan_objects(listing, run_date)))
    return rejected_rows(parsed.withColumn("size_chars", F.char_length("doc").cast("bigint")))


def write_by_date(rows: DataFrame, path: str) -> None:
    """Store rows, such as rejected documents, by run date; rewriting a date replaces only that date."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("execution_date").parquet(path))


# Envelopes per landed JSON Lines object. Objects are read back whole (to number their
# lines), so their size is bounded: about 100 MB at 1 KB per envelope.
MAX_ENVELOPES_PER_OBJECT = 100_000


def _lines(envelopes: DataFrame) -> DataFrameWriter:
    return (envelopes.select("execution_date", F.col("envelope").alias("value")).write
            .option("maxRecordsPerFile", MAX_ENVELOPES_PER_OBJECT).partitionBy("execution_date"))


def write_raw_zone(envelopes: DataFrame, root: str) -> None:
    """Land envelopes as JSON Lines objects under `root/execution_date=D/`.

    `envelopes` has execution_date and envelope (one-line JSON text). Writes append new
    objects and never delete: a rerun's envelopes sit next to the earlier ones and win by
    their newer ingestion time when read.
    """
    _lines(envelopes).mode("append").text(root)


def replace_raw_zone(envelopes: DataFrame, root: str, run_dates: Sequence[str]) -> None:
    """Land the envelopes of some run dates in place of what `root` holds for them. A date without
    any keeps an empty object."""
    missing = envelopes.sparkSession.createDataFrame([(d, "") for d in run_dates],
                                                     "execution_date string, envelope string")
    rows = envelopes.select("execution_date", "envelope").unionByName(missing)
    (_lines(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root))


def one_line(doc: Column) -> Column:
    """A JSON document on one line. Line breaks can only occur between tokens of valid
    JSON (inside strings they are escaped), so replacing them keeps the content."""
    return F.regexp_replace(doc, r"[\r\n]+", " ")
