"""Health and drift checks over the raw zone listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions import json_values as J
from reelmetrics.schemas import DECLARED_KEYS
from reelmetrics.sources import raw_zone as RZ

# Columns two copies of one (execution_date, media_id) may differ in without disagreeing.
COPY_METADATA = {"object_key", "line_number", "last_modified", "ingestion_timestamp",
                 "ingestion_ts"}


def raw_zone_inventory(listing: DataFrame) -> DataFrame:
    """Per run date: objects, bytes, JSON Lines objects, documents, valid and rejected
    envelopes, distinct media and duplicate envelopes."""
    # Objects whose key names no run date belong to none.
    listing = listing.where(RZ.execution_date_of(F.col("object_key")).isNotNull())
    objs = listing.select("object_key", "size_bytes").dropDuplicates(["object_key"]).withColumn(
        "execution_date", RZ.execution_date_of(F.col("object_key")))
    per_object = objs.groupBy("execution_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(~F.col("object_key").endswith(RZ.DOCUMENT_SUFFIX)).cast("bigint")
        .alias("line_objects"))
    parsed = RZ.parse_documents(RZ.documents(RZ.scan_objects(listing)))
    valid = F.col("reason").isNull()
    per_doc = RZ.each_document_once(parsed.select(
        "execution_date", *RZ.DOCUMENT_KEY, "reason",
        F.when(valid, J.field(F.col("js"), "$.media_id", J.INTEGER)).alias("media_id"),
    )).groupBy("execution_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("valid_envelopes"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_documents"),
        F.count_distinct("media_id").cast("bigint").alias("distinct_media"))
    out = per_object.join(per_doc, "execution_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "execution_date", "objects", "bytes", "line_objects",
        F.coalesce("documents", zero).alias("documents"),
        F.coalesce("valid_envelopes", zero).alias("valid_envelopes"),
        F.coalesce("rejected_documents", zero).alias("rejected_documents"),
        F.coalesce("distinct_media", zero).alias("distinct_media"),
        (F.coalesce("valid_envelopes", zero) - F.coalesce("distinct_media", zero))
        .alias("duplicate_envelopes"))


def raw_zone_duplicates(rows: DataFrame) -> DataFrame:
    """(execution_date, media_id) pairs with more than one raw-zone row: how many copies,
    which one wins, the ingestion time span and whether the copies disagree.

    `rows` are read_raw_zone rows (objects read once). Disagreement compares a canonical
    JSON text of the remaining columns (nulls written out), so null equals null.
    """
    compared = [c for c in rows.columns if c not in COPY_METADATA
                and c not in ("execution_date", "media_id")]
    sig = F.sha2(F.to_json(F.struct(*compared), {"ignoreNullFields": "false"}), 256)
    order_key = F.struct(
        F.col("ingestion_ts"), F.col("last_modified"), F.col("object_key"), F.col("line_number"))
    g = rows.select("execution_date", "media_id", "ingestion_ts", sig.alias("_sig"),
                    order_key.alias("_k")).groupBy("execution_date", "media_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.max("_k").alias("_kept"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
        (F.min("_sig") != F.max("_sig")).alias("differing"))
    return g.where(F.col("copies") > 1).select(
        "execution_date", "media_id", "copies",
        F.col("_kept.object_key").alias("kept_object_key"),
        F.col("_kept.line_number").alias("kept_line_number"),
        "first_ingestion_ts", "last_ingestion_ts", "differing")


def late_landed_objects(listing: DataFrame) -> DataFrame:
    """Objects written after their run date ended (UTC calendar dates), with days late and
    the number of valid envelopes they carry. Only late objects are parsed."""
    date = RZ.execution_date_of(F.col("object_key"))
    days_late = F.datediff(F.to_date("last_modified"), F.try_to_date(date)).cast("int")
    late = listing.where(days_late > 0)
    valid_line = F.when(F.col("reason").isNull(), F.col("line_number"))
    counts = (RZ.parse_documents(RZ.documents(late)).groupBy("object_key")
              .agg(F.count_distinct(valid_line).cast("bigint").alias("envelopes")))
    objs = late.select("object_key", date.alias("execution_date"), "last_modified",
                       days_late.alias("days_late")).dropDuplicates(["object_key"])
    return objs.join(counts, "object_key", "left").select(
        "object_key", "execution_date", "last_modified", "days_late",
        F.coalesce("envelopes", F.lit(0).cast("bigint")).alias("envelopes"))


def _level_value(js, level: str):
    return js if level == "" else J.member(js, "$." + level)


def _prefixed(names, prefix: str):
    return F.transform(names, lambda k: F.concat(F.lit(prefix), k))


def schema_drift_fields(parsed_valid: DataFrame) -> DataFrame:
    """Undeclared keys per run date at the envelope, media_info, project and stats levels,
    with the number of documents carrying each. `parsed_valid` holds one row per valid
    document with its parsed `js`; repeated listings of an object count once."""
    js = F.col("js")
    found = []
    for level, declared in DECLARED_KEYS.items():
        keys = J.object_keys(_level_value(js, level))
        extra = F.array_except(keys, F.array(*[F.lit(k) for k in sorted(declared)]))
        found.append(_prefixed(extra, "" if level == "" else level + "."))
    fields = F.flatten(F.array(*[F.coalesce(f, F.array().cast("array<string>")) for f in found]))
    return (RZ.each_document_once(parsed_valid.select("execution_date", *RZ.DOCUMENT_KEY,
                                                      fields.alias("fields")))
            .select("execution_date", F.explode("fields").alias("field"))
            .groupBy("execution_date", "field")
            .agg(F.count(F.lit(1)).cast("bigint").alias("documents")))


def raw_type_mismatches(parsed: DataFrame) -> DataFrame:
    """Declared fields holding a value of the wrong JSON type, per run date and field, over
    every document that parses as a JSON object (quarantined ones included)."""
    js = F.col("js")
    flags = []
    for level, declared in DECLARED_KEYS.items():
        prefix = "" if level == "" else level + "."
        for key, kind in declared.items():
            path = "$." + prefix + key
            flags.append(F.when(J.has_wrong_type(J.member(js, path), kind), F.lit(prefix + key)))
    objects = parsed.where(js.isNotNull() & J.is_object(js))
    return (RZ.each_document_once(objects.select("execution_date", *RZ.DOCUMENT_KEY, F.array_compact(
        F.array(*flags)).alias("fields")))
            .select("execution_date", F.explode("fields").alias("field"))
            .groupBy("execution_date", "field")
            .agg(F.count(F.lit(1)).cast("bigint").alias("documents")))


def log_vs_raw_reconciliation(log: DataFrame, envelopes: DataFrame, listing: DataFrame) -> DataFrame:
    """Media the ingest log says it processed versus media with a valid envelope, per run
    date, for dates present in both the log and the raw zone; one row per mismatch."""
    logged = (log.where((F.col("level") == "INFO") & F.col("message").startswith("Processing: ")
                        & F.col("media_id").isNotNull())
              .select("execution_date", "media_id").distinct()
              .withColumn("in_log", F.lit(True)))
    landed = (envelopes.select("execution_date", "media_id").distinct()
              .withColumn("in_raw", F.lit(True)))
    log_dates = log.select("execution_date").distinct()
    raw_dates = (listing.select(RZ.execution_date_of(F.col("object_key")).alias("execution_date"))
                 .distinct())
    dates = log_dates.join(raw_dates, "execution_date", "inner")
    both = logged.join(landed, ["execution_date", "media_id"], "full_outer")
    out = both.join(dates, "execution_date", "left_semi")
    return out.where(F.col("in_log").isNull() | F.col("in_raw").isNull()).select(
        "execution_date", "media_id",
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        F.coalesce("in_raw", F.lit(False)).alias("in_raw"))


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected documents per run date and reason, with their objects and total size."""
    return rejected.groupBy("execution_date", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_distinct("object_key").cast("bigint").alias("objects"),
        F.coalesce(F.sum("size_chars"), F.lit(0)).cast("bigint").alias("chars"))
