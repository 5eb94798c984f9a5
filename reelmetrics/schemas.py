"""Declared schemas: the raw envelope, the curated tables and the run status record."""

from __future__ import annotations

from pyspark.sql import types as T

from reelmetrics.functions.json_values import BOOLEAN, INTEGER, NUMBER, OBJECT, STRING

# Raw envelope fields as (JSON path, flattened column, JSON kind), in column order.
# Stats fields keep their names; media_info.id/name/type and project.* are renamed.
ENVELOPE_FIELDS = [
    ("$.media_id", "media_id", INTEGER),
    ("$.name", "name", STRING),
    ("$.media_info.id", "info_id", INTEGER),
    ("$.media_info.hashed_id", "hashed_id", STRING),
    ("$.media_info.name", "info_name", STRING),
    ("$.media_info.description", "description", STRING),
    ("$.media_info.type", "media_type", STRING),
    ("$.media_info.status", "status", STRING),
    ("$.media_info.archived", "archived", BOOLEAN),
    ("$.media_info.duration", "duration", NUMBER),
    ("$.media_info.created", "created", STRING),
    ("$.media_info.updated", "updated", STRING),
    ("$.media_info.project.id", "project_id", INTEGER),
    ("$.media_info.project.name", "project_name", STRING),
    ("$.media_info.project.hashed_id", "project_hashed_id", STRING),
    ("$.stats.load_count", "load_count", INTEGER),
    ("$.stats.play_count", "play_count", INTEGER),
    ("$.stats.play_rate", "play_rate", NUMBER),
    ("$.stats.hours_watched", "hours_watched", NUMBER),
    ("$.stats.engagement", "engagement", NUMBER),
    ("$.stats.visitors", "visitors", INTEGER),
    ("$.ingestion_timestamp", "ingestion_timestamp", STRING),
]

# Declared keys per object level, with the JSON kind each must hold: the envelope, its
# media_info object, the nested project object and the stats object.
DECLARED_KEYS = {
    "": {"media_id": INTEGER, "name": STRING, "media_info": OBJECT, "stats": OBJECT,
         "ingestion_timestamp": STRING},
    "media_info": {"id": INTEGER, "name": STRING, "hashed_id": STRING, "description": STRING,
                   "type": STRING, "status": STRING, "archived": BOOLEAN, "duration": NUMBER,
                   "created": STRING, "updated": STRING, "project": OBJECT},
    "media_info.project": {"id": INTEGER, "name": STRING, "hashed_id": STRING},
    "stats": {"load_count": INTEGER, "play_count": INTEGER, "play_rate": NUMBER,
              "hours_watched": NUMBER, "engagement": NUMBER, "visitors": INTEGER},
}

# Statistics object fields, shared by the raw envelope and the captured API responses.
STATS_FIELDS = [
    ("load_count", INTEGER), ("play_count", INTEGER), ("play_rate", NUMBER),
    ("hours_watched", NUMBER), ("engagement", NUMBER), ("visitors", INTEGER),
]

# Catalog item fields as (JSON path inside the item, column, kind).
CATALOG_FIELDS = [
    ("$.id", "id", INTEGER),
    ("$.name", "name", STRING),
    ("$.hashed_id", "hashed_id", STRING),
    ("$.description", "description", STRING),
    ("$.type", "media_type", STRING),
    ("$.status", "status", STRING),
    ("$.archived", "archived", BOOLEAN),
    ("$.duration", "duration", NUMBER),
    ("$.created", "created", STRING),
    ("$.updated", "updated", STRING),
    ("$.project.id", "project_id", INTEGER),
    ("$.project.name", "project_name", STRING),
    ("$.project.hashed_id", "project_hashed_id", STRING),
]

RAW_ZONE_COLUMNS = (["execution_date", "object_key", "line_number", "last_modified"]
                    + [c for _, c, _ in ENVELOPE_FIELDS] + ["ingestion_ts"])

DIM_MEDIA_SCHEMA = T.StructType([
    T.StructField("media_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("hashed_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
    T.StructField("execution_date", T.StringType()),
])

# Catalog fields that the dimension has from some run date on, next to those above.
EXTENDED_DIM_MEDIA_SCHEMA = T.StructType([
    *DIM_MEDIA_SCHEMA.fields,
    T.StructField("section", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("embed_code", T.StringType()),
])

FACT_ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("media_id", T.LongType()),
    T.StructField("media_name", T.StringType()),
    T.StructField("page_loads", T.LongType()),
    T.StructField("plays", T.LongType()),
    T.StructField("play_rate", T.DoubleType()),
    T.StructField("hours_watched", T.DoubleType()),
    T.StructField("engagement_pct", T.DoubleType()),
    T.StructField("unique_visitors", T.LongType()),
    T.StructField("load_timestamp", T.TimestampType()),
    T.StructField("execution_date", T.StringType()),
])

DIM_MEDIA_COLUMNS = [f.name for f in DIM_MEDIA_SCHEMA.fields]
FACT_ENGAGEMENT_COLUMNS = [f.name for f in FACT_ENGAGEMENT_SCHEMA.fields]

RUN_STATUS_SCHEMA = T.StructType([
    T.StructField("execution_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("media_processed", T.LongType()),
    T.StructField("records_ingested", T.LongType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
])

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType()}


def struct_of(spec: str) -> T.StructType:
    """A flat StructType from 'name type, name type, ...' without needing a session."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)
