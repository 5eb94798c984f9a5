"""Small inputs built by the tests. All names, ids and texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

LISTING_SCHEMA = ("object_key string, last_modified timestamp, size_bytes bigint, etag string, "
                  "body string")


def envelope(media_id, name="Intro", plays=100, visitors=80, engagement=0.5, hours=2.0,
             loads=200, ingested="2024-03-08T02:00:00.000000", project=(7, "Launch"),
             created="2024-01-01T00:00:00+00:00", status="ready", extra=None, stats=None,
             description="A short clip.", media_type="Video"):
    info = {"id": media_id, "name": name, "hashed_id": f"h{media_id}", "description": description,
            "type": media_type, "status": status, "archived": False, "duration": 60.5,
            "created": created, "updated": created,
            "project": None if project is None else
            {"id": project[0], "name": project[1], "hashed_id": f"p{project[0]}"}}
    if extra:
        info.update(extra)
    if stats is None:
        stats = {"load_count": loads, "play_count": plays,
                 "play_rate": None if plays is None else plays / loads,
                 "hours_watched": hours, "engagement": engagement, "visitors": visitors}
    return {"media_id": media_id, "name": name, "media_info": info, "stats": stats,
            "ingestion_timestamp": ingested}


def document_object(date, doc, modified=None, key=None):
    """One indented document under execution_date=<date>/media_id=<id>/data.json."""
    body = doc if isinstance(doc, str) else json.dumps(doc, indent=2)
    mid = doc.get("media_id", "unknown") if isinstance(doc, dict) else "unknown"
    key = key or f"raw/execution_date={date}/media_id={mid}/data.json"
    return (key, modified or dt.datetime.fromisoformat(f"{date} 03:00:00"),
            len(body.encode()), "e", body)


def lines_object(date, docs, name="batch-000.jsonl", modified=None):
    body = "".join((d if isinstance(d, str) else json.dumps(d)) + "\n" for d in docs)
    return (f"raw/execution_date={date}/{name}",
            modified or dt.datetime.fromisoformat(f"{date} 03:00:00"), len(body.encode()), "e",
            body)


def listing(spark, objects):
    return spark.createDataFrame(objects, LISTING_SCHEMA)
