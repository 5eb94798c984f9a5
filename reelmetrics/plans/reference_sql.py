"""Reference SQL (DuckDB dialect) stating what the queries return, over the input tables
registered as views under their names. Tests run each statement in DuckDB and compare it
with the Spark query. The fragments below are CTEs composed into whole statements."""

from __future__ import annotations

from reelmetrics.schemas import (CATALOG_FIELDS, DECLARED_KEYS, DIM_MEDIA_COLUMNS,
                                 ENVELOPE_FIELDS, FACT_ENGAGEMENT_COLUMNS)

# Documents of the raw zone: objects read once; a '.json' key is one document, any other
# key one document per non-blank line with its 1-based line index.
RAW_DOCUMENTS = r"""
objects AS (
  SELECT object_key, any_value(last_modified) AS last_modified, any_value(size_bytes) AS size_bytes,
         any_value(body) AS body
  FROM raw_objects GROUP BY object_key
),
documents AS (
  SELECT NULLIF(regexp_extract(object_key, 'execution_date=([^/]*)/', 1), '') AS execution_date,
         object_key, 1 AS line_number, last_modified, body AS doc
  FROM objects WHERE suffix(object_key, '.json')
  UNION ALL
  SELECT NULLIF(regexp_extract(object_key, 'execution_date=([^/]*)/', 1), '') AS execution_date,
         object_key, CAST(l.i AS INTEGER) AS line_number, last_modified, l.line AS doc
  FROM objects,
       LATERAL (SELECT unnest(string_split(body, chr(10))) AS line,
                       generate_subscripts(string_split(body, chr(10)), 1) AS i) l
  WHERE NOT suffix(object_key, '.json') AND NOT regexp_matches(l.line, '^\s*$')
),
parsed AS (
  SELECT *, CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS js FROM documents
),
classified AS (
  SELECT *,
    CASE WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'unparseable'
         WHEN coalesce(json_type(js, '$.media_id') NOT IN ('BIGINT', 'UBIGINT'), true)
           THEN 'missing_media_id' END AS reason
  FROM parsed
)"""


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(js, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(js, '{path}') AS BIGINT) END")


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(js, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(js, '{path}') AS DOUBLE) END")


def _str(path: str) -> str:
    return f"CASE WHEN json_type(js, '{path}') = 'VARCHAR' THEN json_extract_string(js, '{path}') END"


def _bool(path: str) -> str:
    return (f"CASE WHEN json_type(js, '{path}') = 'BOOLEAN' "
            f"THEN CAST(json_extract_string(js, '{path}') AS BOOLEAN) END")


_KIND = {"integer": _int, "number": _num, "string": _str, "boolean": _bool}


def _envelope_select() -> str:
    cols = [f"{_KIND[kind](path)} AS {name}" for path, name, kind in ENVELOPE_FIELDS]
    return ",\n    ".join(cols)


RAW_ENVELOPES = RAW_DOCUMENTS + f""",
envelopes AS (
  SELECT execution_date, object_key, line_number, CAST(last_modified AS TIMESTAMP) AS last_modified,
    {_envelope_select()},
    TRY_CAST(json_extract_string(js, '$.ingestion_timestamp') AS TIMESTAMP) AS ingestion_ts
  FROM classified WHERE reason IS NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY execution_date, media_id
      ORDER BY ingestion_ts DESC NULLS LAST, last_modified DESC, object_key DESC,
               line_number DESC) AS rn
    FROM envelopes) WHERE rn = 1
)"""

RAW_ZONE_COLUMNS_SQL = """execution_date, object_key, line_number, last_modified, media_id, name,
  info_id, hashed_id, info_name, description, media_type, status, archived, duration, created,
  updated, project_id, project_name, project_hashed_id, load_count, play_count, play_rate,
  hours_watched, engagement, visitors, ingestion_timestamp, ingestion_ts"""

READ_RAW_ZONE = f"WITH {RAW_ENVELOPES}\nSELECT {RAW_ZONE_COLUMNS_SQL} FROM envelopes"

QUARANTINE_RAW_OBJECTS = f"""WITH {RAW_DOCUMENTS}
SELECT execution_date, object_key, line_number, reason, CAST(length(doc) AS BIGINT) AS size_chars
FROM classified WHERE reason IS NOT NULL"""

LATEST_RAW_PER_KEY = f"WITH {RAW_ENVELOPES}\nSELECT {RAW_ZONE_COLUMNS_SQL} FROM latest"

LATEST_EXECUTION_DATE = f"WITH {RAW_ENVELOPES}\nSELECT max(execution_date) AS execution_date FROM envelopes"


def round2(expr: str) -> str:
    """Half away from zero on the shortest decimal text of the double, as Spark rounds."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


# Curated tables of the latest date with a valid envelope, loaded at midnight after it.
CURATED_LATEST = RAW_ENVELOPES + """,
run_date AS (SELECT max(execution_date) AS d FROM envelopes),
dim AS (
  SELECT media_id, name AS title, hashed_id, description, created AS created_at,
         updated AS updated_at, duration AS duration_seconds, media_type, status, archived,
         project_id, project_name,
         CAST(CAST(d AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS load_timestamp, execution_date
  FROM latest, run_date WHERE execution_date = d
),
fact AS (
  SELECT media_id, name AS media_name, load_count AS page_loads, play_count AS plays, play_rate,
         hours_watched, engagement AS engagement_pct, visitors AS unique_visitors,
         CAST(CAST(d AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS load_timestamp, execution_date
  FROM latest, run_date WHERE execution_date = d
),
joined AS (
  SELECT d.*, f.media_name, f.page_loads, f.plays, f.play_rate, f.hours_watched,
         f.engagement_pct, f.unique_visitors
  FROM dim d JOIN fact f ON d.media_id = f.media_id AND d.execution_date = f.execution_date
)"""

# Curated tables of every date with a valid envelope, loaded at midnight after the latest.
CURATED_ALL = RAW_ENVELOPES + """,
last_date AS (SELECT max(execution_date) AS d FROM envelopes),
dim AS (
  SELECT media_id, name AS title, hashed_id, description, created AS created_at,
         updated AS updated_at, duration AS duration_seconds, media_type, status, archived,
         project_id, project_name,
         CAST(CAST(d AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS load_timestamp, execution_date
  FROM latest, last_date
),
fact AS (
  SELECT media_id, name AS media_name, load_count AS page_loads, play_count AS plays, play_rate,
         hours_watched, engagement AS engagement_pct, visitors AS unique_visitors,
         CAST(CAST(d AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS load_timestamp, execution_date
  FROM latest, last_date
)"""

DIM_COLS = """media_id, title, hashed_id, description, created_at, updated_at, duration_seconds,
  media_type, status, archived, project_id, project_name, load_timestamp, execution_date"""
FACT_COLS = """media_id, media_name, page_loads, plays, play_rate, hours_watched, engagement_pct,
  unique_visitors, load_timestamp, execution_date"""

CURATE_DIM_MEDIA = f"WITH {CURATED_LATEST}\nSELECT {DIM_COLS} FROM dim"
CURATE_FACT_ENGAGEMENT = f"WITH {CURATED_LATEST}\nSELECT {FACT_COLS} FROM fact"

KEY_METRICS = f"""WITH {CURATED_LATEST}
SELECT (SELECT count(*) FROM dim) AS total_videos,
       CAST(coalesce(sum(plays), 0) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(unique_visitors), 0) AS BIGINT) AS total_visitors,
       coalesce((CAST(CAST(sum(CAST(CAST(engagement_pct AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(engagement_pct)), 0.0) AS avg_engagement
FROM fact"""
TOTAL_VIDEOS = f"WITH {CURATED_LATEST}\nSELECT count(*) AS total FROM dim"
TOTAL_PLAYS = (f"WITH {CURATED_LATEST}\n"
               "SELECT CAST(coalesce(sum(plays), 0) AS BIGINT) AS total_plays FROM fact")
TOTAL_VISITORS = (f"WITH {CURATED_LATEST}\nSELECT CAST(coalesce(sum(unique_visitors), 0) AS BIGINT)"
                  " AS total_visitors FROM fact")
AVG_ENGAGEMENT = (f"WITH {CURATED_LATEST}\n"
                  "SELECT coalesce((CAST(CAST(sum(CAST(CAST(engagement_pct AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(engagement_pct)), 0.0) AS avg_engagement FROM fact")

TOP_VIDEOS = f"""WITH {CURATED_LATEST}
SELECT title, duration_seconds, project_name, plays, unique_visitors,
       {round2('engagement_pct')} AS engagement_pct
FROM joined ORDER BY plays DESC NULLS LAST, media_id LIMIT 20"""

TOP_VIDEOS_BY_PLAYS = f"""WITH {CURATED_LATEST}
SELECT title, plays, {round2('engagement_pct')} AS engagement_pct
FROM joined ORDER BY plays DESC NULLS LAST, media_id LIMIT 10"""

_LEADERS = f"""leaders AS (
  SELECT media_id, media_name, plays, unique_visitors,
         {round2('engagement_pct')} AS engagement_pct, {round2('hours_watched')} AS hours_watched
  FROM fact WHERE plays > 0
)"""

ENGAGEMENT_LEADERS = f"""WITH {CURATED_LATEST}, {_LEADERS}
SELECT media_name, plays, unique_visitors, engagement_pct, hours_watched
FROM leaders ORDER BY engagement_pct DESC NULLS LAST, media_id LIMIT 15"""

WATCH_TIME_LEADERS = f"""WITH {CURATED_LATEST}, {_LEADERS}
SELECT media_name, hours_watched
FROM leaders ORDER BY engagement_pct DESC NULLS LAST, media_id LIMIT 10"""

WATCH_TIME_LEADERS_BY_HOURS = f"""WITH {CURATED_LATEST}
SELECT media_name, {round2('hours_watched')} AS hours_watched
FROM fact WHERE plays > 0 ORDER BY hours_watched DESC NULLS LAST, media_id LIMIT 10"""

VIDEO_LIBRARY = f"""WITH {CURATED_LATEST}
SELECT media_id, title, duration_seconds, media_type, status, project_name, created_at
FROM dim ORDER BY created_at DESC NULLS LAST, media_id LIMIT 50"""

PREVIEW_DIM_MEDIA = f"WITH {CURATED_LATEST}\nSELECT {DIM_COLS} FROM dim ORDER BY media_id LIMIT 100"
PREVIEW_FACT_ENGAGEMENT = (f"WITH {CURATED_LATEST}\nSELECT {FACT_COLS} FROM fact "
                           "ORDER BY media_id LIMIT 100")
PLAYED_MEDIA = f"WITH {CURATED_LATEST}\nSELECT {FACT_COLS} FROM fact WHERE plays > 0"

PROJECT_ENGAGEMENT_ROLLUP = f"""WITH {CURATED_LATEST}
SELECT project_id, min(project_name) AS project_name, count(*) AS videos,
       CAST(coalesce(sum(plays), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(unique_visitors), 0) AS BIGINT) AS unique_visitors,
       coalesce(CAST(CAST(sum(CAST(CAST(hours_watched AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE), 0.0) AS hours_watched, (CAST(CAST(sum(CAST(CAST(engagement_pct AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(engagement_pct)) AS avg_engagement
FROM joined GROUP BY project_id"""

MEDIA_TYPE_BREAKDOWN = f"""WITH {CURATED_LATEST}
SELECT media_type, archived, count(*) AS videos, CAST(coalesce(sum(plays), 0) AS BIGINT) AS plays,
       coalesce(CAST(CAST(sum(CAST(CAST(hours_watched AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE), 0.0) AS hours_watched
FROM joined GROUP BY media_type, archived"""

PROJECT_TOP_VIDEOS = f"""WITH {CURATED_LATEST}
SELECT project_id, CAST(rank AS INTEGER) AS rank, media_id, title, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id
                               ORDER BY plays DESC NULLS LAST, media_id) AS rank
  FROM joined) WHERE rank <= 3"""

PLAYS_WEIGHTED_ENGAGEMENT = f"""WITH {CURATED_LATEST}
SELECT CAST(CAST(sum(CAST(CAST(engagement_pct AS VARCHAR) AS DECIMAL(24, 12)) * CAST(plays AS DECIMAL(13, 0))) AS VARCHAR) AS DOUBLE)
       / CAST(sum(plays) AS DOUBLE) AS weighted_engagement, count(*) AS rows_used
FROM fact WHERE engagement_pct IS NOT NULL AND plays > 0"""

PROJECT_HOURS_SHARE = f"""WITH {CURATED_LATEST},
per AS (SELECT project_id, coalesce(CAST(CAST(sum(CAST(CAST(hours_watched AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE), 0.0) AS hours_watched
        FROM joined GROUP BY project_id),
total AS (SELECT CAST(CAST(sum(CAST(CAST(hours_watched AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) AS t FROM joined)
SELECT project_id, hours_watched,
       CASE WHEN (SELECT t FROM total) <> 0 THEN hours_watched / (SELECT t FROM total) END AS share
FROM per"""


def _null_profile() -> str:
    parts = []
    for table, src, cols in (("dim_media", "dim", DIM_MEDIA_COLUMNS),
                             ("fact_engagement", "fact", FACT_ENGAGEMENT_COLUMNS)):
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, "
                f"CASE WHEN count(*) > 0 THEN (count(*) - count({c})) / count(*) END AS null_share "
                f"FROM {src}")
    return f"WITH {CURATED_LATEST}\n" + "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE = _null_profile()

PLAY_RATE_CONSISTENCY_CHECK = f"""WITH {CURATED_LATEST}
SELECT media_id, 'play_rate_mismatch' AS issue FROM fact
  WHERE page_loads > 0 AND plays IS NOT NULL AND play_rate IS NOT NULL
    AND abs(play_rate - plays / page_loads) > 0.000001
UNION ALL SELECT media_id, 'plays_exceed_loads' FROM fact WHERE plays > page_loads
UNION ALL SELECT media_id, 'visitors_exceed_loads' FROM fact WHERE unique_visitors > page_loads
UNION ALL SELECT media_id, 'negative_value' FROM fact
  WHERE page_loads < 0 OR plays < 0 OR play_rate < 0 OR hours_watched < 0
     OR engagement_pct < 0 OR unique_visitors < 0
UNION ALL SELECT media_id, 'missing_measures' FROM fact
  WHERE page_loads IS NULL AND plays IS NULL AND play_rate IS NULL AND hours_watched IS NULL
    AND engagement_pct IS NULL AND unique_visitors IS NULL"""

# --- across run dates ----------------------------------------------------------------

DAILY_PLAY_DELTAS = f"""WITH {CURATED_ALL},
w AS (
  SELECT media_id, execution_date,
    lag(execution_date) OVER (PARTITION BY media_id ORDER BY execution_date) AS prev_execution_date,
    plays - lag(plays) OVER (PARTITION BY media_id ORDER BY execution_date) AS plays_delta,
    page_loads - lag(page_loads) OVER (PARTITION BY media_id ORDER BY execution_date) AS page_loads_delta,
    hours_watched - lag(hours_watched) OVER (PARTITION BY media_id ORDER BY execution_date)
      AS hours_watched_delta
  FROM fact)
SELECT * FROM w WHERE prev_execution_date IS NOT NULL"""

PLAYS_BY_EXECUTION_DATE = f"""WITH {CURATED_ALL}
SELECT execution_date, count(*) AS media, CAST(coalesce(sum(plays), 0) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(page_loads), 0) AS BIGINT) AS total_page_loads,
       CAST(coalesce(sum(unique_visitors), 0) AS BIGINT) AS total_visitors,
       coalesce(CAST(CAST(sum(CAST(CAST(hours_watched AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE), 0.0) AS total_hours_watched,
       coalesce((CAST(CAST(sum(CAST(CAST(engagement_pct AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(engagement_pct)), 0.0) AS avg_engagement
FROM fact GROUP BY execution_date"""

NEW_MEDIA_BY_DATE = f"""WITH {RAW_ENVELOPES},
pairs AS (SELECT DISTINCT execution_date, media_id FROM envelopes),
firsts AS (SELECT media_id, min(execution_date) AS first_seen FROM pairs GROUP BY media_id)
SELECT p.execution_date,
       (SELECT count(*) FROM firsts f WHERE f.first_seen = p.execution_date) AS new_media,
       count(*) AS present
FROM pairs p GROUP BY p.execution_date"""

REMOVED_MEDIA_BY_DATE = f"""WITH {RAW_ENVELOPES},
dates AS (SELECT DISTINCT execution_date FROM latest),
steps AS (SELECT lag(execution_date) OVER (ORDER BY execution_date) AS prev_date, execution_date
          FROM dates)
SELECT s.execution_date, l.media_id, l.name AS last_title
FROM steps s JOIN latest l ON l.execution_date = s.prev_date
WHERE NOT EXISTS (SELECT 1 FROM latest n
                  WHERE n.execution_date = s.execution_date AND n.media_id = l.media_id)"""

TITLE_CHANGES = f"""WITH {CURATED_ALL},
w AS (SELECT media_id, execution_date, title AS new_title,
        lag(title) OVER (PARTITION BY media_id ORDER BY execution_date) AS old_title,
        lag(execution_date) OVER (PARTITION BY media_id ORDER BY execution_date) AS prev
      FROM dim)
SELECT media_id, execution_date, old_title, new_title FROM w
WHERE prev IS NOT NULL AND new_title IS DISTINCT FROM old_title"""

STATUS_TRANSITIONS = f"""WITH {CURATED_ALL},
w AS (SELECT media_id, status AS to_status,
        lag(status) OVER (PARTITION BY media_id ORDER BY execution_date) AS from_status,
        lag(execution_date) OVER (PARTITION BY media_id ORDER BY execution_date) AS prev
      FROM dim)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT media_id) AS media
FROM w WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status"""

COUNTER_REGRESSIONS = f"""WITH {CURATED_ALL},
w AS (SELECT media_id, execution_date,
        CAST(page_loads AS DOUBLE) AS page_loads, CAST(plays AS DOUBLE) AS plays,
        CAST(unique_visitors AS DOUBLE) AS unique_visitors, hours_watched,
        lag(CAST(page_loads AS DOUBLE)) OVER m AS p_page_loads,
        lag(CAST(plays AS DOUBLE)) OVER m AS p_plays,
        lag(CAST(unique_visitors AS DOUBLE)) OVER m AS p_unique_visitors,
        lag(hours_watched) OVER m AS p_hours_watched
      FROM fact WINDOW m AS (PARTITION BY media_id ORDER BY execution_date))
SELECT media_id, execution_date, 'page_loads' AS counter, p_page_loads AS previous,
       page_loads AS current FROM w WHERE page_loads < p_page_loads
UNION ALL SELECT media_id, execution_date, 'plays', p_plays, plays FROM w WHERE plays < p_plays
UNION ALL SELECT media_id, execution_date, 'unique_visitors', p_unique_visitors, unique_visitors
  FROM w WHERE unique_visitors < p_unique_visitors
UNION ALL SELECT media_id, execution_date, 'hours_watched', p_hours_watched, hours_watched
  FROM w WHERE hours_watched < p_hours_watched"""

PLAY_ANOMALY_DAYS = f"""WITH {CURATED_ALL},
d AS (SELECT media_id, execution_date,
        plays - lag(plays) OVER (PARTITION BY media_id ORDER BY execution_date) AS plays_delta,
        lag(execution_date) OVER (PARTITION BY media_id ORDER BY execution_date) AS prev
      FROM fact),
k AS (SELECT * FROM d WHERE prev IS NOT NULL AND plays_delta IS NOT NULL),
m AS (SELECT *, count(*) OVER (PARTITION BY media_id) AS n,
        sum(CAST(plays_delta AS DECIMAL(38, 0))) OVER (PARTITION BY media_id) AS s1,
        sum(CAST(plays_delta AS DECIMAL(19, 0)) * CAST(plays_delta AS DECIMAL(19, 0)))
          OVER (PARTITION BY media_id) AS s2 FROM k),
s AS (SELECT *, CAST(CAST(s1 AS VARCHAR) AS DOUBLE) / n AS mean_delta,
        sqrt(CAST(CAST(n * s2 - s1 * s1 AS VARCHAR) AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE))
          AS stddev_delta FROM m)
SELECT media_id, execution_date, plays_delta, mean_delta, stddev_delta FROM s
WHERE n >= 5 AND stddev_delta > 0 AND abs(plays_delta - mean_delta) > 2.5 * stddev_delta"""

SNAPSHOTS_IN_DATE_RANGE = f"""WITH {CURATED_ALL}
SELECT {FACT_COLS} FROM fact, last_date
WHERE CAST(execution_date AS DATE) BETWEEN CAST(d AS DATE) - INTERVAL 6 DAY AND CAST(d AS DATE)"""

MEDIA_ENGAGEMENT_JOIN = f"""WITH {CURATED_ALL}
SELECT d.execution_date, d.media_id, d.title, d.media_type, d.project_id, d.project_name,
       f.page_loads, f.plays, f.unique_visitors, f.engagement_pct, f.hours_watched
FROM dim d JOIN fact f ON d.media_id = f.media_id AND d.execution_date = f.execution_date"""

MEDIA_ENGAGEMENT_JOIN_BY_ID = f"""WITH {CURATED_ALL}
SELECT d.media_id, d.execution_date AS dim_execution_date, f.execution_date AS fact_execution_date,
       d.title, f.plays
FROM dim d JOIN fact f ON d.media_id = f.media_id"""

TOTAL_PLAYS_ALL_DATES = (f"WITH {CURATED_ALL}\n"
                         "SELECT CAST(coalesce(sum(plays), 0) AS BIGINT) AS total_plays FROM fact")

_CURRENT_ATTRS = """title, hashed_id, description, created_at, updated_at, duration_seconds,
  media_type, status, archived, project_id, project_name"""

MEDIA_CURRENT_UPSERT = f"""WITH {CURATED_ALL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) AS rn,
             min(execution_date) OVER (PARTITION BY media_id) AS first_seen,
             max(execution_date) OVER (PARTITION BY media_id) AS last_seen FROM dim)
SELECT media_id, {_CURRENT_ATTRS}, first_seen, last_seen FROM ranked WHERE rn = 1"""

_TRACKED = ["title", "description", "media_type", "status", "archived", "duration_seconds",
            "project_id", "project_name"]

MEDIA_DIMENSION_HISTORY = f"""WITH {CURATED_ALL},
w AS (SELECT *, lag(execution_date) OVER m AS p_date,
        {", ".join(f"lag({c}) OVER m AS p_{c}" for c in _TRACKED)}
      FROM dim WINDOW m AS (PARTITION BY media_id ORDER BY execution_date)),
s AS (SELECT *, CASE WHEN p_date IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _TRACKED)}
                THEN 1 ELSE 0 END AS starts FROM w),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY media_id ORDER BY execution_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version FROM s),
g AS (SELECT media_id, version, min(execution_date) AS valid_from, max(execution_date) AS last_seen,
        {", ".join(f"any_value({c}) AS {c}" for c in _TRACKED)}
      FROM v GROUP BY media_id, version),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY media_id ORDER BY version) AS valid_to FROM g)
SELECT media_id, version, valid_from, valid_to, last_seen, {", ".join(_TRACKED)},
       valid_to IS NULL AND last_seen = (SELECT max(last_seen) FROM h) AS is_current
FROM h"""

# --- raw zone health -----------------------------------------------------------------

RAW_ZONE_INVENTORY = f"""WITH {RAW_DOCUMENTS},
per_object AS (
  SELECT NULLIF(regexp_extract(object_key, 'execution_date=([^/]*)/', 1), '') AS execution_date,
         count(*) AS objects, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes,
         count(*) FILTER (WHERE NOT suffix(object_key, '.json')) AS line_objects
  FROM objects GROUP BY 1),
per_doc AS (
  SELECT execution_date, count(*) AS documents,
         count(*) FILTER (WHERE reason IS NULL) AS valid_envelopes,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_documents,
         count(DISTINCT CASE WHEN reason IS NULL
                             THEN TRY_CAST(json_extract_string(js, '$.media_id') AS BIGINT) END)
           AS distinct_media
  FROM classified GROUP BY execution_date)
SELECT o.execution_date, o.objects, o.bytes, o.line_objects,
       coalesce(d.documents, 0) AS documents, coalesce(d.valid_envelopes, 0) AS valid_envelopes,
       coalesce(d.rejected_documents, 0) AS rejected_documents,
       coalesce(d.distinct_media, 0) AS distinct_media,
       coalesce(d.valid_envelopes, 0) - coalesce(d.distinct_media, 0) AS duplicate_envelopes
FROM per_object o LEFT JOIN per_doc d USING (execution_date)"""

RAW_ZONE_DUPLICATES = f"""WITH {RAW_ENVELOPES},
g AS (SELECT execution_date, media_id, count(*) AS copies,
        min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts,
        count(DISTINCT to_json(struct_pack(name, info_id, hashed_id, info_name, description,
          media_type, status, archived, duration, created, updated, project_id, project_name,
          project_hashed_id, load_count, play_count, play_rate, hours_watched, engagement,
          visitors))) > 1 AS differing
      FROM envelopes GROUP BY execution_date, media_id HAVING count(*) > 1),
k AS (SELECT execution_date, media_id, object_key AS kept_object_key,
        line_number AS kept_line_number FROM latest)
SELECT g.execution_date, g.media_id, g.copies, k.kept_object_key, k.kept_line_number,
       g.first_ingestion_ts, g.last_ingestion_ts, g.differing
FROM g JOIN k USING (execution_date, media_id)"""

LATE_LANDED_OBJECTS = f"""WITH {RAW_DOCUMENTS},
o AS (SELECT object_key,
        NULLIF(regexp_extract(object_key, 'execution_date=([^/]*)/', 1), '') AS execution_date,
        CAST(last_modified AS TIMESTAMP) AS last_modified FROM objects),
late AS (SELECT *, CAST(datediff('day', CAST(execution_date AS DATE), CAST(last_modified AS DATE))
           AS INTEGER) AS days_late FROM o
         WHERE CAST(last_modified AS DATE) > CAST(execution_date AS DATE)),
env AS (SELECT object_key, count(*) FILTER (WHERE reason IS NULL) AS envelopes
        FROM classified GROUP BY object_key)
SELECT l.object_key, l.execution_date, l.last_modified, l.days_late,
       coalesce(e.envelopes, 0) AS envelopes
FROM late l LEFT JOIN env e USING (object_key)"""


def _drift_sql() -> str:
    parts = []
    for level, declared in DECLARED_KEYS.items():
        path = "$" if level == "" else "$." + level
        prefix = "" if level == "" else level + "."
        names = ", ".join(f"'{k}'" for k in sorted(declared))
        parts.append(
            f"SELECT execution_date, '{prefix}' || k AS field FROM "
            f"(SELECT execution_date, unnest(json_keys(js, '{path}')) AS k FROM classified "
            f"WHERE reason IS NULL AND json_type(js, '{path}') = 'OBJECT') WHERE k NOT IN ({names})")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH {RAW_DOCUMENTS},\nf AS ({body})\n"
            "SELECT execution_date, field, count(*) AS documents FROM f GROUP BY ALL")


SCHEMA_DRIFT_FIELDS = _drift_sql()

_JSON_OK = {
    "integer": "IN ('BIGINT', 'UBIGINT')",
    "number": "IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    "string": "= 'VARCHAR'",
    "boolean": "= 'BOOLEAN'",
    "object": "= 'OBJECT'",
}


def _mismatch_sql() -> str:
    parts = []
    for level, declared in DECLARED_KEYS.items():
        prefix = "" if level == "" else level + "."
        for key, kind in declared.items():
            path = "$." + prefix + key
            parts.append(
                f"SELECT execution_date, '{prefix}{key}' AS field FROM classified "
                f"WHERE js IS NOT NULL AND json_type(js) = 'OBJECT' "
                f"AND json_type(js, '{path}') IS NOT NULL AND json_type(js, '{path}') <> 'NULL' "
                f"AND NOT (json_type(js, '{path}') {_JSON_OK[kind]})")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH {RAW_DOCUMENTS},\nf AS ({body})\n"
            "SELECT execution_date, field, count(*) AS documents FROM f GROUP BY ALL")


RAW_TYPE_MISMATCHES = _mismatch_sql()

LOG_VS_RAW_RECONCILIATION = f"""WITH {RAW_ENVELOPES},
logged AS (SELECT DISTINCT execution_date, media_id FROM ingest_log
           WHERE level = 'INFO' AND starts_with(message, 'Processing: ') AND media_id IS NOT NULL),
landed AS (SELECT DISTINCT execution_date, media_id FROM envelopes),
dates AS (SELECT DISTINCT execution_date FROM ingest_log
          INTERSECT
          SELECT DISTINCT NULLIF(regexp_extract(object_key, 'execution_date=([^/]*)/', 1), '')
          FROM raw_objects),
both_sides AS (
  SELECT coalesce(l.execution_date, r.execution_date) AS execution_date,
         coalesce(l.media_id, r.media_id) AS media_id,
         l.media_id IS NOT NULL AS in_log, r.media_id IS NOT NULL AS in_raw
  FROM logged l FULL OUTER JOIN landed r
    ON l.execution_date = r.execution_date AND l.media_id = r.media_id)
SELECT * FROM both_sides
WHERE execution_date IN (SELECT execution_date FROM dates) AND NOT (in_log AND in_raw)"""

# --- ingest side ---------------------------------------------------------------------

CATALOG_RESPONSES = """
responses AS (
  SELECT *, http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AS usable
  FROM catalog_pages
),
date_ok AS (
  SELECT execution_date, bool_and(page_ok) AS ok FROM (
    SELECT execution_date, page_number, bool_or(usable) AS page_ok FROM responses
    GROUP BY ALL) GROUP BY ALL
),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY execution_date, page_number
                                 ORDER BY requested_at DESC, page_id DESC) AS rn
    FROM responses WHERE usable) WHERE rn = 1
),
items AS (
  SELECT c.execution_date, c.page_number, CAST(u.i - 1 AS INTEGER) AS position,
         json_extract(c.body, '$[' || (u.i - 1) || ']') AS js
  FROM chosen c JOIN date_ok o USING (execution_date),
       LATERAL (SELECT generate_series AS i
                FROM generate_series(1, CAST(json_array_length(c.body) AS BIGINT))) u
  WHERE o.ok
),
catalog_items AS (
  SELECT execution_date, page_number, position,
""" 


def _catalog_items_sql() -> str:
    cols = [f"{_KIND[kind](path)} AS {name}" for path, name, kind in CATALOG_FIELDS]
    cols.insert(2, "json_type(js, '$.name') IS NOT NULL AS name_present")
    return (CATALOG_RESPONSES + "    " + ",\n    ".join(cols) +
            "\n  FROM items WHERE json_type(js) = 'OBJECT'\n)")


CATALOG_ITEMS = _catalog_items_sql()

READ_CATALOG_ITEMS = f"WITH {CATALOG_ITEMS}\nSELECT * FROM catalog_items"

DEFAULT_MEDIA_IDENTITY = f"""WITH {CATALOG_ITEMS}
SELECT execution_date, page_number, position, id AS media_id,
       CASE WHEN NOT name_present THEN 'unknown' ELSE name END AS name,
       id IS NOT NULL AS usable
FROM catalog_items"""

CATALOG_PAGE_HEALTH = f"""WITH {CATALOG_RESPONSES.rsplit(',', 1)[0].rsplit('catalog_items AS', 1)[0].rstrip().rstrip(',')}
SELECT r.execution_date, r.page_number, count(*) AS attempts,
       count(*) FILTER (WHERE NOT r.usable) AS failed_attempts, bool_or(r.usable) AS usable,
       CAST(any_value(c.n) AS BIGINT) AS items, count(*) > 1 AS retried
FROM responses r LEFT JOIN (SELECT execution_date, page_number, json_array_length(body) AS n
                            FROM chosen) c USING (execution_date, page_number)
GROUP BY r.execution_date, r.page_number"""

STATS_LOOKUPS = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY execution_date, media_id
                               ORDER BY requested_at DESC, request_id DESC) AS rn_all,
         row_number() OVER (PARTITION BY execution_date, media_id
                            ORDER BY (http_status = 200) DESC NULLS LAST, requested_at DESC,
                                     request_id DESC) AS rn_200,
         row_number() OVER (PARTITION BY execution_date, media_id
                            ORDER BY (http_status IS NOT NULL) DESC, requested_at DESC,
                                     request_id DESC) AS rn_known
  FROM stats_responses
),
lookups AS (
  SELECT execution_date, media_id, count(*) AS attempts,
         bool_or(http_status = 200) AS has_200,
         count(http_status) = 0 AS all_timeout,
         any_value(CASE WHEN rn_200 = 1 AND http_status = 200 THEN body END) AS chosen_body,
         any_value(CASE WHEN rn_known = 1 THEN http_status END) AS last_known_status,
         any_value(CASE WHEN rn_all = 1 THEN http_status END) AS latest_status
  FROM ranked GROUP BY execution_date, media_id
),
stats AS (
  SELECT *, coalesce(has_200 AND json_valid(chosen_body) AND json_type(chosen_body) = 'OBJECT',
                     false) AS lookup_ok,
         CAST(CASE WHEN has_200 AND json_valid(chosen_body) AND json_type(chosen_body) = 'OBJECT'
                   THEN chosen_body END AS JSON) AS js
  FROM lookups
),
parsed_stats AS (
  SELECT execution_date, media_id, lookup_ok, attempts, has_200, all_timeout, last_known_status,
         latest_status,
         """ + ",\n         ".join(
    f"{_KIND[k]('$.' + n)} AS {n}" for n, k in
    [("load_count", "integer"), ("play_count", "integer"), ("play_rate", "number"),
     ("hours_watched", "number"), ("engagement", "number"), ("visitors", "integer")]) + """
  FROM stats
)"""

_MEASURES = "load_count, play_count, play_rate, hours_watched, engagement, visitors"

PARSE_STATS_RESPONSES = f"""WITH {STATS_LOOKUPS}
SELECT execution_date, media_id, lookup_ok, {_MEASURES} FROM parsed_stats"""

STATS_LOOKUP_FAILURES = f"""WITH {STATS_LOOKUPS}
SELECT execution_date, media_id,
       CASE WHEN lookup_ok THEN 'empty' WHEN has_200 THEN 'unparseable'
            WHEN all_timeout THEN 'timeout' ELSE 'http_' || CAST(last_known_status AS VARCHAR) END
         AS reason,
       attempts
FROM parsed_stats
WHERE load_count IS NULL AND play_count IS NULL AND play_rate IS NULL AND hours_watched IS NULL
  AND engagement IS NULL AND visitors IS NULL"""

ORPHAN_STATS_REQUESTS = f"""WITH {CATALOG_ITEMS}, {STATS_LOOKUPS}
SELECT execution_date, media_id, attempts AS requests, latest_status AS last_status
FROM parsed_stats p
WHERE NOT EXISTS (SELECT 1 FROM catalog_items c
                  WHERE c.execution_date = p.execution_date AND c.id = p.media_id)"""

_LOG_LINES = """
lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY logged_at) AS rn FROM ingest_log)
  WHERE rn = 1)"""

RUN_HISTORY = f"""WITH {_LOG_LINES}
SELECT run_id, min(execution_date) AS execution_date,
       CASE WHEN bool_or(starts_with(message, 'Media fetch failed: ')
                         OR starts_with(message, 'Token retrieval failed: ')
                         OR starts_with(message, 'Unexpected error: '))
            THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CAST(CASE WHEN bool_or(starts_with(message, 'Media fetch failed: ')
                         OR starts_with(message, 'Token retrieval failed: ')
                         OR starts_with(message, 'Unexpected error: '))
            THEN 500 ELSE 200 END AS INTEGER) AS status_code,
       count(*) FILTER (WHERE level = 'INFO' AND starts_with(message, 'Processing: '))
         AS media_processed,
       count(*) FILTER (WHERE level = 'INFO' AND starts_with(message, 'Processing: '))
         AS records_ingested,
       coalesce(list(message ORDER BY logged_at, log_id) FILTER (WHERE level = 'ERROR'),
                []::VARCHAR[]) AS errors,
       CAST(min(logged_at) AS TIMESTAMP) AS start_time,
       CAST(max(logged_at) AS TIMESTAMP) AS end_time,
       (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS duration_seconds
FROM lines GROUP BY run_id"""

INGEST_ERROR_FREQUENCY = f"""WITH {_LOG_LINES}
SELECT substr(message, 19) AS error_text, count(*) AS lines,
       count(DISTINCT media_id) AS distinct_media, count(DISTINCT run_id) AS runs,
       CAST(min(logged_at) AS TIMESTAMP) AS first_at, CAST(max(logged_at) AS TIMESTAMP) AS last_at
FROM lines WHERE level = 'ERROR' AND starts_with(message, 'Processing error: ')
GROUP BY 1"""

# --- jobs ----------------------------------------------------------------------------

CURATE_DAILY = f"""WITH {CURATED_LATEST}
SELECT 'raw' AS stage, (SELECT count(*) FROM envelopes, run_date WHERE execution_date = d) AS records
UNION ALL SELECT 'rejected', (SELECT count(*) FROM classified, run_date
                              WHERE reason IS NOT NULL AND execution_date = d)
UNION ALL SELECT 'dim_media', (SELECT count(*) FROM dim)
UNION ALL SELECT 'fact_engagement', (SELECT count(*) FROM fact)"""

CURATE_BACKFILL_ALL_DATES = f"""WITH {RAW_ENVELOPES},
rej AS (SELECT execution_date, count(*) AS rejected FROM classified WHERE reason IS NOT NULL
        GROUP BY ALL)
SELECT l.execution_date, count(*) AS dim_rows, count(*) AS fact_rows,
       coalesce(any_value(r.rejected), 0) AS rejected
FROM latest l LEFT JOIN rej r USING (execution_date) GROUP BY l.execution_date"""

RAW_ZONE_COMPACTION = f"""WITH {RAW_ENVELOPES}
SELECT execution_date, media_id, name, info_id, hashed_id, info_name, description, media_type,
  status, archived, duration, created, updated, project_id, project_name, project_hashed_id,
  load_count, play_count, play_rate, hours_watched, engagement, visitors, ingestion_timestamp,
  ingestion_ts
FROM latest"""

# Envelopes an ingest of the latest captured run date lands: usable catalog items, one per
# media id (the later page and position wins), left-matched to their statistics.
INGEST_LANDED = f"""{CATALOG_ITEMS}, {STATS_LOOKUPS},
run AS (SELECT max(execution_date) AS d FROM catalog_pages),
usable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CASE WHEN NOT name_present THEN 'unknown' ELSE name END AS landed_name,
           row_number() OVER (PARTITION BY execution_date, id
                              ORDER BY page_number DESC, position DESC) AS rn
    FROM catalog_items c, run WHERE c.execution_date = run.d AND c.id IS NOT NULL)
  WHERE rn = 1),
landed AS (
  SELECT u.execution_date, u.id AS media_id, u.landed_name AS name, u.hashed_id, u.media_type,
         u.status, u.project_id, s.load_count, s.play_count, s.play_rate, s.hours_watched,
         s.engagement, s.visitors
  FROM usable u LEFT JOIN parsed_stats s
    ON s.execution_date = u.execution_date AND s.media_id = u.id)"""

INGEST_DAILY_RUN = f"WITH {INGEST_LANDED}\nSELECT * FROM landed"

DAILY_REFRESH = f"""WITH {INGEST_LANDED}
SELECT (SELECT d FROM run) AS execution_date, count(*) AS total_videos,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(visitors), 0) AS BIGINT) AS total_visitors,
       coalesce((CAST(CAST(sum(CAST(CAST(engagement AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(engagement)), 0.0) AS avg_engagement
FROM landed"""


PROJECT_ENGAGEMENT_TREND = f"""WITH {CURATED_ALL}
SELECT d.project_id, d.execution_date, count(*) AS media,
       CAST(coalesce(sum(f.plays), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(f.unique_visitors), 0) AS BIGINT) AS unique_visitors,
       coalesce(CAST(CAST(sum(CAST(CAST(f.hours_watched AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE), 0.0) AS hours_watched, (CAST(CAST(sum(CAST(CAST(f.engagement_pct AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(f.engagement_pct)) AS avg_engagement
FROM dim d JOIN fact f ON d.media_id = f.media_id AND d.execution_date = f.execution_date
GROUP BY d.project_id, d.execution_date"""

_LAST_KNOWN = ", ".join(
    f"(SELECT arg_max(f.{c}, f.execution_date) FROM fact f WHERE f.media_id = d.media_id "
    f"AND f.execution_date <= d.execution_date AND f.{c} IS NOT NULL) AS {c}"
    for c in ("page_loads", "plays", "play_rate", "unique_visitors", "hours_watched", "engagement_pct"))

CONTINUOUS_ENGAGEMENT_HISTORY = f"""WITH {CURATED_ALL},
spans AS (
  SELECT media_id, min(execution_date) AS first_date, max(execution_date) AS last_date FROM fact GROUP BY media_id
),
days AS (
  SELECT media_id, strftime(unnest(generate_series(CAST(first_date AS DATE), CAST(last_date AS DATE),
                                                   INTERVAL 1 DAY)), '%Y-%m-%d') AS execution_date
  FROM spans
)
SELECT d.media_id, d.execution_date, s.media_id IS NOT NULL AS observed, m.title, m.project_id,
       m.project_name, {_LAST_KNOWN}
FROM days d
LEFT JOIN fact s ON s.media_id = d.media_id AND s.execution_date = d.execution_date
ASOF JOIN dim m ON m.media_id = d.media_id AND m.execution_date <= d.execution_date"""

QUARANTINE_SUMMARY = f"""WITH {RAW_DOCUMENTS}
SELECT execution_date, reason, count(*) AS documents, count(DISTINCT object_key) AS objects,
       CAST(coalesce(sum(length(doc)), 0) AS BIGINT) AS chars
FROM classified WHERE reason IS NOT NULL GROUP BY execution_date, reason"""


def by_query() -> dict[str, str]:
    """Reference SQL per query name, for the queries whose result it fully states."""
    names = [
        "read_raw_zone", "quarantine_raw_objects", "latest_raw_per_key", "latest_execution_date",
        "curate_dim_media", "curate_fact_engagement", "key_metrics", "total_videos",
        "total_plays", "total_visitors", "avg_engagement", "top_videos", "top_videos_by_plays",
        "engagement_leaders", "watch_time_leaders", "watch_time_leaders_by_hours",
        "video_library", "preview_dim_media", "preview_fact_engagement", "played_media",
        "project_engagement_rollup", "media_type_breakdown", "project_top_videos",
        "plays_weighted_engagement", "project_hours_share", "column_null_profile",
        "play_rate_consistency_check", "daily_play_deltas", "plays_by_execution_date",
        "new_media_by_date", "removed_media_by_date", "title_changes", "status_transitions",
        "counter_regressions", "play_anomaly_days", "snapshots_in_date_range",
        "media_engagement_join", "media_engagement_join_by_id", "total_plays_all_dates",
        "media_current_upsert", "media_dimension_history", "raw_zone_inventory",
        "raw_zone_duplicates", "late_landed_objects", "schema_drift_fields",
        "raw_type_mismatches", "log_vs_raw_reconciliation", "read_catalog_items",
        "default_media_identity", "catalog_page_health", "parse_stats_responses",
        "stats_lookup_failures", "orphan_stats_requests", "run_history",
        "ingest_error_frequency", "curate_daily", "curate_backfill_all_dates",
        "raw_zone_compaction", "ingest_daily_run", "daily_refresh",
        "project_engagement_trend", "quarantine_summary", "continuous_engagement_history",
    ]
    return {n: globals()[n.upper()] for n in names}
