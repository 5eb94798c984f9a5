"""The whole dashboard for one run date, and SQL over the curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.operators import reports as R
from reelmetrics.plans.context import curated_all_dates, curated_for_date


# Columns of the panels' rows as one table, after panel, position and execution_date.
PANEL_COLUMNS = ["total_videos", "total_plays", "total_visitors", "avg_engagement", "title",
                 "duration_seconds", "project_name", "plays", "unique_visitors", "engagement_pct",
                 "media_name", "hours_watched", "media_id", "media_type", "status", "created_at",
                 "hashed_id", "description", "updated_at", "archived", "project_id",
                 "load_timestamp", "page_loads", "play_rate"]


def _numbered(panel: str, df: DataFrame, order: list) -> DataFrame:
    """Rows of a small, already limited panel with panel and position before them. The ordered
    window spans only the panel's k rows."""
    cols = [c for c in df.columns if not c.startswith("_")]
    w = Window.orderBy(*order)
    return df.select(F.lit(panel).alias("panel"), F.row_number().over(w).cast("int")
                     .alias("position"), *cols)


def dashboard_panels(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Every panel of the dashboard as rows of (panel, position, row JSON)."""
    return reduce(DataFrame.unionByName, (
        p.select("panel", "position", F.to_json(F.struct(*p.columns[2:]),
                                                {"ignoreNullFields": "false"}).alias("row"))
        for p in _panels(dim, fact)))


def panel_rows(dim: DataFrame, fact: DataFrame, run_date: str) -> DataFrame:
    """Every panel of the dashboard as rows of one typed table; columns that a panel does not
    have are null."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  (p.drop("execution_date") for p in _panels(dim, fact)))
    return rows.select("panel", "position", F.lit(run_date).alias("execution_date"),
                       *PANEL_COLUMNS)


def _panels(dim: DataFrame, fact: DataFrame) -> list[DataFrame]:
    """The panels: headline metrics, top videos, the plays bar chart, engagement and watch-time
    leaders, the library and both previews. Each top-k panel is planned as its own top-k step."""
    j = R.join_media_engagement(dim, fact)
    plays_order = [F.col("plays").desc_nulls_last(), F.col("_media_id").asc()]
    top = (j.orderBy(F.col("plays").desc_nulls_last(), "media_id").limit(20)
           .select("title", "duration_seconds", "project_name", "plays", "unique_visitors",
                   R.round2(F.col("engagement_pct")).alias("engagement_pct"),
                   F.col("media_id").alias("_media_id")))
    bar = (j.orderBy(F.col("plays").desc_nulls_last(), "media_id").limit(10)
           .select("title", "plays", R.round2(F.col("engagement_pct")).alias("engagement_pct"),
                   F.col("media_id").alias("_media_id")))
    played = R.filter_played(fact).withColumn("engagement_pct",
                                              R.round2(F.col("engagement_pct")))
    eng_order = [F.col("engagement_pct").desc_nulls_last(), F.col("_media_id").asc()]
    leaders = (played.orderBy(F.col("engagement_pct").desc_nulls_last(), "media_id").limit(15)
               .select("media_name", "plays", "unique_visitors", "engagement_pct",
                       R.round2(F.col("hours_watched")).alias("hours_watched"),
                       F.col("media_id").alias("_media_id")))
    watch = (played.orderBy(F.col("engagement_pct").desc_nulls_last(), "media_id").limit(10)
             .select("media_name", R.round2(F.col("hours_watched")).alias("hours_watched"),
                     F.col("engagement_pct").alias("_engagement"),
                     F.col("media_id").alias("_media_id")))
    library = (dim.orderBy(F.col("created_at").desc_nulls_last(), "media_id").limit(50)
               .select("media_id", "title", "duration_seconds", "media_type", "status",
                       "project_name", "created_at", F.col("media_id").alias("_media_id")))
    lib_order = [F.col("created_at").desc_nulls_last(), F.col("_media_id").asc()]
    id_order = [F.col("_media_id").asc_nulls_last()]
    prev_dim = R.preview(dim).withColumn("_media_id", F.col("media_id"))
    prev_fact = R.preview(fact).withColumn("_media_id", F.col("media_id"))
    metrics = R.key_metrics(dim, fact)
    return [
        _numbered("key_metrics", metrics, [F.lit(1)]),
        _numbered("top_videos", top, plays_order),
        _numbered("top_videos_by_plays", bar, plays_order),
        _numbered("engagement_leaders", leaders, eng_order),
        _numbered("watch_time_leaders", watch,
                  [F.col("_engagement").desc_nulls_last(), F.col("_media_id").asc()]),
        _numbered("video_library", library, lib_order),
        _numbered("preview_dim_media", prev_dim, id_order),
        _numbered("preview_fact_engagement", prev_fact, id_order),
    ]


def dashboard_report(spark: SparkSession, base_dir: str, run_date: str | None = None) -> DataFrame:
    """The dashboard of one run date (default: the latest), one row per panel row."""
    dim, fact, d = curated_for_date(spark, base_dir, run_date)
    return dashboard_panels(dim, fact).select(F.lit(d).alias("execution_date"), "*")


def run_sql(spark: SparkSession, sql: str, dim: DataFrame, fact: DataFrame,
            args: dict | None = None) -> DataFrame:
    """Run SQL text over the curated tables, registered as the views `dim_media` and
    `fact_engagement`. Named parameters (`:name`) come from `args`. Empty results keep
    their column names and types; errors raise."""
    dim.createOrReplaceTempView("dim_media")
    fact.createOrReplaceTempView("fact_engagement")
    return spark.sql(sql, args=args or None)


# The dashboard's per-date view as SQL: dimension and fact matched on media id and run date,
# summarised per date.
DEFAULT_CURATED_SQL = """
SELECT d.execution_date,
       COUNT(*) AS videos,
       COALESCE(SUM(f.plays), 0) AS plays,
       COALESCE(SUM(f.unique_visitors), 0) AS visitors,
       AVG(f.engagement_pct) AS avg_engagement
FROM dim_media d
JOIN fact_engagement f
  ON d.media_id = f.media_id AND d.execution_date = f.execution_date
GROUP BY d.execution_date
"""


def run_sql_over_curated(spark: SparkSession, base_dir: str, sql: str | None = None,
                         args: dict | None = None) -> DataFrame:
    """SQL over the curated tables of every run date (default: a per-date summary)."""
    dim, fact = curated_all_dates(spark, base_dir)
    return run_sql(spark, sql or DEFAULT_CURATED_SQL, dim, fact, args)
