"""Dashboard reports over one run date's dimension and fact.

Each function takes the curated DataFrames already scoped to the dates wanted (see
`select_execution_date` and `filter_date_range`) and returns a lazy DataFrame. Sorted
reports break ties by media_id and put nulls last, so their rows are repeatable; a sort
followed by a limit plans as a single top-k step (TakeOrderedAndProject).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.aggregates import weighted_avg

# --- scoping -------------------------------------------------------------------------


def select_execution_date(df: DataFrame, run_date: str) -> DataFrame:
    """Rows of one run date. On a table partitioned by execution_date this prunes to one
    folder."""
    return df.where(F.col("execution_date") == F.lit(run_date))


def filter_date_range(df: DataFrame, days: int | None, as_of: str | dt.date) -> DataFrame:
    """Snapshots whose run date lies in the `days` calendar days ending at `as_of`,
    inclusive; `days=None` keeps all time. This selects daily snapshots, not plays made in
    the period."""
    if days is None:
        return df
    if days < 1:
        raise ValueError("days must be positive or None")
    end = dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days - 1)
    d = F.try_to_date(F.col("execution_date"))
    return df.where(d.between(F.lit(start), F.lit(end)))


def filter_played(fact: DataFrame) -> DataFrame:
    """Fact rows with at least one play; zero and null plays drop out."""
    return fact.where(F.col("plays") > 0)


# --- joins ---------------------------------------------------------------------------


def join_media_engagement(dim: DataFrame, fact: DataFrame, match_date: bool = True) -> DataFrame:
    """Inner match of dimension and fact rows.

    With `match_date` (the default) rows pair only within the same run date, so a
    multi-date table is not multiplied. `match_date=False` pairs on media_id alone.
    """
    if match_date:
        return dim.join(fact.drop("load_timestamp"), ["media_id", "execution_date"], "inner")
    d = dim.withColumnRenamed("execution_date", "dim_execution_date")
    f = (fact.drop("load_timestamp")
         .withColumnRenamed("execution_date", "fact_execution_date"))
    return d.join(f, "media_id", "inner")


# --- headline aggregates -------------------------------------------------------------


def total_videos(dim: DataFrame) -> DataFrame:
    return dim.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def total_plays(fact: DataFrame) -> DataFrame:
    return fact.agg(F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("total_plays"))


def total_visitors(fact: DataFrame) -> DataFrame:
    return fact.agg(F.coalesce(F.sum("unique_visitors"), F.lit(0)).cast("bigint")
                    .alias("total_visitors"))


def avg_engagement(fact: DataFrame) -> DataFrame:
    return fact.agg(F.coalesce(F.avg(F.col("engagement_pct")), F.lit(0.0))
                    .alias("avg_engagement"))


def key_metrics(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The four headline numbers in one row: the fact is aggregated in one pass and
    paired with the dimension count (both sides are single rows)."""
    f = fact.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce(F.sum("unique_visitors"), F.lit(0)).cast("bigint").alias("total_visitors"),
        F.coalesce(F.avg(F.col("engagement_pct")), F.lit(0.0)).alias("avg_engagement"))
    d = total_videos(dim).withColumnRenamed("total", "total_videos")
    return d.crossJoin(f).select("total_videos", "total_plays", "total_visitors",
                                 "avg_engagement")


def key_metrics_by_date(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The four headline numbers of every run date of the dimension."""
    f = fact.groupBy("execution_date").agg(
        F.sum("plays").alias("plays"), F.sum("unique_visitors").alias("visitors"),
        F.avg("engagement_pct").alias("engagement"))
    d = dim.groupBy("execution_date").agg(F.count(F.lit(1)).alias("total_videos"))
    return d.join(f, "execution_date", "left").select(
        "execution_date", "total_videos",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("total_visitors"),
        F.coalesce("engagement", F.lit(0.0)).alias("avg_engagement"))


def plays_weighted_engagement(fact: DataFrame) -> DataFrame:
    """Engagement weighted by plays over played rows with an engagement value."""
    used = fact.where(F.col("engagement_pct").isNotNull() & (F.col("plays") > 0))
    return used.agg(
        weighted_avg(F.col("engagement_pct"), F.col("plays")).alias("weighted_engagement"),
        F.count(F.lit(1)).cast("bigint").alias("rows_used"))


# --- top-k reports -------------------------------------------------------------------


def round2(c):
    """Round half away from zero to 2 decimals."""
    return F.round(c, 2)


def top_videos(dim: DataFrame, fact: DataFrame, k: int = 20) -> DataFrame:
    """The k most-played videos with duration, project, visitors and rounded engagement.
    Zero and null plays are eligible; nulls sort last."""
    j = join_media_engagement(dim, fact)
    return (j.orderBy(F.col("plays").desc_nulls_last(), F.col("media_id").asc(),
                      F.col("execution_date").asc())
            .limit(k)
            .select("title", "duration_seconds", "project_name", "plays", "unique_visitors",
                    round2(F.col("engagement_pct")).alias("engagement_pct")))


def top_videos_by_plays(dim: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    """The bar-chart slice: the first k rows of top_videos."""
    return top_videos(dim, fact, k).select("title", "plays", "engagement_pct")


def engagement_leaders(fact: DataFrame, k: int = 15) -> DataFrame:
    """Played videos ranked by engagement rounded to 2 decimals (rounded first, then
    sorted), then media_id."""
    played = filter_played(fact).withColumn("engagement_pct", round2(F.col("engagement_pct")))
    return (played.orderBy(F.col("engagement_pct").desc_nulls_last(), F.col("media_id").asc(),
                           F.col("execution_date").asc())
            .limit(k)
            .select("media_name", "plays", "unique_visitors", "engagement_pct",
                    round2(F.col("hours_watched")).alias("hours_watched")))


def watch_time_leaders(fact: DataFrame, k: int = 10, rank_by: str = "engagement") -> DataFrame:
    """The watch-time panel. By default, as on the original dashboard, it is the first k
    engagement leaders; `rank_by="hours"` ranks played videos by hours watched instead."""
    if rank_by == "engagement":
        return engagement_leaders(fact, k).select("media_name", "hours_watched")
    if rank_by != "hours":
        raise ValueError("rank_by must be 'engagement' or 'hours'")
    return (filter_played(fact)
            .orderBy(F.col("hours_watched").desc_nulls_last(), F.col("media_id").asc(),
                     F.col("execution_date").asc())
            .limit(k)
            .select("media_name", round2(F.col("hours_watched")).alias("hours_watched")))


def video_library(dim: DataFrame, k: int = 50) -> DataFrame:
    """The k newest media by creation text (compared as text, offsets not normalised)."""
    return (dim.orderBy(F.col("created_at").desc_nulls_last(), F.col("media_id").asc(),
                        F.col("execution_date").asc())
            .limit(k)
            .select("media_id", "title", "duration_seconds", "media_type", "status",
                    "project_name", "created_at"))


def preview(df: DataFrame, k: int = 100) -> DataFrame:
    """The k rows with the smallest media_id, all columns."""
    return df.orderBy(F.col("media_id").asc_nulls_last(), F.col("execution_date").asc()).limit(k)


# --- breakdowns ----------------------------------------------------------------------


def project_engagement_rollup(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per project: videos, plays, visitors, hours and mean engagement. A hot project
    aggregates map-side first, so its size does not land on one task."""
    j = join_media_engagement(dim, fact)
    return j.groupBy("project_id").agg(
        F.min("project_name").alias("project_name"),
        F.count(F.lit(1)).cast("bigint").alias("videos"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum("unique_visitors"), F.lit(0)).cast("bigint").alias("unique_visitors"),
        F.coalesce(F.sum(F.col("hours_watched")), F.lit(0.0)).alias("hours_watched"),
        F.avg(F.col("engagement_pct")).alias("avg_engagement"))


def media_type_breakdown(dim: DataFrame, fact: DataFrame) -> DataFrame:
    j = join_media_engagement(dim, fact)
    return j.groupBy("media_type", "archived").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.col("hours_watched")), F.lit(0.0)).alias("hours_watched"))


def project_top_videos(dim: DataFrame, fact: DataFrame, k: int = 3) -> DataFrame:
    """The k most-played videos of each project (null project is one group).

    row_number() <= k is planned with a window group limit on both sides of the shuffle:
    each input partition forwards at most k rows per project, so a project holding a large
    share of all media does not flood one task.
    """
    j = join_media_engagement(dim, fact)
    w = Window.partitionBy("project_id").orderBy(F.col("plays").desc_nulls_last(),
                                                 F.col("media_id").asc())
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("project_id", F.col("rank").cast("int").alias("rank"), "media_id",
                         "title", "plays")


def project_hours_share(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Each project's hours watched and its share of the run date's total. The total is a
    one-row aggregate paired with every project row."""
    j = join_media_engagement(dim, fact)
    per = j.groupBy("project_id").agg(
        F.coalesce(F.sum(F.col("hours_watched")), F.lit(0.0)).alias("hours_watched"))
    total = j.agg(F.sum(F.col("hours_watched")).alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "project_id", "hours_watched",
        F.when(F.col("_total") != 0, F.col("hours_watched") / F.col("_total")).alias("share"))


def engagement_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of engagement: each returned value is one of the
    values, with rank error at most n / accuracy (a mergeable quantile sketch)."""
    q = F.percentile_approx("engagement_pct", [0.5, 0.9, 0.99], accuracy)
    return fact.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def column_null_profile(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Null counts of every column of both tables, one aggregate pass per table."""
    parts = []
    for name, df in (("dim_media", dim), ("fact_engagement", fact)):
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)]))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                stacked.alias("_c")))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", F.col("_c.column_name").alias("column_name"),
                      F.col("rows").cast("bigint").alias("rows"),
                      F.col("_c.nulls").cast("bigint").alias("nulls"),
                      F.when(F.col("rows") > 0, F.col("_c.nulls") / F.col("rows"))
                      .alias("null_share"))


def play_rate_consistency_check(fact: DataFrame) -> DataFrame:
    """One row per (media_id, issue) for statistics that contradict each other or are
    missing. Comparisons with a null raise no issue."""
    measures = ["page_loads", "plays", "play_rate", "hours_watched", "engagement_pct",
                "unique_visitors"]
    c = F.col
    checks = [
        ("play_rate_mismatch", (c("page_loads") > 0) & c("plays").isNotNull()
         & c("play_rate").isNotNull()
         & (F.abs(c("play_rate") - F.try_divide(c("plays"), c("page_loads"))) > 0.000001)),
        ("plays_exceed_loads", c("plays") > c("page_loads")),
        ("visitors_exceed_loads", c("unique_visitors") > c("page_loads")),
        ("negative_value", F.greatest(*[F.coalesce(c(m) < 0, F.lit(False)) for m in measures])),
        ("missing_measures", ~F.greatest(*[c(m).isNotNull() for m in measures])),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return fact.select("media_id", F.explode(F.array_compact(issues)).alias("issue"))
