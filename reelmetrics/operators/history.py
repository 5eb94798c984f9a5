"""Media attribute history (versioned) and the one-row-per-media current table.

Both have a whole-history builder (windows over every curated date) and a merge that folds
one curated date into a stored table, so a daily job touches one date and a rebuild can be
checked against the merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["title", "description", "media_type", "status", "archived", "duration_seconds",
           "project_id", "project_name"]
HISTORY_COLUMNS = (["media_id", "version", "valid_from", "valid_to", "last_seen"] + TRACKED
                   + ["is_current"])
CURRENT_ATTRS = ["title", "hashed_id", "description", "created_at", "updated_at",
                 "duration_seconds", "media_type", "status", "archived", "project_id",
                 "project_name"]
CURRENT_COLUMNS = ["media_id"] + CURRENT_ATTRS + ["first_seen", "last_seen"]


def _same_tracked(prefix_a: str, prefix_b: str):
    """Null-safe equality of every tracked attribute between two column prefixes."""
    return reduce(lambda a, b: a & b,
                  [F.col(prefix_a + c).eqNullSafe(F.col(prefix_b + c)) for c in TRACKED])


def _mark_current(history: DataFrame, latest_date: str | None = None) -> DataFrame:
    """is_current: the last version of a media that is present on the latest date. The
    latest date is computed (a one-row aggregate) unless the caller knows it."""
    if latest_date is not None:
        return history.withColumn(
            "is_current", F.col("valid_to").isNull() & (F.col("last_seen") == F.lit(latest_date))
        ).select(*HISTORY_COLUMNS)
    latest = history.agg(F.max("last_seen").alias("_latest"))
    return (history.crossJoin(F.broadcast(latest))
            .withColumn("is_current", F.col("valid_to").isNull()
                        & (F.col("last_seen") == F.col("_latest")))
            .select(*HISTORY_COLUMNS))


def build_media_history(dim: DataFrame) -> DataFrame:
    """Versioned history from the dimension rows of every curated date.

    A version starts on a media's first date and wherever a tracked value differs from
    its previous present date; absent dates neither end nor start a version.
    """
    w = Window.partitionBy("media_id").orderBy("execution_date")
    prev = dim.select("media_id", "execution_date", *TRACKED,
                      *[F.lag(c).over(w).alias("_p_" + c) for c in TRACKED],
                      F.lag("execution_date").over(w).alias("_p_date"))
    starts = F.col("_p_date").isNull() | ~_same_tracked("", "_p_")
    versioned = prev.withColumn("version", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    per = versioned.groupBy("media_id", "version").agg(
        F.min("execution_date").alias("valid_from"), F.max("execution_date").alias("last_seen"),
        *[F.first(c, ignorenulls=False).alias(c) for c in TRACKED])
    vw = Window.partitionBy("media_id").orderBy("version")
    out = per.withColumn("valid_to", F.lead("valid_from").over(vw))
    return _mark_current(out)


def empty_history(spark) -> DataFrame:
    schema = ("media_id bigint, version int, valid_from string, valid_to string, "
              "last_seen string, title string, description string, media_type string, "
              "status string, archived boolean, duration_seconds double, project_id bigint, "
              "project_name string, is_current boolean")
    return spark.createDataFrame([], schema)


def merge_media_history(history: DataFrame, dim_day: DataFrame, run_date: str,
                        latest_date: str | None = None) -> DataFrame:
    """Fold one curated date into the history, dates being merged in ascending order.
    `latest_date`, when given, is the newest date merged so far (including this one).

    Per media of the date: a new media starts version 1; equal tracked values extend the
    open version's last_seen; changed values close it (valid_to = run date) and open the
    next. A date not newer than the media's last_seen was already merged and changes
    nothing, so merging a date twice is a no-op.
    """
    inc = dim_day.select("media_id", *[F.col(c).alias("_n_" + c) for c in TRACKED])
    open_v = history.where(F.col("valid_to").isNull()).select(
        "media_id", F.col("version").alias("_o_version"),
        F.col("last_seen").alias("_o_last_seen"), *[F.col(c).alias("_o_" + c) for c in TRACKED])
    j = inc.join(open_v, "media_id", "left")
    d = F.lit(run_date)
    is_new = F.col("_o_version").isNull()
    fresh = ~is_new & (F.col("_o_last_seen") < d)
    same = _same_tracked("_n_", "_o_")
    actions = j.select(
        "media_id", "_o_version",
        F.when(is_new, "new").when(fresh & same, "extend").when(fresh, "change")
        .alias("_action"), *[F.col("_n_" + c) for c in TRACKED])
    # Updates to the open version: extend last_seen, or close it.
    upd = actions.where(F.col("_action").isin("extend", "change")).select(
        "media_id", F.col("_o_version").alias("version"), "_action")
    h = history.join(upd, ["media_id", "version"], "left").select(
        "media_id", "version", "valid_from",
        F.when(F.col("_action") == "change", d).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_action") == "extend", d).otherwise(F.col("last_seen")).alias("last_seen"),
        *TRACKED)
    opened = actions.where(F.col("_action").isin("new", "change")).select(
        "media_id",
        F.coalesce(F.col("_o_version") + 1, F.lit(1)).cast("int").alias("version"),
        d.alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        d.alias("last_seen"), *[F.col("_n_" + c).alias(c) for c in TRACKED])
    return _mark_current(h.unionByName(opened), latest_date)


def build_media_current(dim: DataFrame) -> DataFrame:
    """One row per media: attributes of its greatest run date, first and last seen."""
    attrs = F.struct(*[F.col(c) for c in CURRENT_ATTRS])
    g = dim.groupBy("media_id").agg(
        F.max_by(attrs, F.col("execution_date")).alias("_a"),
        F.min("execution_date").alias("first_seen"),
        F.max("execution_date").alias("last_seen"))
    return g.select("media_id", *[F.col("_a." + c).alias(c) for c in CURRENT_ATTRS],
                    "first_seen", "last_seen")


def upsert_media_current(current: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Upsert one curated date: a later date always wins, whatever the merge order. A
    rerun of the same date replaces that date's attributes."""
    incoming = dim_day.select("media_id", *CURRENT_ATTRS,
                              F.col("execution_date").alias("first_seen"),
                              F.col("execution_date").alias("last_seen"),
                              F.lit(1).alias("_incoming"))
    both = current.withColumn("_incoming", F.lit(0)).unionByName(incoming)
    attrs = F.struct(*[F.col(c) for c in CURRENT_ATTRS])
    g = both.groupBy("media_id").agg(
        F.max_by(attrs, F.struct(F.col("last_seen"), F.col("_incoming"))).alias("_a"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return g.select("media_id", *[F.col("_a." + c).alias(c) for c in CURRENT_ATTRS],
                    "first_seen", "last_seen")
