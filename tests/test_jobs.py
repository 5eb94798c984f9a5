"""Jobs that write tables: curate, backfill, compaction, run history, history and upserts."""

import datetime as dt
import os

import pytest

from builders import document_object, envelope, lines_object, listing
from reelmetrics.operators import history as H
from reelmetrics.operators.curate import project_dim_media
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.operators.runs import run_history
from reelmetrics.plans import jobs
from reelmetrics.sources import raw_zone as RZ


def zone(spark, changed_title=False):
    a, b = "2024-03-07", "2024-03-08"
    return listing(spark, [
        document_object(a, envelope(1, "One", ingested=f"{a}T02:00:00")),
        document_object(a, envelope(2, "Two", ingested=f"{a}T02:00:00")),
        document_object(b, envelope(1, "One b" if changed_title else "One", ingested=f"{b}T02:00:00")),
        lines_object(b, [envelope(3, "Three", ingested=f"{b}T02:00:00"), '{"media_id": "unknown"}']),
        document_object("2024-03-09", "{ broken", key="raw/execution_date=2024-03-09/media_id=7/data.json"),
    ])


def test_curate_writes_one_date_and_a_rerun_replaces_only_it(spark, scratch):
    dim, fact, q = f"{scratch}/dim", f"{scratch}/fact", f"{scratch}/q"
    counts = jobs.curate(spark, zone(spark), "2024-03-07", "2024-03-08 00:00:00", dim, fact, q)
    assert dict((r.stage, r.records) for r in counts.collect()) == {
        "raw": 2, "rejected": 0, "dim_media": 2, "fact_engagement": 2}
    jobs.curate(spark, zone(spark), "2024-03-08", "2024-03-09 00:00:00", dim, fact, q)
    jobs.curate(spark, zone(spark, changed_title=True), "2024-03-08", "2024-03-10 00:00:00",
                dim, fact, q)
    stored = jobs.read_dim_media(spark, dim)
    by_date = {(r.execution_date, r.media_id): (r.title, r.load_timestamp) for r in stored.collect()}
    assert by_date[("2024-03-07", 1)] == ("One", dt.datetime(2024, 3, 8))
    assert by_date[("2024-03-08", 1)] == ("One b", dt.datetime(2024, 3, 10))
    assert len(by_date) == 4
    fact_rows = jobs.read_fact_engagement(spark, fact).where("execution_date = '2024-03-08'")
    assert fact_rows.count() == 2
    assert {r.load_timestamp for r in fact_rows.collect()} == {dt.datetime(2024, 3, 10)}
    assert spark.read.parquet(q).count() == 1


def test_curate_fails_before_writing_when_nothing_is_valid(spark, scratch):
    with pytest.raises(jobs.NoDataToProcess, match="No data to process"):
        jobs.curate(spark, zone(spark), "2024-03-09", "2024-03-10 00:00:00",
                    f"{scratch}/dim", f"{scratch}/fact", f"{scratch}/q")
    with pytest.raises(jobs.NoDataToProcess):
        jobs.curate(spark, zone(spark), "2024-03-20", "2024-03-21 00:00:00",
                    f"{scratch}/dim", f"{scratch}/fact")
    assert not os.path.exists(f"{scratch}/dim") and not os.path.exists(f"{scratch}/fact")
    with pytest.raises(ValueError):
        jobs.curate(spark, zone(spark), "../x", "2024-03-10 00:00:00", f"{scratch}/d", f"{scratch}/f")


def test_backfill_curates_every_valid_date(spark, scratch):
    out = jobs.curate_backfill(spark, zone(spark), "2024-03-10 00:00:00", f"{scratch}/dim",
                               f"{scratch}/fact", f"{scratch}/q")
    rows = {r.execution_date: (r.dim_rows, r.fact_rows, r.rejected) for r in out.collect()}
    assert rows == {"2024-03-07": (2, 2, 0), "2024-03-08": (2, 2, 1)}


def test_compaction_round_trip_and_rerun(spark, scratch):
    src = zone(spark)
    jobs.compact_raw_zone(src, f"{scratch}/c1", f"{scratch}/q")
    back = RZ.read_raw_zone(RZ.list_raw_zone_files(spark, f"{scratch}/c1"))
    expected = latest_raw_per_key(RZ.envelopes(RZ.parse_documents(RZ.documents(src))))
    cols = ["execution_date", "media_id", "name", "project_id", "play_count", "ingestion_ts"]
    assert sorted(back.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    jobs.compact_raw_zone(RZ.list_raw_zone_files(spark, f"{scratch}/c1"), f"{scratch}/c2")
    again = RZ.read_raw_zone(RZ.list_raw_zone_files(spark, f"{scratch}/c2"))
    assert sorted(again.select(*cols).collect()) == sorted(back.select(*cols).collect())


def test_run_history_from_log_lines(spark):
    # Made-up log lines; line 3 was shipped twice.
    t = lambda s: dt.datetime(2024, 3, 8, 2, 0, s)
    rows = [(1, 10, "2024-03-08", t(0), "INFO", None, "Starting ingestion for 2024-03-08"),
            (2, 10, "2024-03-08", t(1), "INFO", 5, "Processing: A (5)"),
            (3, 10, "2024-03-08", t(3), "ERROR", 6, "Processing error: bad"),
            (3, 10, "2024-03-08", t(3), "ERROR", 6, "Processing error: bad"),
            (4, 10, "2024-03-08", t(2), "ERROR", 7, "Processing error: worse"),
            (5, 11, "2024-03-09", t(4), "ERROR", None, "Media fetch failed: timeout")]
    log = spark.createDataFrame(rows, "log_id bigint, run_id bigint, execution_date string, "
                                      "logged_at timestamp, level string, media_id bigint, "
                                      "message string")
    runs = {r.run_id: r for r in run_history(log).collect()}
    assert runs[10].status == "SUCCESS" and runs[10].media_processed == 1
    assert runs[10].errors == ["Processing error: worse", "Processing error: bad"]
    assert runs[10].duration_seconds == 3.0
    assert (runs[11].status, runs[11].status_code) == ("FAILED", 500)


def _dims(spark):
    rows = [(1, "A", "ready", "2024-03-01"), (1, "A", "ready", "2024-03-02"),
            (1, "B", "ready", "2024-03-04"), (1, "A", "ready", "2024-03-05"),
            (2, "X", "processing", "2024-03-01"), (2, "X", "ready", "2024-03-05"),
            (3, None, None, "2024-03-02")]
    base = spark.createDataFrame(rows, "media_id bigint, name string, status string, "
                                       "execution_date string")
    latest = base.selectExpr("execution_date", "media_id", "name", "'h' AS hashed_id",
                             "CAST(NULL AS STRING) AS description", "'c' AS created",
                             "'u' AS updated", "1.0D AS duration", "'Video' AS media_type",
                             "status", "false AS archived", "7L AS project_id",
                             "'P' AS project_name")
    return project_dim_media(latest, "2024-03-06 00:00:00")


def test_history_merges_equal_the_rebuild_and_are_idempotent(spark):
    dim = _dims(spark)
    built = sorted(tuple(r) for r in H.build_media_history(dim).collect())
    hist = H.empty_history(spark)
    for d in ["2024-03-01", "2024-03-02", "2024-03-04", "2024-03-05"]:
        day = dim.where(f"execution_date = '{d}'")
        hist = spark.createDataFrame(H.merge_media_history(hist, day, d).collect(),
                                     H.empty_history(spark).schema)
        again = H.merge_media_history(hist, day, d)
        assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in hist.collect())
    assert sorted(tuple(r) for r in hist.collect()) == built
    versions = {(r.media_id, r.version): (r.valid_from, r.valid_to, r.last_seen, r.is_current)
                for r in hist.collect()}
    assert versions[(1, 1)] == ("2024-03-01", "2024-03-04", "2024-03-02", False)
    assert versions[(1, 3)] == ("2024-03-05", None, "2024-03-05", True)
    assert versions[(3, 1)] == ("2024-03-02", None, "2024-03-02", False)


def test_current_upsert_is_order_independent(spark):
    dim = _dims(spark)
    expected = sorted(tuple(r) for r in H.build_media_current(dim).collect())
    for order in (["2024-03-05", "2024-03-01", "2024-03-04", "2024-03-02"],
                  ["2024-03-01", "2024-03-02", "2024-03-04", "2024-03-05"]):
        cur = spark.createDataFrame([], H.build_media_current(dim).schema)
        for d in order:
            cur = spark.createDataFrame(
                H.upsert_media_current(cur, dim.where(f"execution_date = '{d}'")).collect(),
                cur.schema)
        assert sorted(tuple(r) for r in cur.collect()) == expected


def test_curate_twice_gives_the_same_tables_apart_from_load_time(spark, scratch):
    dim, fact = f"{scratch}/dim", f"{scratch}/fact"
    def stored():
        d = jobs.read_dim_media(spark, dim).drop("load_timestamp")
        f = jobs.read_fact_engagement(spark, fact).drop("load_timestamp")
        return sorted(tuple(r) for r in d.collect()), sorted(tuple(r) for r in f.collect())
    jobs.curate(spark, zone(spark), "2024-03-08", "2024-03-09 00:00:00", dim, fact)
    first = stored()
    jobs.curate(spark, zone(spark), "2024-03-08", "2024-03-11 00:00:00", dim, fact)
    assert stored() == first
    assert {r.load_timestamp for r in jobs.read_dim_media(spark, dim).collect()} == \
        {dt.datetime(2024, 3, 11)}
