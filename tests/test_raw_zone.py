"""Reading the raw zone: layouts, quarantine, exact JSON typing, winners."""

import datetime as dt

from builders import document_object, envelope, lines_object, listing
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.sources import raw_zone as RZ

D = "2024-03-08"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_both_layouts_give_identical_rows(spark):
    docs = [envelope(1), envelope(2, name="Demo", plays=7)]
    as_docs = listing(spark, [document_object(D, d) for d in docs])
    as_lines = listing(spark, [lines_object(D, docs)])
    cols = ["media_id", "name", "project_id", "play_count", "engagement", "ingestion_ts"]
    a = RZ.read_raw_zone(as_docs).select(*cols)
    b = RZ.read_raw_zone(as_lines).select(*cols)
    assert sorted(a.collect()) == sorted(b.collect())
    assert _rows(RZ.read_raw_zone(as_lines), "line_number") == [(1,), (2,)]


def test_corrupt_documents_are_quarantined_and_the_rest_load(spark):
    # Deliberately truncated, empty and non-object documents, made up for the test.
    objects = [
        document_object(D, envelope(1)),
        document_object(D, '{"media_id": 2, "name": "Dem', key=f"raw/execution_date={D}/media_id=2/data.json"),
        document_object(D, "", key=f"raw/execution_date={D}/media_id=3/data.json"),
        document_object(D, '[1, 2]', key=f"raw/execution_date={D}/media_id=4/data.json"),
        document_object(D, '{"media_id": "unknown", "name": "x"}',
                        key=f"raw/execution_date={D}/media_id=unknown/data.json"),
        lines_object(D, [envelope(5), '{"media_id": 6.0}', "", "   ", envelope(7)]),
    ]
    lst = listing(spark, objects)
    assert _rows(RZ.read_raw_zone(lst), "media_id") == [(1,), (5,), (7,)]
    q = {(r.object_key.split("/")[-2], r.line_number): r.reason
         for r in RZ.quarantine(lst).collect()}
    assert q[("media_id=2", 1)] == "unparseable"
    assert q[(f"execution_date={D}", 2)] == "missing_media_id"
    reasons = sorted(r.reason for r in RZ.quarantine(lst).collect())
    assert reasons == ["missing_media_id", "missing_media_id", "unparseable", "unparseable",
                       "unparseable"]
    # Blank lines are not documents; the line number is the index in the object.
    lines = _rows(RZ.read_raw_zone(lst).where("object_key like '%jsonl'"), "line_number")
    assert lines == [(1,), (5,)]


def test_wrong_json_types_null_only_that_field(spark):
    doc = envelope(1, stats={"load_count": 10, "play_count": "many", "play_rate": 3,
                             "hours_watched": "NaN", "engagement": 0.5, "visitors": 4.0})
    doc["name"] = 5
    doc["media_info"]["archived"] = "true"
    row = RZ.read_raw_zone(listing(spark, [document_object(D, doc)])).first()
    assert row.media_id == 1 and row.load_count == 10
    assert row.play_count is None and row.visitors is None and row.hours_watched is None
    assert row.play_rate == 3.0 and row.engagement == 0.5
    assert row.name is None and row.archived is None


def test_extra_fields_are_dropped_and_text_is_kept_exactly(spark):
    doc = envelope(1, name="  Café INTRO ", extra={"thumbnail": {"url": "x"}, "tags": ["a"]})
    row = RZ.read_raw_zone(listing(spark, [document_object(D, doc)])).first()
    assert row.name == "  Café INTRO "
    assert "thumbnail" not in row.asDict()


def test_repeated_objects_are_read_once(spark):
    obj = document_object(D, envelope(1))
    assert RZ.read_raw_zone(listing(spark, [obj, obj, obj])).count() == 1


def test_newest_ingestion_wins_and_unreadable_time_loses(spark):
    late = dt.datetime(2024, 3, 12, 4, 0)
    objects = [
        document_object(D, envelope(1, name="current", ingested="2024-03-08T02:00:00")),
        lines_object(D, [envelope(1, name="stale", ingested="2024-03-08T01:00:00")], "a.jsonl"),
        lines_object(D, [envelope(1, name="rerun", ingested="2024-03-12T04:00:00")], "b.jsonl",
                     modified=late),
        lines_object(D, [envelope(2, name="no time", ingested="not a time")], "c.jsonl"),
        lines_object(D, [envelope(2, name="timed", ingested="2024-03-08T00:00:01")], "d.jsonl"),
    ]
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(listing(spark, objects))))
    won = {r.media_id: r.name for r in latest_raw_per_key(env).collect()}
    assert won == {1: "rerun", 2: "timed"}


def test_winner_does_not_depend_on_partitioning_or_repeats(spark):
    objects = [lines_object(D, [envelope(i % 5, name=f"v{i}",
                                         ingested=f"2024-03-08T0{i % 3}:00:00")], f"{i}.jsonl")
               for i in range(30)]
    base = listing(spark, objects)
    def winners(df):
        env = RZ.envelopes(RZ.parse_documents(RZ.documents(df)))
        return sorted((r.media_id, r.object_key) for r in latest_raw_per_key(env).collect())
    assert winners(base) == winners(base.union(base).repartition(7)) == winners(base.coalesce(1))


def test_date_filter_reaches_the_scan_and_validates(spark, scratch):
    objects = [document_object(D, envelope(1)), document_object("2024-03-09", envelope(1))]
    path = f"{scratch}/listing"
    listing(spark, objects).write.parquet(path)
    df = RZ.restrict_to_date(spark.read.parquet(path), D)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(object_key,execution_date=2024-03-08/)" in plan
    assert df.count() == 1


def test_malformed_run_dates_do_not_fail_date_arithmetic(spark):
    from reelmetrics.operators import raw_quality as RQ
    from reelmetrics.operators import reports as R
    import json
    objects = [("raw/execution_date=2024-13-45/b.jsonl", dt.datetime(2024, 3, 9), 10, "e",
                json.dumps(envelope(1))),
               lines_object(D, [envelope(2)], modified=dt.datetime(2024, 3, 10))]
    lst = listing(spark, objects)
    late = RQ.late_landed_objects(lst).collect()
    assert [(r.execution_date, r.days_late) for r in late] == [(D, 2)]
    env = RZ.read_raw_zone(lst)
    assert env.count() == 2
    assert R.filter_date_range(env, 7, "2024-03-08").count() == 1
