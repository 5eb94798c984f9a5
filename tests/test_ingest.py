"""Ingest from captured responses. Catalog items, ids and API answers are made up for the test."""

import datetime as dt
import json

from reelmetrics.operators import ingest as I
from reelmetrics.plans import ingest as ING
from reelmetrics.schemas import RUN_STATUS_SCHEMA

D = "2024-03-08"
PAGES = ("page_id bigint, execution_date string, page_number int, requested_at timestamp, "
         "http_status int, body string")
STATS = ("request_id bigint, execution_date string, media_id bigint, requested_at timestamp, "
         "http_status int, body string")


def item(i, **kw):
    d = {"id": i, "name": f"Clip {i}", "hashed_id": f"h{i}", "type": "Video", "status": "ready",
         "archived": False, "duration": 30.0, "project": {"id": 9, "name": "P", "hashed_id": "p9"}}
    d.update(kw)
    return d


def t(sec):
    return dt.datetime(2024, 3, 8, 2, 0, sec)


def catalog(spark, date=D, fail_page_2=False, changed=False, drop_item=False):
    p1 = [item(1), item(2, name="  Spaced "), {"name": "no id here"}]
    p2 = [item(2, name="  Spaced "), item(3, extra_field={"k": 1})]
    p3 = [item(4, name=None)] if not drop_item else []
    n4 = {k: v for k, v in item(5).items() if k != "name"}
    p3.append(n4)
    if changed:
        p1[0] = item(1, name="Clip 1 renamed")
    rows = [
        (1, date, 1, t(1), 200, json.dumps(p1)),
        (2, date, 2, t(2), 429, "Too Many Requests"),
        (3, date, 2, t(3), 500 if fail_page_2 else 200, "oops" if fail_page_2 else json.dumps(p2)),
        (4, date, 3, t(4), 200, json.dumps(p3)[:-5]),  # truncated, then fetched again
        (5, date, 3, t(5), 200, json.dumps(p3)),
    ]
    return spark.createDataFrame(rows, PAGES)


def stats(spark, date=D):
    ok = {"load_count": 10, "play_count": 5, "play_rate": 0.5, "hours_watched": 1.25,
          "engagement": 0.4, "visitors": 8}
    rows = [
        (1, date, 1, t(10), 200, json.dumps(ok)),
        (2, date, 2, t(11), 500, "server error"),
        (3, date, 2, t(12), 200, json.dumps(dict(ok, play_count="many"))),
        (4, date, 3, t(13), None, None),
        (5, date, 4, t(14), 200, "{}"),
        (6, date, 5, t(15), 404, "not found"),
        (7, date, 1, t(16), 200, json.dumps(dict(ok, play_count=6))),
        (8, date, 99, t(17), 200, json.dumps(ok)),
    ]
    return spark.createDataFrame(rows, STATS)


def test_catalog_items_and_identity(spark):
    items = I.read_catalog_items(catalog(spark))
    assert items.count() == 2 + 3 + 2  # the repeated item on page 2 is a second occurrence
    ids = {(r.page_number, r.position): (r.media_id, r.name, r.usable)
           for r in I.default_media_identity(items).collect()}
    assert ids[(1, 1)] == (2, "  Spaced ", True)
    assert ids[(1, 2)] == (None, "no id here", False)
    assert ids[(3, 0)] == (4, None, True)
    assert ids[(3, 1)] == (5, "unknown", True)


def test_no_task_gets_the_whole_catalog_of_a_date(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if Spark could not tell that there are few run dates
    try:
        items = I.read_catalog_items(catalog(spark))
        plan = items._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert items.count() == 7
    finally:
        spark.conf.set(limit, before)


def test_catalog_pages_move_as_text_only(spark, monkeypatch):
    moved, choose = [], I.keep_first
    monkeypatch.setattr(I, "keep_first", lambda df, *rest: moved.append(dict(df.dtypes)) or choose(df, *rest))
    assert I.read_catalog_items(catalog(spark)).count() > 0
    assert len(moved) == 1 and "body" in moved[0] and "variant" not in moved[0].values()


def test_page_health_and_stats_parsing(spark):
    health = {r.page_number: r for r in I.catalog_page_health(catalog(spark)).collect()}
    assert (health[2].attempts, health[2].failed_attempts, health[2].items) == (2, 1, 2)
    assert (health[3].failed_attempts, health[3].items, health[3].retried) == (1, 2, True)
    parsed = {r.media_id: r for r in I.parse_stats_responses(stats(spark)).collect()}
    assert parsed[1].play_count == 6                       # the latest 200 wins
    assert parsed[2].lookup_ok and parsed[2].play_count is None and parsed[2].visitors == 8
    assert not parsed[3].lookup_ok and parsed[3].load_count is None
    assert parsed[4].lookup_ok and parsed[4].play_count is None
    fails = {r.media_id: (r.reason, r.attempts) for r in I.stats_lookup_failures(stats(spark)).collect()}
    assert fails == {3: ("timeout", 1), 4: ("empty", 1), 5: ("http_404", 1)}
    orphans = I.orphan_stats_requests(stats(spark), I.read_catalog_items(catalog(spark)))
    assert [(r.media_id, r.last_status) for r in orphans.collect()] == [(99, 200)]


def test_ingest_lands_one_envelope_per_media_and_records_the_run(spark, scratch):
    status = ING.ingest_run(spark, catalog(spark), stats(spark), D, f"{scratch}/raw",
                            f"{scratch}/status").first()
    assert (status.status, status.status_code) == ("SUCCESS", 200)
    assert status.media_processed == status.records_ingested == 5
    assert len(status.errors) == 1 and status.errors[0].startswith("Processing error: ")
    landed = {r.media_id: r for r in ING.landed_envelopes(spark, f"{scratch}/raw", D).collect()}
    assert sorted(landed) == [1, 2, 3, 4, 5]
    assert landed[3].play_count is None and landed[3].load_count is None   # failed lookup
    assert landed[5].name == "unknown" and landed[4].name is None
    raw = spark.read.text(f"{scratch}/raw").collect()
    assert any('"extra_field":{"k":1}' in r.value for r in raw)      # whole catalog object kept
    assert spark.read.schema(RUN_STATUS_SCHEMA).parquet(f"{scratch}/status").count() == 1


def test_failed_catalog_page_fails_the_run_and_lands_nothing(spark, scratch):
    status = ING.ingest_run(spark, catalog(spark, fail_page_2=True), stats(spark), D,
                            f"{scratch}/raw", f"{scratch}/status").first()
    assert (status.status, status.status_code, status.records_ingested) == ("FAILED", 500, 0)
    assert len(status.errors) == 1 and status.errors[0].startswith("Media fetch failed: ")
    assert spark.read.schema(RUN_STATUS_SCHEMA).parquet(f"{scratch}/status").count() == 1


def test_rerun_replaces_changed_items_and_keeps_missing_ones(spark, scratch):
    raw = f"{scratch}/raw"
    ING.ingest_run(spark, catalog(spark), stats(spark), D, raw, f"{scratch}/status",
                   ingested_at=dt.datetime(2024, 3, 8, 2))
    ING.ingest_run(spark, catalog(spark, changed=True, drop_item=True), stats(spark), D, raw,
                   f"{scratch}/status", ingested_at=dt.datetime(2024, 3, 8, 5))
    landed = {r.media_id: r.name for r in ING.landed_envelopes(spark, raw, D).collect()}
    assert landed[1] == "Clip 1 renamed" and 4 in landed
    assert spark.read.schema(RUN_STATUS_SCHEMA).parquet(f"{scratch}/status").count() == 2


def test_invalid_run_date_is_refused(spark, scratch):
    import pytest
    with pytest.raises(ValueError):
        ING.ingest_run(spark, catalog(spark), stats(spark), "../x", f"{scratch}/raw")


def test_landed_text_keeps_numbers_as_received(spark, scratch):
    # Made-up answers: a whole number written as 5.0, and an integer longer than 64 bits.
    pages = spark.createDataFrame([(1, D, 1, t(1), 200, '[{"id": 1,\n "serial": 123456789012345678901234567890}]')],
                                  PAGES)
    lookups = spark.createDataFrame([(1, D, 1, t(2), 200, '{"play_count": 5.0, "visitors": 8}')], STATS)
    ING.ingest_run(spark, pages, lookups, D, f"{scratch}/raw")
    landed = ING.landed_envelopes(spark, f"{scratch}/raw", D).first()
    assert (landed.play_count, landed.visitors) == (None, 8)
    text = spark.read.text(f"{scratch}/raw").first().value
    assert "123456789012345678901234567890" in text and "5.0" in text
