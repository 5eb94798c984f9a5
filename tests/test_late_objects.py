"""Late objects, the zone stored by run date, further columns and published versions."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from builders import document_object, envelope, lines_object, listing
from reelmetrics.operators.curate import project_dim_media, project_fact_engagement
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.plans import extended, jobs, late, publish
from reelmetrics.plans.context import latest_envelopes
from reelmetrics.schemas import DIM_MEDIA_COLUMNS
from reelmetrics.sources import raw_zone as RZ

A, B, C = "2024-03-07", "2024-03-08", "2024-03-09"
SINCE = f"{C} 12:00:00"
LATE = dt.datetime(2024, 3, 12)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def early_objects():
    extras = {"section": "Intro", "tags": ["b", 5, "a", "b"], "thumbnail": {"url": "u"}, "embed_code": 7}
    return [
        document_object(A, envelope(1, plays=10, ingested=f"{A}T02:00:00", extra=extras)),
        document_object(A, envelope(2, plays=20, ingested=f"{A}T02:00:00")),
        document_object(B, envelope(1, plays=30, ingested=f"{B}T02:00:00", extra=extras)),
        document_object(B, envelope(2, plays=5, ingested=f"{B}T02:00:00", extra={"tags": [], "section": 3})),
        document_object(C, envelope(1, plays=40, ingested=f"{C}T02:00:00", extra={"tags": "a"})),
        lines_object(C, ["{ broken"], "bad.jsonl"),
    ]


def late_objects():
    return [
        # Media 1 changes, media 2 lands again as it was, media 3 is new.
        lines_object(A, [envelope(1, plays=11, ingested="2024-03-12T01:00:00"),
                         envelope(2, plays=20, ingested="2024-03-12T01:00:00"),
                         envelope(3, plays=None, ingested="2024-03-12T01:00:00")], "late.jsonl", LATE),
        lines_object(C, [envelope(1, plays=99, ingested=f"{C}T01:00:00")], "stale.jsonl", LATE),
        lines_object("2024-03-10", ["{ broken"], "bad.jsonl", LATE),
    ]


@pytest.fixture()
def zone(spark):
    late_ones = late_objects()
    return listing(spark, early_objects() + late_ones + late_ones[:1]).repartition(3)


def stored(spark, dim_path, fact_path):
    dim = jobs.read_dim_media(spark, dim_path).drop("load_timestamp").collect()
    fact = jobs.read_fact_engagement(spark, fact_path).drop("load_timestamp").collect()
    return sorted(map(str, dim)), sorted(map(str, fact))


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_dates_with_late_objects_are_curated_again(spark, scratch, zone):
    paths = [f"{scratch}/{n}" for n in ("dim", "fact", "q")]
    jobs.curate_backfill(spark, listing(spark, early_objects()), SINCE, *paths)
    untouched = {p for p in files(scratch) if f"execution_date={B}" in p}
    changes = {r.execution_date: tuple(r)[1:] for r in late.curate_late(spark, zone, SINCE, LATE, *paths).collect()}
    assert changes == {A: (1, 1, 1, 30, 31), C: (1, 0, 0, 40, 40)}
    assert untouched and untouched <= files(scratch)
    full = [f"{scratch}/full-{n}" for n in ("dim", "fact", "q")]
    jobs.curate_backfill(spark, zone, LATE, *full)
    assert stored(spark, *paths[:2]) == stored(spark, *full[:2])
    assert spark.read.parquet(paths[2]).count() == 2
    assert late.curate_late(spark, zone, LATE, LATE, *paths).collect() == []


def test_a_curate_clears_rejected_documents_that_are_gone(spark, scratch):
    paths = [f"{scratch}/{n}" for n in ("dim", "fact", "q")]
    jobs.curate_backfill(spark, listing(spark, early_objects()), SINCE, *paths)
    jobs.curate_backfill(spark, listing(spark, early_objects()[:-1]), SINCE, *paths)
    assert spark.read.parquet(paths[2]).count() == 0


def test_no_shuffle_holds_bodies(spark, zone, scratch):
    path = f"{scratch}/listing"
    zone.write.parquet(path)
    for read in (RZ.read_raw_zone, RZ.quarantine, RZ.typed_documents):
        details = read(spark.read.parquet(path))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", details)
        assert moved and not re.search(r"\b(body|doc|js)#", " ".join(moved))


def test_new_columns_start_at_a_date(spark, scratch):
    zone = listing(spark, early_objects())
    dim_path = f"{scratch}/dim"
    jobs.curate(spark, zone, A, SINCE, dim_path, f"{scratch}/fact")
    before = files(dim_path)
    extended.store_extended(spark, zone, [B, C], SINCE, dim_path, f"{scratch}/q")
    assert before <= files(dim_path)
    table = extended.read_extended_dim_media(spark, dim_path)
    got = {(r.execution_date, r.media_id): (r.section, r.tags, r.thumbnail_url, r.embed_code) for r in table.collect()}
    assert got == {(A, 1): (None,) * 4, (A, 2): (None,) * 4, (B, 1): ("Intro", ["b", None, "a", "b"], "u", None),
                   (B, 2): (None, [], None, None), (C, 1): (None,) * 4}
    whole = project_dim_media(latest_envelopes(zone), SINCE)
    assert sorted(map(str, table.select(*DIM_MEDIA_COLUMNS).collect())) == sorted(map(str, whole.collect()))


def test_readers_see_both_tables_of_one_version(spark, scratch):
    first = RZ.read_raw_zone(listing(spark, early_objects()))
    second = RZ.read_raw_zone(listing(spark, early_objects() + late_objects()))
    assert publish.published(spark, scratch)[0] == 0
    assert publish.publish(spark, scratch, first, SINCE) == 1
    _, dim, fact = publish.published(spark, scratch)
    broken = second.withColumn("play_count", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        publish.publish(spark, scratch, broken, LATE)
    assert publish.published(spark, scratch)[0] == 1
    assert publish.publish(spark, scratch, second, LATE) == 2
    want = {A: (2, 2, 30, 0), B: (2, 2, 35, 0), C: (1, 1, 40, 0)}
    assert {r.execution_date: tuple(r)[1:] for r in publish.consistency(dim, fact).collect()} == want
    version, new_dim, new_fact = publish.published(spark, scratch)
    want[A] = (3, 3, 31, 0)
    assert version == 2 and want == {
        r.execution_date: tuple(r)[1:] for r in publish.consistency(new_dim, new_fact).collect()}
    mixed = {r.execution_date: r.mismatches for r in publish.consistency(new_dim, fact).collect()}
    assert mixed == {A: 3, B: 2, C: 1}


def test_fact_of_changed_media_has_the_newest_values(zone):
    fact = project_fact_engagement(latest_envelopes(zone, A), SINCE)
    assert {(r.media_id, r.plays) for r in fact.collect()} == {(1, 11), (2, 20), (3, None)}


def test_typed_documents_are_not_shuffled_before_they_are_stored(spark, zone):
    twice = zone.unionByName(zone)
    typed = RZ.typed_as_listed(twice)
    assert "hashpartitioning" not in plan(typed)
    once = RZ.typed_documents(twice)
    assert typed.count() == 2 * RZ.typed_as_listed(zone).count() >= 2 * once.count()
    assert sorted(map(str, RZ.rejected_rows(typed).collect())) == sorted(map(str, RZ.rejected_rows(once).collect()))


def test_only_the_named_columns_of_winners_are_shuffled(spark, zone):
    valid = RZ.valid_rows(RZ.typed_as_listed(zone))
    names = latest_raw_per_key(valid, ["name"])
    assert names.columns == ["execution_date", "media_id", "name"]
    assert "description" in plan(latest_raw_per_key(valid)) and "description" not in plan(names)
    every = latest_raw_per_key(valid).select(*names.columns)
    assert sorted(map(str, names.collect())) == sorted(map(str, every.collect()))


def test_objects_listed_once_are_read_without_a_shuffle(spark, zone):
    once = zone.dropDuplicates(["object_key"]).localCheckpoint()
    rows = RZ.read_raw_zone(once, listed_once=True)
    assert "hashpartitioning" not in plan(rows)
    assert sorted(map(str, rows.collect())) == sorted(map(str, RZ.read_raw_zone(zone).collect()))
