"""Inputs that must not be cut, misread or lost. All of them are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from builders import document_object, envelope, lines_object, listing
from reelmetrics.functions import json_values as J
from reelmetrics.functions.aggregates import weighted_avg
from reelmetrics.plans import ingest
from reelmetrics.plans.context import run_dates_desc
from reelmetrics.session import apply_defaults, checkpoint_root
from reelmetrics.sources import api
from reelmetrics.sources import raw_zone as RZ

DAY = "2024-03-08"


def test_only_whole_json_texts_are_parsed(spark):
    apply_defaults(spark)
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}',
             '1,"end of text"', '{"a": 1, "a": 2}', "", "[1, 2]", '{"a": ']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(J.parse(F.col("t")).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, True, False, True, False]


def test_trailing_text_is_quarantined(spark):
    good = json.dumps(envelope(1))
    rows = listing(spark, [lines_object(DAY, [good, good.replace('"media_id": 1', '"media_id": 2') + " x"])])
    assert [r.media_id for r in RZ.read_raw_zone(rows).collect()] == [1]
    assert [(r.line_number, r.reason) for r in RZ.quarantine(rows).collect()] == [(2, "unparseable")]


def test_a_time_without_a_date_is_no_ingestion_time(spark):
    rows = listing(spark, [document_object(DAY, envelope(1, ingested="12:30"))])
    docs = RZ.envelopes(RZ.parse_documents(RZ.documents(rows)))
    assert docs.first().ingestion_ts is None


def test_folders_that_are_no_dates_are_no_run_dates(spark):
    rows = listing(spark, [document_object(DAY, envelope(1)),
                           document_object(DAY, envelope(2), key="raw/execution_date=unknown/a.json")])
    assert run_dates_desc(rows) == [DAY]


def test_small_and_large_values_are_averaged(spark):
    df = spark.createDataFrame([(4e-13, 1), (1e27, 0)], "v double, w bigint")
    assert df.agg(weighted_avg(F.col("v"), F.col("w"))).first()[0] == pytest.approx(4e-13)


def test_a_short_page_does_not_end_the_fetch(spark, scratch):
    pages = {1: [1, 2, 3], 2: [4], 3: [5, 6, 7], 4: [8]}

    def transport():
        return lambda _, query: (200, json.dumps([{"id": i} for i in pages.get(query["page"], [])]))

    got = api.fetch_catalog_pages(spark, transport, DAY, f"{scratch}/pages", pages_per_batch=2, per_page=3)
    assert sum(len(json.loads(r.body)) for r in got.collect()) == 8


def test_a_run_that_breaks_off_is_recorded(spark, monkeypatch, scratch):
    def broken(*_):
        raise OSError("disk gone")

    monkeypatch.setattr(ingest, "land_run_date", broken)
    row = ingest.ingest_run(spark, None, None, DAY, scratch, f"{scratch}/status").first()
    assert (row.status, row.errors) == ("FAILED", ["Unexpected error: disk gone"])
    assert spark.read.parquet(f"{scratch}/status").count() == 1


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://cluster:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
