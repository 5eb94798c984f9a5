"""Ingest runs that break off, and landing from streams. Catalogs and answers are made up."""

import json

from pyspark.sql import functions as F
from reelmetrics.plans import ingest as ING
from reelmetrics.plans.dashboard import run_sql
from reelmetrics.sources import api
from test_ingest import D, PAGES, catalog, item, stats

NEXT = "2024-03-09"
NO_ID = "Processing error: catalog item at page 1 position 2 has no usable id"


def unreadable(responses):
    return responses.withColumn("body", F.when(F.col("request_id") > 0, F.raise_error(F.lit("disk gone")).cast("string")))


def test_a_run_that_breaks_off_keeps_its_item_errors(spark, scratch):
    status = ING.ingest_run(spark, catalog(spark), unreadable(stats(spark)), D, f"{scratch}/raw", f"{scratch}/runs")
    row, = spark.read.parquet(f"{scratch}/runs").collect()
    assert row == status.first()
    assert (row.status, row.status_code, row.media_processed, row.records_ingested) == ("FAILED", 500, 0, 0)
    assert row.errors[0] == NO_ID and len(row.errors) == 2
    assert row.errors[1].startswith("Unexpected error: ") and "disk gone" in row.errors[1]


def test_broken_dates_are_repeated_after_the_others(spark, scratch):
    pages = catalog(spark).unionByName(catalog(spark, NEXT)).unionByName(catalog(spark, "2024-03-10", fail_page_2=True))
    both = stats(spark).unionByName(stats(spark, NEXT))
    opened = []

    def sources(run_date):
        opened.append(run_date)
        return pages, unreadable(both) if opened == [D] else both

    runs = ING.ingest_dates(spark, sources, ["2024-03-10", NEXT, D], scratch).orderBy("run_number").collect()
    assert [(r.run_number, r.execution_date, r.status, r.records_ingested) for r in runs] == [
        (1, D, "FAILED", 0), (2, NEXT, "SUCCESS", 5), (3, "2024-03-10", "FAILED", 0), (4, D, "SUCCESS", 5)]
    assert runs[2].errors[-1].startswith("Media fetch failed: ") and runs[3].errors == [NO_ID]
    landed = ING.landed_envelopes(spark, f"{scratch}/raw").groupBy("execution_date").count().collect()
    assert {tuple(r) for r in landed} == {(D, 5), (NEXT, 5)}


def test_sql_keeps_columns_of_empty_results_and_raises_errors(spark):
    dim = spark.createDataFrame([(1, "One", D), (2, "Two", D)], "media_id bigint, title string, execution_date string")
    fact = spark.createDataFrame([(1, 7), (2, 5)], "media_id bigint, plays bigint")
    sql = "SELECT title, plays FROM dim_media JOIN fact_engagement USING (media_id) WHERE plays > :least"
    assert [tuple(r) for r in run_sql(spark, sql, dim, fact, {"least": 5}).collect()] == [("One", 7)]
    empty = run_sql(spark, sql, dim, fact, {"least": 50})
    assert empty.collect() == [] and empty.dtypes == [("title", "string"), ("plays", "bigint")]
    try:
        run_sql(spark, "SELECT nothing FROM dim_media", dim, fact).collect()
    except Exception as error:
        assert "nothing" in str(error)
    else:
        raise AssertionError("an unknown column must raise")


def test_request_ids_go_on_after_those_stored(spark, scratch):
    schema = spark.createDataFrame([], PAGES).schema
    assert api._next_id(spark, f"{scratch}/new", "page_id", schema) == 0
    catalog(spark).write.parquet(f"{scratch}/pages")
    assert api._next_id(spark, f"{scratch}/pages", "page_id", schema) == 6
