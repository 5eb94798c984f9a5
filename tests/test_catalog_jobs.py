"""What the jobs that read captured responses move. Catalog and statistics are made up for the test."""

import pytest

from builders import document_object, envelope, listing
from reelmetrics.operators import ingest as I
from reelmetrics.plans import ingest as ING
from reelmetrics.plans import jobs, stored_reports
from test_ingest import catalog, stats


@pytest.fixture
def base(spark, scratch):
    tables = {"catalog_pages": catalog(spark), "stats_responses": stats(spark),
              "raw_objects": listing(spark, [document_object("2024-03-07", envelope(1))] * 2)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def catalog_plans(spark, monkeypatch):
    """Plans of the catalog reads of a job, as if Spark could not tell that there are few run dates."""
    limit, plans, read = "spark.sql.autoBroadcastJoinThreshold", [], I.read_catalog_items
    before = spark.conf.get(limit)

    def recorded(pages):
        items = read(pages)
        plans.append(plan(items))
        return items

    monkeypatch.setattr(I, "read_catalog_items", recorded)
    spark.conf.set(limit, "-1")
    yield plans
    spark.conf.set(limit, before)


@pytest.mark.parametrize("job", [
    ING.orphan_stats_requests,
    ING.ingest_all_captured_dates,
    ING.ingest_daily_run,
    ING.ingest_run_status,
    jobs.daily_refresh,
])
def test_no_task_of_a_job_gets_the_whole_catalog_of_a_date(spark, base, catalog_plans, job):
    assert job(spark, base).count() > 0
    assert catalog_plans and not any("SortMergeJoin" in p for p in catalog_plans)


def test_catching_up_stores_documents_without_moving_them(spark, base, monkeypatch):
    stored, store = [], jobs.stored_at
    monkeypatch.setattr(jobs, "stored_at", lambda df, path: stored.append(plan(df)) or store(df, path))
    rows = {r.execution_date: (r.ingested, r.total_videos)
            for r in stored_reports.catch_up_refresh(spark, base).collect()}
    assert rows == {"2024-03-07": (False, 1), "2024-03-08": (True, 5)}
    assert len(stored) == 1 and "hashpartitioning" not in stored[0]
