"""Physical plans: pushdown, map-side limits before shuffles, no Python in the hot path."""

import os

import pytest

from reelmetrics.operators import reports as R
from reelmetrics.plans import context as C
from reelmetrics.plans import raw_zone, reports, trends


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_single_date_reports_filter_at_the_scan(spark, base):
    p = plan(reports.top_videos(spark, base, "2026-11-05"))
    assert "StringContains(object_key,execution_date=2026-11-05/)" in p
    assert "TakeOrderedAndProject" in p


def test_winners_combine_before_the_shuffle(spark, base):
    p = plan(raw_zone.latest_raw_per_key(spark, base))
    assert "partial_max_by" in p


def test_dimension_and_fact_share_one_parse(spark, base):
    dim, fact, _ = C.curated_for_date(spark, base)
    j = R.join_media_engagement(dim, fact)
    j.collect()
    assert "ReusedExchange" in plan(j)


def test_per_project_top_k_limits_before_the_shuffle(spark, base):
    p = plan(reports.project_top_videos(spark, base))
    partial = [line for line in p.splitlines() if "WindowGroupLimit [project_id" in line]
    assert any("Partial" in line for line in partial)


def test_aggregates_combine_map_side(spark, base):
    p = plan(reports.project_engagement_rollup(spark, base))
    assert "partial_sum" in p and "partial_count" in p


@pytest.mark.parametrize("build", [
    lambda s, b: raw_zone.read_raw_zone(s, b),
    lambda s, b: reports.key_metrics(s, b),
    lambda s, b: trends.daily_play_deltas(s, b),
])
def test_no_python_evaluation(spark, base, build):
    p = plan(build(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_scan_reads_only_needed_columns(spark, base):
    listing = C.raw_listing(spark, base)
    p = plan(listing.select("object_key").distinct())
    assert "ReadSchema: struct<object_key:string>" in p


def test_dimension_fact_join_does_not_reshuffle_on_a_second_key(spark, base):
    dim, fact, _ = C.curated_for_date(spark, base)
    p = plan(R.join_media_engagement(dim, fact))
    assert p.count("hashpartitioning(media_id") == 0
