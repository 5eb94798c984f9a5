"""Approximate and model-based analytics checked against exact, brute-force answers."""

import os

import numpy as np
import pytest

from reelmetrics.operators import reports as R
from reelmetrics.operators import trends as TR
from reelmetrics.operators.continuous import continuous_history
from reelmetrics.plans import context as C
from reelmetrics.plans import trends


@pytest.fixture(scope="module")
def curated(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return base, C.curated_for_date(spark, base), C.curated_all_dates(spark, base)


def test_percentiles_are_values_within_the_rank_bound(curated):
    _, (dim, fact, _), _ = curated
    vals = sorted(r.engagement_pct for r in fact.collect() if r.engagement_pct is not None)
    n = len(vals)
    got = R.engagement_percentiles(fact).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert v in vals
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_media_estimates_are_within_bounds(spark, curated):
    base = curated[0]
    from reelmetrics.sources import raw_zone as RZ
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(C.raw_listing(spark, base))))
    from pyspark.sql import functions as F
    exact = {r.project_id: r.n for r in env.groupBy("project_id")
             .agg(F.count_distinct("media_id").alias("n")).collect()}
    est = {r.project_id: r.media for r in TR.distinct_media_by_project(env).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.05 * n


def test_small_distinct_counts_are_exact(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(300)] + [(9, 1)] * 50,
                               "project_id bigint, media_id bigint")
    got = {r.project_id: r.media for r in TR.distinct_media_by_project(df).collect()}
    assert got == {0: 100, 1: 100, 2: 100, 9: 1}


def test_forecast_matches_a_least_squares_line(curated):
    _, _, (dim, fact) = curated
    out = {r.media_id: r for r in TR.next_day_plays_forecast(fact).collect()}
    rows = [r for r in fact.collect() if r.plays is not None]
    by_media = {}
    for r in rows:
        by_media.setdefault(r.media_id, []).append(r)
    checked = 0
    for mid, rs in list(by_media.items())[:50]:
        xs = np.array([np.datetime64(r.execution_date).astype(int) for r in rs], dtype=float)
        ys = np.array([r.plays for r in rs], dtype=float)
        last = ys[np.argmax(xs)]
        if len(rs) >= 2 and np.ptp(xs) > 0:
            slope, icept = np.polyfit(xs, ys, 1)
            nxt = np.datetime64(out[mid].forecast_date).astype(int)
            assert out[mid].predicted_plays == round(max(icept + slope * nxt, last))
            checked += 1
        assert out[mid].last_plays == last
    assert checked > 0


def test_clusters_cover_every_media_once(spark, curated):
    base = curated[0]
    out = trends.media_engagement_clusters(spark, base).collect()
    dim = curated[1][0]
    assert sorted(r.media_id for r in out) == sorted(r.media_id for r in dim.collect())
    assert {r.cluster for r in out} <= set(range(4)) and len({r.cluster for r in out}) > 1


def test_history_fills_days_without_a_snapshot(spark):
    # Made-up snapshots: a missing day, a failed lookup, a counter that falls, and a folder without a date.
    rows = [(1, "2024-02-28", "a", 10, 0.5), (1, "2024-03-01", None, None, 0.25), (1, "2024-03-02", "b", 7, None),
            (2, "2024-03-01", "c", None, None), (2, "soon", "d", 1, 1.0)]
    latest = spark.createDataFrame(
        rows, "media_id bigint, execution_date string, name string, play_count bigint, engagement double").selectExpr(
        "*", "7L AS project_id", "'P' AS project_name", "play_count AS load_count", "play_count AS visitors",
        "0.1D AS play_rate", "1D AS hours_watched")
    got = continuous_history(latest).select("media_id", "execution_date", "observed", "title", "plays", "engagement_pct")
    assert sorted(map(tuple, got.collect())) == [
        (1, "2024-02-28", True, "a", 10, 0.5), (1, "2024-02-29", False, "a", 10, 0.5),
        (1, "2024-03-01", True, None, 10, 0.25), (1, "2024-03-02", True, "b", 7, 0.25),
        (2, "2024-03-01", True, "c", None, None)]
    assert continuous_history(latest.limit(0)).isEmpty()
