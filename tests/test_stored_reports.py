"""Reports over stored tables, catching up after missed days, and gains over a period."""

import os

from reelmetrics.operators.periods import period_gains
from reelmetrics.plans import dashboard, reports, stored_reports


def rounded(df):
    """Rows in order; the last digits of a mean depend on how the rows were split."""
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_period_gains(spark):
    # Made-up snapshots: old media, media created in the period, a gap, and a lost counter.
    rows = [(1, "2024-03-01", 10, "2023-01-01T00:00:00Z"), (1, "2024-03-09", 30, "2023-01-01T00:00:00Z"),
            (2, "2024-03-08", 4, "2024-03-07T23:30:00-01:00"), (2, "2024-03-10", 9, "2024-03-07T23:30:00-01:00"),
            (3, "2024-03-08", 5, "soon"), (3, "2024-03-09", 3, "soon"), (3, "2024-03-10", None, "12:30"),
            (4, "2024-03-01", 7, None), (5, "2024-03-11", 7, None)]
    latest = spark.createDataFrame(rows, "media_id bigint, execution_date string, play_count bigint, "
                                         "created string").selectExpr(
        "*", "concat('t', execution_date) AS name", "7L AS project_id", "'P' AS project_name",
        "play_count AS load_count", "CAST(NULL AS BIGINT) AS visitors", "play_count / 2D AS hours_watched")

    def gains(days):
        return {r.media_id: (r.title, r.plays_gained, r.visitors_gained, r.hours_watched_gained)
                for r in period_gains(latest, days, "2024-03-10").collect()}

    # Media 2 was created on March 8 in UTC.
    assert gains(3) == {1: ("t2024-03-09", 20, None, 10.0), 2: ("t2024-03-10", 9, None, 4.5),
                        3: ("t2024-03-10", -2, None, -1.0)}
    assert gains(2)[2] == ("t2024-03-10", 5, None, 2.5)
    assert gains(None) == {1: ("t2024-03-09", 30, None, 15.0), 2: ("t2024-03-10", 9, None, 4.5),
                           3: ("t2024-03-10", 3, None, 1.5), 4: ("t2024-03-01", 7, None, 3.5)}


def test_stored_panels_equal_the_reports(spark, data_root):
    base = os.path.join(data_root, "odd")
    stored = stored_reports.curated_table_reader_reports(spark, base).cache()
    for name in ("key_metrics", "top_videos", "engagement_leaders", "watch_time_leaders",
                 "video_library"):
        report = getattr(reports, name)(spark, base)
        panel = stored.where(stored.panel == name).orderBy("position").select(report.columns)
        assert rounded(panel) == rounded(report), name
    assert stored.columns[3:] == dashboard.PANEL_COLUMNS


def test_catching_up_lands_and_curates_every_date(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = {r.execution_date: r for r in stored_reports.catch_up_refresh(spark, base).collect()}
    kept = [d for d, r in rows.items() if not r.ingested]
    assert kept and len(kept) < len(rows)
    expected = reports.key_metrics(spark, base, run_date=max(kept)).first()
    assert rows[max(kept)][2:5] == tuple(expected)[:3]
    assert abs(rows[max(kept)].avg_engagement - expected.avg_engagement) < 1e-9
