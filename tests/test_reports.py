"""Dashboard reports over small curated tables, including ties, nulls and empty input."""

import datetime as dt

import pytest

from builders import document_object, envelope, lines_object, listing
from reelmetrics.operators import reports as R
from reelmetrics.operators.curate import project_dim_media, project_fact_engagement
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.sources import raw_zone as RZ

D = "2024-03-08"
T = "2024-03-09 00:00:00"


@pytest.fixture(scope="module")
def six(spark):
    """Six envelopes: a tie on plays, a zero-play row, empty statistics, a later duplicate
    and an earlier snapshot."""
    objects = [
        document_object(D, envelope(1, "Intro", 100, 80, 0.5, 2.0)),
        document_object(D, envelope(2, "Demo", 100, 60, 0.75, 1.5)),
        document_object(D, envelope(3, "Teaser", 0, 5, 0.0, 0.0)),
        document_object(D, envelope(4, "Draft", stats={})),
        lines_object(D, [envelope(1, "Intro v2", 110, 90, 0.25, 9.5,
                                  ingested="2024-03-08T03:00:00.000000")]),
        document_object("2024-03-01", envelope(1, "Intro", 40, 30, 0.5, 1.0,
                                                ingested="2024-03-01T02:00:00.000000")),
    ]
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(listing(spark, objects))))
    latest = latest_raw_per_key(env)
    dim, fact = project_dim_media(latest, T), project_fact_engagement(latest, T)
    return dim, fact


def test_one_date(six):
    dim, fact = (R.select_execution_date(t, D) for t in six)
    m = R.key_metrics(dim, fact).first()
    assert (m.total_videos, m.total_plays, m.total_visitors) == (4, 210, 155)
    assert m.avg_engagement == pytest.approx((0.25 + 0.75 + 0.0) / 3)
    top = R.top_videos(dim, fact).collect()
    assert [r.title for r in top] == ["Intro v2", "Demo", "Teaser", "Draft"]
    assert [r.plays for r in top] == [110, 100, 0, None]
    assert [r.media_name for r in R.engagement_leaders(fact).collect()] == ["Demo", "Intro v2"]
    assert [r.media_name for r in R.watch_time_leaders(fact).collect()] == ["Demo", "Intro v2"]
    by_hours = R.watch_time_leaders(fact, rank_by="hours").collect()
    assert [(r.media_name, r.hours_watched) for r in by_hours] == [("Intro v2", 9.5), ("Demo", 1.5)]
    assert R.filter_played(fact).count() == 2


def test_all_dates_and_the_date_blind_join(six):
    dim, fact = six
    assert R.total_plays(fact).first().total_plays == 250
    assert R.join_media_engagement(dim, fact).count() == 5
    # Media 1 is on two dates: the join on id alone pairs each snapshot with each other.
    assert R.join_media_engagement(dim, fact, match_date=False).count() == 3 + 4


def test_rounded_engagement_ties_break_by_media_id(spark):
    objects = [document_object(D, envelope(2, "B", 10, engagement=0.504)),
               document_object(D, envelope(1, "A", 10, engagement=0.501))]
    latest = latest_raw_per_key(RZ.envelopes(RZ.parse_documents(RZ.documents(
        listing(spark, objects)))))
    rows = R.engagement_leaders(project_fact_engagement(latest, T)).collect()
    assert [(r.media_name, r.engagement_pct) for r in rows] == [("A", 0.5), ("B", 0.5)]


def test_library_sorts_creation_text_not_instants(spark):
    objects = [document_object(D, envelope(1, "east", created="2024-01-01T10:00:00+05:00")),
               document_object(D, envelope(2, "west", created="2024-01-01T09:00:00+00:00")),
               document_object(D, envelope(3, "none", created=None))]
    latest = latest_raw_per_key(RZ.envelopes(RZ.parse_documents(RZ.documents(
        listing(spark, objects)))))
    rows = R.video_library(project_dim_media(latest, T)).collect()
    assert [r.title for r in rows] == ["east", "west", "none"]


def test_empty_tables_keep_their_columns(spark, six):
    dim, fact = (t.where("false") for t in six)
    m = R.key_metrics(dim, fact).collect()
    assert len(m) == 1 and tuple(m[0]) == (0, 0, 0, 0.0)
    top = R.top_videos(dim, fact)
    assert top.count() == 0
    assert top.columns == ["title", "duration_seconds", "project_name", "plays",
                           "unique_visitors", "engagement_pct"]
    assert R.plays_weighted_engagement(fact).first().rows_used == 0


def test_date_range_is_inclusive_calendar_days(spark):
    dates = ["2001-05-31", "2001-06-01", "2001-06-23", "2001-06-24", "2001-06-30"]
    df = spark.createDataFrame([(d,) for d in dates], "execution_date string")
    def n(days):
        return R.filter_date_range(df, days, dt.date(2001, 6, 30)).count()
    assert (n(7), n(30), n(None)) == (2, 4, 5)


def test_top_k_plans_as_one_top_k_step(six):
    dim, fact = six
    plan = R.top_videos(dim, fact)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
