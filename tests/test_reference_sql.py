"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import assert_same, duck
from reelmetrics.plans import ingest, jobs, raw_zone, reports, trends
from reelmetrics.plans import reference_sql as S

# Query function, reference SQL, whether row order is part of the result.
CASES = {
    "read_raw_zone": (raw_zone.read_raw_zone, S.READ_RAW_ZONE, False),
    "quarantine_raw_objects": (raw_zone.quarantine_raw_objects, S.QUARANTINE_RAW_OBJECTS, False),
    "latest_raw_per_key": (raw_zone.latest_raw_per_key, S.LATEST_RAW_PER_KEY, False),
    "latest_execution_date": (raw_zone.latest_execution_date, S.LATEST_EXECUTION_DATE, False),
    "curate_dim_media": (reports.curate_dim_media, S.CURATE_DIM_MEDIA, False),
    "curate_fact_engagement": (reports.curate_fact_engagement, S.CURATE_FACT_ENGAGEMENT, False),
    "key_metrics": (reports.key_metrics, S.KEY_METRICS, False),
    "total_videos": (reports.total_videos, S.TOTAL_VIDEOS, False),
    "total_plays": (reports.total_plays, S.TOTAL_PLAYS, False),
    "total_visitors": (reports.total_visitors, S.TOTAL_VISITORS, False),
    "avg_engagement": (reports.avg_engagement, S.AVG_ENGAGEMENT, False),
    "top_videos": (reports.top_videos, S.TOP_VIDEOS, True),
    "top_videos_by_plays": (reports.top_videos_by_plays, S.TOP_VIDEOS_BY_PLAYS, True),
    "engagement_leaders": (reports.engagement_leaders, S.ENGAGEMENT_LEADERS, True),
    "watch_time_leaders": (reports.watch_time_leaders, S.WATCH_TIME_LEADERS, True),
    "watch_time_leaders_by_hours": (reports.watch_time_leaders_by_hours,
                                    S.WATCH_TIME_LEADERS_BY_HOURS, True),
    "video_library": (reports.video_library, S.VIDEO_LIBRARY, True),
    "preview_dim_media": (reports.preview_dim_media, S.PREVIEW_DIM_MEDIA, True),
    "preview_fact_engagement": (reports.preview_fact_engagement, S.PREVIEW_FACT_ENGAGEMENT, True),
    "played_media": (reports.played_media, S.PLAYED_MEDIA, False),
    "project_engagement_rollup": (reports.project_engagement_rollup,
                                  S.PROJECT_ENGAGEMENT_ROLLUP, False),
    "media_type_breakdown": (reports.media_type_breakdown, S.MEDIA_TYPE_BREAKDOWN, False),
    "project_top_videos": (reports.project_top_videos, S.PROJECT_TOP_VIDEOS, False),
    "plays_weighted_engagement": (reports.plays_weighted_engagement,
                                  S.PLAYS_WEIGHTED_ENGAGEMENT, False),
    "project_hours_share": (reports.project_hours_share, S.PROJECT_HOURS_SHARE, False),
    "column_null_profile": (reports.column_null_profile, S.COLUMN_NULL_PROFILE, False),
    "play_rate_consistency_check": (reports.play_rate_consistency_check,
                                    S.PLAY_RATE_CONSISTENCY_CHECK, False),
    "daily_play_deltas": (trends.daily_play_deltas, S.DAILY_PLAY_DELTAS, False),
    "plays_by_execution_date": (trends.plays_by_execution_date, S.PLAYS_BY_EXECUTION_DATE, False),
    "new_media_by_date": (trends.new_media_by_date, S.NEW_MEDIA_BY_DATE, False),
    "removed_media_by_date": (trends.removed_media_by_date, S.REMOVED_MEDIA_BY_DATE, False),
    "title_changes": (trends.title_changes, S.TITLE_CHANGES, False),
    "status_transitions": (trends.status_transitions, S.STATUS_TRANSITIONS, False),
    "counter_regressions": (trends.counter_regressions, S.COUNTER_REGRESSIONS, False),
    "play_anomaly_days": (trends.play_anomaly_days, S.PLAY_ANOMALY_DAYS, False),
    "snapshots_in_date_range": (trends.snapshots_in_date_range, S.SNAPSHOTS_IN_DATE_RANGE, False),
    "media_engagement_join": (trends.media_engagement_join, S.MEDIA_ENGAGEMENT_JOIN, False),
    "media_engagement_join_by_id": (trends.media_engagement_join_by_id,
                                    S.MEDIA_ENGAGEMENT_JOIN_BY_ID, False),
    "total_plays_all_dates": (trends.total_plays_all_dates, S.TOTAL_PLAYS_ALL_DATES, False),
    "media_current_upsert": (trends.media_current_upsert, S.MEDIA_CURRENT_UPSERT, False),
    "media_dimension_history": (trends.media_dimension_history, S.MEDIA_DIMENSION_HISTORY, False),
    "raw_zone_inventory": (raw_zone.raw_zone_inventory, S.RAW_ZONE_INVENTORY, False),
    "raw_zone_duplicates": (raw_zone.raw_zone_duplicates, S.RAW_ZONE_DUPLICATES, False),
    "late_landed_objects": (raw_zone.late_landed_objects, S.LATE_LANDED_OBJECTS, False),
    "schema_drift_fields": (raw_zone.schema_drift_fields, S.SCHEMA_DRIFT_FIELDS, False),
    "raw_type_mismatches": (raw_zone.raw_type_mismatches, S.RAW_TYPE_MISMATCHES, False),
    "log_vs_raw_reconciliation": (raw_zone.log_vs_raw_reconciliation,
                                  S.LOG_VS_RAW_RECONCILIATION, False),
    "read_catalog_items": (ingest.read_catalog_items, S.READ_CATALOG_ITEMS, False),
    "default_media_identity": (ingest.default_media_identity, S.DEFAULT_MEDIA_IDENTITY, False),
    "catalog_page_health": (ingest.catalog_page_health, S.CATALOG_PAGE_HEALTH, False),
    "parse_stats_responses": (ingest.parse_stats_responses, S.PARSE_STATS_RESPONSES, False),
    "stats_lookup_failures": (ingest.stats_lookup_failures, S.STATS_LOOKUP_FAILURES, False),
    "orphan_stats_requests": (ingest.orphan_stats_requests, S.ORPHAN_STATS_REQUESTS, False),
    "run_history": (ingest.run_history, S.RUN_HISTORY, False),
    "ingest_error_frequency": (ingest.ingest_error_frequency, S.INGEST_ERROR_FREQUENCY, False),
    "curate_daily": (jobs.curate_daily, S.CURATE_DAILY, False),
    "curate_backfill_all_dates": (jobs.curate_backfill_all_dates,
                                  S.CURATE_BACKFILL_ALL_DATES, False),
    "raw_zone_compaction": (jobs.raw_zone_compaction, S.RAW_ZONE_COMPACTION, False),
    "ingest_daily_run": (ingest.ingest_daily_run, S.INGEST_DAILY_RUN, False),
    "daily_refresh": (jobs.daily_refresh, S.DAILY_REFRESH, False),
    "project_engagement_trend": (trends.project_engagement_trend, S.PROJECT_ENGAGEMENT_TREND,
                                 False),
    "quarantine_summary": (raw_zone.quarantine_summary, S.QUARANTINE_SUMMARY, False),
    "continuous_engagement_history": (trends.continuous_engagement_history,
                                      S.CONTINUOUS_ENGAGEMENT_HISTORY, False),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, scale, name):
    fn, sql, ordered = CASES[name]
    base = os.path.join(data_root, scale)
    assert_same(fn(spark, base), duck(base), sql, ordered)
