"""Every job with a reference SQL statement returns exactly the SQL's rows.

Runs over the sf0.01 tables and over the small tables full of nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from civicflow.operators import (
    backlog_sql, cleaning_sql, history_sql, metrics_sql, places_sql, quality_sql, source_checks_sql, weather_sql,
)
from civicflow.plans import jobs, refresh_sql
from civicflow.sources import extraction_sql
from civicflow.streaming import latest_state_sql
from tests.compare import assert_same_rows

CASES = {
    "select_rename": cleaning_sql.SELECT_RENAME_SQL,
    "collapse_whitespace": cleaning_sql.COLLAPSE_WHITESPACE_SQL,
    "nullify_placeholders": cleaning_sql.NULLIFY_PLACEHOLDERS_SQL,
    "normalize_case": cleaning_sql.NORMALIZE_CASE_SQL,
    "cast_key": cleaning_sql.CAST_KEY_SQL,
    "parse_timestamps": cleaning_sql.PARSE_TIMESTAMPS_SQL,
    "reconcile_status": cleaning_sql.RECONCILE_STATUS_SQL,
    "prepare_records": cleaning_sql.PREPARE_RECORDS_SQL,
    "latest_per_key": cleaning_sql.LATEST_PER_KEY_SQL,
    "flag_duration_bounds": cleaning_sql.FLAG_DURATION_BOUNDS_SQL,
    "resolution_hours": cleaning_sql.RESOLUTION_HOURS_SQL,
    "finalize_records": cleaning_sql.FINALIZE_RECORDS_SQL,
    "build_clean_table": cleaning_sql.BUILD_CLEAN_TABLE_SQL,
    "rejected_records": cleaning_sql.REJECTED_RECORDS_SQL,
    "flagged_durations": cleaning_sql.FLAGGED_DURATIONS_SQL,
    "open_ticket_age": cleaning_sql.OPEN_TICKET_AGE_SQL,
    "closed_stats_monthly": metrics_sql.CLOSED_STATS_MONTHLY_SQL,
    "open_backlog_stats": metrics_sql.OPEN_BACKLOG_STATS_SQL,
    "agency_performance": metrics_sql.AGENCY_PERFORMANCE_SQL,
    "borough_metrics": metrics_sql.BOROUGH_METRICS_SQL,
    "borough_weighted_median": metrics_sql.BOROUGH_WEIGHTED_MEDIAN_SQL,
    "channel_trends": metrics_sql.CHANNEL_TRENDS_SQL,
    "channel_share": metrics_sql.CHANNEL_SHARE_SQL,
    "daily_category_volume": metrics_sql.DAILY_CATEGORY_VOLUME_SQL,
    "slowest_agencies": metrics_sql.SLOWEST_AGENCIES_SQL,
    "backlog_by_agency": metrics_sql.BACKLOG_BY_AGENCY_SQL,
    "instant_closures": metrics_sql.INSTANT_CLOSURES_SQL,
    "mart_reconciliation": metrics_sql.MART_RECONCILIATION_SQL,
    "transpose_parallel_arrays": weather_sql.TRANSPOSE_PARALLEL_ARRAYS_SQL,
    "daily_series_scan": weather_sql.DAILY_SERIES_SCAN_SQL,
    "daily_volume_vs_weather": weather_sql.DAILY_VOLUME_VS_WEATHER_SQL,
    "heat_temperature_correlation": weather_sql.HEAT_TEMPERATURE_CORRELATION_SQL,
    "heat_days_missing_weather": weather_sql.HEAT_DAYS_MISSING_WEATHER_SQL,
    "duplicate_count": quality_sql.DUPLICATE_COUNT_SQL,
    "bounds_violation_count": quality_sql.BOUNDS_VIOLATION_COUNT_SQL,
    "freshness_summary": quality_sql.FRESHNESS_SUMMARY_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
    "row_reconciliation": quality_sql.ROW_RECONCILIATION_SQL,
    "placeholder_profile": quality_sql.PLACEHOLDER_PROFILE_SQL,
    "redelivery_profile": quality_sql.REDELIVERY_PROFILE_SQL,
    "status_mismatch_report": quality_sql.STATUS_MISMATCH_REPORT_SQL,
    "backlog_age_bands": metrics_sql.BACKLOG_AGE_BANDS_SQL,
    "resolution_trend": metrics_sql.RESOLUTION_TREND_SQL,
    "reopened_requests": quality_sql.REOPENED_REQUESTS_SQL,
    "stale_open_tickets": source_checks_sql.STALE_OPEN_TICKETS_SQL,
    "late_entered_requests": source_checks_sql.LATE_ENTERED_REQUESTS_SQL,
    "closure_within_target": metrics_sql.CLOSURE_WITHIN_TARGET_SQL,
    "channel_by_borough": metrics_sql.CHANNEL_BY_BOROUGH_SQL,
    "wait_until_closed": backlog_sql.WAIT_UNTIL_CLOSED_SQL,
    "daily_open_backlog": backlog_sql.DAILY_OPEN_BACKLOG_SQL,
    "raised_again": backlog_sql.RAISED_AGAIN_SQL,
    "request_history": history_sql.REQUEST_HISTORY_SQL,
    "request_places": places_sql.REQUEST_PLACES_SQL,
    "hot_spots": places_sql.HOT_SPOTS_SQL,
    "heat_response_by_temperature": weather_sql.HEAT_RESPONSE_BY_TEMPERATURE_SQL,
    "extraction_gaps": source_checks_sql.EXTRACTION_GAPS_SQL,
    "catch_up_from_source": source_checks_sql.CATCH_UP_FROM_SOURCE_SQL,
    "withdraw_delivery": source_checks_sql.WITHDRAW_DELIVERY_SQL,
    "restated_months": source_checks_sql.RESTATED_MONTHS_SQL,
    "table_scan": refresh_sql.TABLE_SCAN_SQL,
    "refresh_clean_table": refresh_sql.REFRESH_CLEAN_TABLE_SQL,
    "quality_gate": refresh_sql.QUALITY_GATE_SQL,
    "refresh_marts": refresh_sql.REFRESH_MARTS_SQL,
    "refresh_all": refresh_sql.REFRESH_ALL_SQL,
    "publish_documented_table": refresh_sql.PUBLISH_DOCUMENTED_TABLE_SQL,
    "paged_range_scan": extraction_sql.PAGED_RANGE_SCAN_SQL,
    "incremental_extract": extraction_sql.INCREMENTAL_EXTRACT_SQL,
    "ingest_run_summary": extraction_sql.INGEST_RUN_SUMMARY_SQL,
    "cursor_progress": extraction_sql.CURSOR_PROGRESS_SQL,
    "extract_by_update_time": extraction_sql.EXTRACT_BY_UPDATE_TIME_SQL,
    "ingest_from_source": extraction_sql.INGEST_FROM_SOURCE_SQL,
    "stream_latest_state": latest_state_sql.STREAM_LATEST_STATE_SQL,
    "stream_channel_counts": latest_state_sql.STREAM_CHANNEL_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, CASES[name])
