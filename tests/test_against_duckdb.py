"""Every report against its DuckDB restatement, on the shared test tables.

The Spark jobs and the SQL are independent implementations (different
engines, regex dialects and plans), so agreement on the small scale and on
the copy with nulls, repeated rows and repeated keys is strong evidence.
"""

from __future__ import annotations

import pytest

from compare import data_dir, diff_rows
from yarnlens.operators import apps_sql, extract_sql, memory_sql, sequences_sql, timings_sql
from yarnlens.plans import catalog

CASES = {
    "read_block_events_report": memory_sql.READ_BLOCK_EVENTS,
    "enriched_block_events": memory_sql.ENRICHED_BLOCK_EVENTS,
    "enriched_block_events_legacy_units": memory_sql.ENRICHED_BLOCK_EVENTS_LEGACY_UNITS,
    "event_keys": memory_sql.EVENT_KEYS,
    "container_memory": memory_sql.CONTAINER_MEMORY,
    "endpoints_per_container": memory_sql.ENDPOINTS_PER_CONTAINER,
    "containers_per_job": memory_sql.CONTAINERS_PER_JOB,
    "endpoints_per_job": memory_sql.ENDPOINTS_PER_JOB,
    "peak_endpoints": memory_sql.PEAK_ENDPOINTS,
    "jobs_with_endpoint_count": memory_sql.JOBS_WITH_ENDPOINT_COUNT,
    "cluster_ids": memory_sql.CLUSTER_IDS,
    "memory_ranking": memory_sql.MEMORY_RANKING,
    "memory_ranking_top": memory_sql.MEMORY_RANKING_TOP,
    "allocation_timeline": memory_sql.ALLOCATION_TIMELINE,
    "container_event_summary": memory_sql.CONTAINER_EVENT_SUMMARY,
    "daily_memory_by_family": memory_sql.DAILY_MEMORY_BY_FAMILY,
    "hourly_storage_activity": memory_sql.HOURLY_STORAGE_ACTIVITY,
    "estimate_vs_storage": memory_sql.ESTIMATE_VS_STORAGE,
    "endpoint_low_free": memory_sql.ENDPOINT_LOW_FREE,
    "top_blocks_per_app": memory_sql.TOP_BLOCKS_PER_APP,
    "late_event_records": memory_sql.LATE_EVENT_RECORDS,
    "deduplicated_block_events": memory_sql.DEDUPLICATED_BLOCK_EVENTS,
    "duplicate_event_records": memory_sql.DUPLICATE_EVENT_RECORDS,
    "numbered_log_lines": extract_sql.NUMBERED_LOG_LINES,
    "candidate_lines": extract_sql.CANDIDATE_LINES,
    "container_headers": extract_sql.CONTAINER_HEADERS,
    "lines_with_container": extract_sql.LINES_WITH_CONTAINER,
    "log_job_metadata": extract_sql.LOG_JOB_METADATA,
    "rejected_log_files": extract_sql.REJECTED_LOG_FILES,
    "block_events": extract_sql.BLOCK_EVENTS,
    "unparsed_candidate_lines": extract_sql.UNPARSED_CANDIDATE_LINES,
    "log_level_counts": extract_sql.LOG_LEVEL_COUNTS,
    "log_file_inventory": extract_sql.LOG_FILE_INVENTORY,
    "read_app_stats_report": apps_sql.READ_APP_STATS,
    "app_durations": apps_sql.APP_DURATIONS,
    "app_summary": apps_sql.APP_SUMMARY,
    "latest_app_state": apps_sql.LATEST_APP_STATE,
    "app_status_daily": apps_sql.APP_STATUS_DAILY,
    "runtime_outliers": apps_sql.RUNTIME_OUTLIERS,
    "market_resource_use": apps_sql.MARKET_RESOURCE_USE,
    "log_stats_coverage": apps_sql.LOG_STATS_COVERAGE,
    "app_memory_vs_runtime": apps_sql.APP_MEMORY_VS_RUNTIME,
    "read_extraction_times": timings_sql.READ_EXTRACTION_TIMES,
    "read_market_times": timings_sql.READ_MARKET_TIMES,
    "read_station_times": timings_sql.READ_STATION_TIMES,
    "station_totals": timings_sql.STATION_TOTALS,
    "stage_timings": timings_sql.STAGE_TIMINGS,
    "station_time_share": timings_sql.STATION_TIME_SHARE,
    "station_coverage_gaps": timings_sql.STATION_COVERAGE_GAPS,
    "market_stage_trend": timings_sql.MARKET_STAGE_TREND,
    "split_rows": sequences_sql.SPLIT_ROWS,
    "leading_span": sequences_sql.LEADING_SPAN,
    "label_runs": sequences_sql.LABEL_RUNS,
    "run_lengths": sequences_sql.RUN_LENGTHS,
    "fold_by_key": sequences_sql.FOLD_BY_KEY,
    "ordered_concat": sequences_sql.ORDERED_CONCAT,
    "dot_scores": sequences_sql.DOT_SCORES,
    "block_lifetimes": sequences_sql.BLOCK_LIFETIMES,
    "endpoint_memory_balance": sequences_sql.ENDPOINT_MEMORY_BALANCE,
    "container_activity_sessions": sequences_sql.CONTAINER_ACTIVITY_SESSIONS,
    "endpoint_host_groups": sequences_sql.ENDPOINT_HOST_GROUPS,
    "block_events_roundtrip": memory_sql.READ_BLOCK_EVENTS,
    "daily_log_extract": extract_sql.DAILY_LOG_EXTRACT,
    "memory_report_job": memory_sql.MEMORY_REPORT_JOB,
    "runtime_report_job": apps_sql.APP_SUMMARY,
    "incremental_log_ingest": extract_sql.BLOCK_EVENTS,
    "streaming_app_state": apps_sql.LATEST_APP_STATE,
    "streaming_storage_event_windows": memory_sql.STREAMING_STORAGE_EVENT_WINDOWS,
    "event_line_quarantine": memory_sql.EVENT_LINE_QUARANTINE,
    "app_report_quarantine": apps_sql.APP_REPORT_QUARANTINE,
    "endpoint_skew": memory_sql.ENDPOINT_SKEW,
    "timing_line_quarantine": timings_sql.TIMING_LINE_QUARANTINE,
    "log_gaps": extract_sql.LOG_GAPS,
    "log_memory_ranking": extract_sql.LOG_MEMORY_RANKING,
    "endpoint_pressure_hours": memory_sql.ENDPOINT_PRESSURE_HOURS,
}

ORDERED = {"memory_ranking", "memory_ranking_top", "allocation_timeline", "log_memory_ranking"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, name, scale):
    root = data_dir(scale)
    result = getattr(catalog, name)(spark, root)
    problem = diff_rows(result, CASES[name], root, ordered=name in ORDERED)
    assert problem is None, problem


def test_stage_timings_sorted_by_market(spark):
    rows = catalog.stage_timings(spark, data_dir("sf0.01")).collect()
    codes = [r.market_code for r in rows]
    assert codes == sorted(codes)
    assert rows
