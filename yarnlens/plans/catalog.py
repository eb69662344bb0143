"""Named reports over a folder of landed record tables.

Each function takes a session and a folder holding the raw record tables
(``log_files``, ``event_lines``, ``app_stats``, ``extraction_times``,
``market_times``, ``station_times``, ``embeddings``; one Parquet table each)
and returns the report as a DataFrame over the whole of those tables.  Jobs
that write (extraction, round trips, streams) write under the session's
shared checkpoint folder, in a new location per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yarnlens.functions import patterns
from yarnlens.operators import (approx, apps, extract, hosts, lifecycle, memory, metadata, models,
                                restarts, sequences, timings)
from yarnlens.plans import jobs
from yarnlens.session import fresh_path, use_utc
from yarnlens.sources import timings as timing_sources
from yarnlens.sources.app_stats import quarantined_app_stats, read_app_stats
from yarnlens.sources.block_events import quarantined_event_lines, read_block_events
from yarnlens.sources.container_events import read_container_events
from yarnlens.sources.text import read_table
from yarnlens.streaming import jobs as stream_jobs
from yarnlens.streaming.tables import latest, stream_files


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_block_events(read_table(spark, root, "event_lines"))


def _enriched(spark: SparkSession, root: str, legacy_units: bool = False) -> DataFrame:
    return memory.enrich_events(_events(spark, root), legacy_units)


# --- block events from extractor records -------------------------------------------------

def read_block_events_report(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root)


def enriched_block_events(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def enriched_block_events_legacy_units(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root, legacy_units=True)


def event_keys(spark: SparkSession, root: str) -> DataFrame:
    return memory.event_keys(_events(spark, root))


def container_memory(spark: SparkSession, root: str) -> DataFrame:
    return memory.container_memory(_enriched(spark, root))


def endpoints_per_container(spark: SparkSession, root: str) -> DataFrame:
    return memory.endpoints_per_container(_enriched(spark, root))


def containers_per_job(spark: SparkSession, root: str) -> DataFrame:
    return memory.containers_per_job(_enriched(spark, root))


def endpoints_per_job(spark: SparkSession, root: str) -> DataFrame:
    return memory.endpoints_per_job(_enriched(spark, root))


def peak_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return memory.peak_endpoints(memory.endpoints_per_job(_enriched(spark, root)))


def jobs_with_endpoint_count(spark: SparkSession, root: str, n: int = 45) -> DataFrame:
    return memory.jobs_with_endpoint_count(memory.endpoints_per_job(_enriched(spark, root)), n)


def cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    return memory.cluster_ids(_events(spark, root))


def memory_ranking(spark: SparkSession, root: str) -> DataFrame:
    return memory.memory_ranking(_enriched(spark, root))


def memory_ranking_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return memory.memory_ranking_top(_enriched(spark, root), k)


def allocation_timeline(spark: SparkSession, root: str) -> DataFrame:
    return memory.allocation_timeline(_enriched(spark, root))


def container_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return memory.container_event_summary(_enriched(spark, root))


def daily_memory_by_family(spark: SparkSession, root: str) -> DataFrame:
    return memory.daily_memory_by_family(_enriched(spark, root))


def hourly_storage_activity(spark: SparkSession, root: str) -> DataFrame:
    return memory.hourly_storage_activity(_enriched(spark, root))


def estimate_vs_storage(spark: SparkSession, root: str) -> DataFrame:
    return memory.estimate_vs_storage(_enriched(spark, root))


def endpoint_low_free(spark: SparkSession, root: str) -> DataFrame:
    return memory.endpoint_low_free(_enriched(spark, root))


def endpoint_pressure_hours(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    return memory.endpoint_pressure_hours(_enriched(spark, root), fraction)


def endpoint_skew(spark: SparkSession, root: str) -> DataFrame:
    return memory.endpoint_skew(_enriched(spark, root))


def top_blocks_per_app(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return memory.top_blocks_per_app(_enriched(spark, root), k)


def late_event_records(spark: SparkSession, root: str, max_lag_days: int = 2) -> DataFrame:
    return memory.late_event_records(_enriched(spark, root), max_lag_days)


def deduplicated_block_events(spark: SparkSession, root: str) -> DataFrame:
    return memory.deduplicated_block_events(_events(spark, root))


def duplicate_event_records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return memory.duplicate_event_records(read_table(spark, root, "event_lines"))


# --- log files ---------------------------------------------------------------------------

def _logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "log_files")


def numbered_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return extract.numbered_lines(_logs(spark, root))


def candidate_lines(spark: SparkSession, root: str) -> DataFrame:
    return extract.candidate_lines(extract.numbered_lines(_logs(spark, root)))


def container_headers(spark: SparkSession, root: str) -> DataFrame:
    return extract.container_headers(extract.numbered_lines(_logs(spark, root)))


def lines_with_container(spark: SparkSession, root: str) -> DataFrame:
    return extract.lines_with_container(_logs(spark, root)).select(
        "source_file", "seq", "line", "container_id", "container_host", "container_port")


def log_job_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.job_metadata(_logs(spark, root))


def rejected_log_files(spark: SparkSession, root: str) -> DataFrame:
    return metadata.rejected_files(_logs(spark, root))


def block_events(spark: SparkSession, root: str) -> DataFrame:
    return extract.block_events(_logs(spark, root))


def unparsed_candidate_lines(spark: SparkSession, root: str) -> DataFrame:
    return extract.unparsed_candidate_lines(_logs(spark, root))


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return extract.log_level_counts(_logs(spark, root))


def log_memory_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints ranked by block memory moved, straight from the raw logs:
    extract, enrich and rank in one plan, with no stored records in between."""
    return memory.memory_ranking(memory.enrich_events(extract.block_events(_logs(spark, root))))


def log_gaps(spark: SparkSession, root: str) -> DataFrame:
    return extract.log_gaps(_logs(spark, root))


def log_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return metadata.log_file_inventory(_logs(spark, root))


# --- application reports -----------------------------------------------------------------

def _apps(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_app_stats(read_table(spark, root, "app_stats"))


def read_app_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return _apps(spark, root)


def app_durations(spark: SparkSession, root: str) -> DataFrame:
    return apps.app_durations(_apps(spark, root))


def app_summary(spark: SparkSession, root: str) -> DataFrame:
    return apps.app_summary(apps.app_durations(_apps(spark, root)))


def latest_app_state(spark: SparkSession, root: str) -> DataFrame:
    return apps.latest_app_state(_apps(spark, root))


def app_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return apps.app_status_daily(apps.latest_app_state(_apps(spark, root)))


def runtime_outliers(spark: SparkSession, root: str) -> DataFrame:
    return apps.runtime_outliers(apps.latest_app_state(_apps(spark, root)))


def market_resource_use(spark: SparkSession, root: str) -> DataFrame:
    return apps.market_resource_use(apps.latest_app_state(_apps(spark, root)))


def log_stats_coverage(spark: SparkSession, root: str) -> DataFrame:
    jobs = metadata.job_metadata(_logs(spark, root))
    return apps.log_stats_coverage(jobs, apps.latest_app_state(_apps(spark, root)))


def app_memory_vs_runtime(spark: SparkSession, root: str) -> DataFrame:
    return apps.app_memory_vs_runtime(_enriched(spark, root),
                                      apps.latest_app_state(_apps(spark, root)))


# --- stage timings -----------------------------------------------------------------------

def _extraction(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return timing_sources.read_extraction_times(read_table(spark, root, "extraction_times"))


def _market(spark: SparkSession, root: str) -> DataFrame:
    return timing_sources.read_market_times(read_table(spark, root, "market_times"))


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return timing_sources.read_station_times(read_table(spark, root, "station_times"))


def read_extraction_times(spark: SparkSession, root: str) -> DataFrame:
    return _extraction(spark, root)


def read_market_times(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _market(spark, root)


def read_station_times(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _stations(spark, root)


def station_totals(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return timings.station_totals(_stations(spark, root))


def stage_timings(spark: SparkSession, root: str) -> DataFrame:
    return timings.stage_timings(_extraction(spark, root), _market(spark, root),
                                 _stations(spark, root))


def station_time_share(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return timings.station_time_share(_stations(spark, root))


def station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return timings.station_coverage_gaps(_extraction(spark, root), _market(spark, root),
                                         _stations(spark, root))


def market_stage_trend(spark: SparkSession, root: str) -> DataFrame:
    return timings.market_stage_trend(_extraction(spark, root))


# --- sequences, lifecycles, pools and sketches --------------------------------------------

def _storage_events(spark: SparkSession, root: str) -> DataFrame:
    return memory.of_kind(_events(spark, root))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    return sequences.split_rows(_events(spark, root), sequences.added_predicate()).select(
        "path", "line_no", "side")


def leading_span(spark: SparkSession, root: str) -> DataFrame:
    return sequences.leading_span(_storage_events(spark, root),
                                  sequences.added_predicate()).select("path", "line_no", "in_span")


def label_runs(spark: SparkSession, root: str) -> DataFrame:
    return sequences.label_runs(_storage_events(spark, root)).select(
        "path", "line_no", "cluster_id", "app_id", "run_id")


def run_lengths(spark: SparkSession, root: str) -> DataFrame:
    return sequences.run_lengths(sequences.label_runs(_storage_events(spark, root)))


def fold_by_key(spark: SparkSession, root: str, probe: int = -1) -> DataFrame:
    return sequences.fold_by_key(_storage_events(spark, root), sequences.action_step(), probe)


def ordered_concat(spark: SparkSession, root: str) -> DataFrame:
    return sequences.ordered_concat(_storage_events(spark, root), sequences.action_initial())


def dot_scores(spark: SparkSession, root: str) -> DataFrame:
    vectors = read_table(spark, root, "embeddings")
    return sequences.dot_scores(vectors, sequences.first_vector(vectors))


def block_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.block_lifetimes(memory.of_kind(_enriched(spark, root)))


def endpoint_memory_balance(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.endpoint_memory_balance(memory.of_kind(_enriched(spark, root)))


def container_activity_sessions(spark: SparkSession, root: str,
                                gap_seconds: int = 300) -> DataFrame:
    return lifecycle.container_activity_sessions(_enriched(spark, root), gap_seconds)


def endpoint_host_groups(spark: SparkSession, root: str) -> DataFrame:
    return hosts.host_groups(_storage_events(spark, root))


def approx_endpoints_per_job(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_endpoints_per_job(_storage_events(spark, root))


def approx_block_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_block_size_quantiles(memory.of_kind(_enriched(spark, root)))


# --- jobs that write ---------------------------------------------------------------------

def block_events_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_block_events(_events(spark, root), fresh_path(spark, "block-events"))


def daily_log_extract(spark: SparkSession, root: str, load_date: str | None = None,
                      families: Sequence[str] = patterns.DEFAULT_FAMILIES,
                      run_date: str | None = None) -> DataFrame:
    return jobs.daily_log_extract(_logs(spark, root), fresh_path(spark, "daily-extract"),
                                  load_date, families, run_date)


def memory_report_job(spark: SparkSession, root: str, load_date: str | None = None,
                      family: str = "dxg", n: int = 45, legacy_units: bool = False) -> DataFrame:
    stored = fresh_path(spark, "block-events")
    jobs.store_block_events(_events(spark, root), stored)
    return jobs.memory_report_job(spark, stored, fresh_path(spark, "memory-report"), load_date,
                                  family, n, legacy_units)


def runtime_report_job(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return jobs.runtime_report_job(_apps(spark, root), _extraction(spark, root),
                                   _market(spark, root), _stations(spark, root),
                                   fresh_path(spark, "runtime-report"), run_date)


def rolling_memory_report(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_path(spark, "rolling-memory")
    jobs.add_to_rolling_memory_report(_enriched(spark, root), out)
    return jobs.rolling_memory_report(spark, out)


# --- streams -----------------------------------------------------------------------------

def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    # A pattern, as a stream reads a plain path only if it is a folder; tables may also be single files.
    return stream_files(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema)


def incremental_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    out = fresh_path(spark, "log-ingest")
    stream_jobs.incremental_log_ingest(_table_stream(spark, root, "log_files"), out)
    return stream_jobs.ingested_events(spark, out)


def streaming_app_state(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    out = fresh_path(spark, "app-state")
    stream_jobs.streaming_app_state(_table_stream(spark, root, "app_stats"), out)
    state = apps.latest_app_state(_apps(spark, root)).schema
    return latest(spark, f"{out}/state", ["id"], state).select(*apps.STATE_COLUMNS)


def streaming_storage_event_windows(spark: SparkSession, root: str,
                                    lateness: str = "36500 days") -> DataFrame:
    use_utc(spark)
    out = fresh_path(spark, "event-windows")
    stream_jobs.storage_event_windows(_table_stream(spark, root, "event_lines"), out, lateness)
    return latest(spark, f"{out}/windows", ["window_start", "job_type"],
                  "window_start timestamp, job_type string, events long, size_bytes double")


# --- predictions -------------------------------------------------------------------------

def app_runtime_model(spark: SparkSession, root: str) -> DataFrame:
    features = models.app_runtime_features(_enriched(spark, root),
                                           apps.latest_app_state(_apps(spark, root)))
    return models.app_runtime_model(features)


def stage_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_time_forecast(_extraction(spark, root))


# --- histories and turnaround ------------------------------------------------------------

def concurrent_applications(spark: SparkSession, root: str) -> DataFrame:
    return apps.concurrent_applications(apps.latest_app_state(_apps(spark, root)))


def market_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return timings.market_turnaround(_extraction(spark, root), _market(spark, root), _stations(spark, root))


def event_history(spark: SparkSession, root: str) -> DataFrame:
    return memory.event_history(extract.block_events(_logs(spark, root)), _events(spark, root))


def rdd_storage_report(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.rdd_storage_report(memory.of_kind(_enriched(spark, root)))


def container_restart_chains(spark: SparkSession, root: str) -> DataFrame:
    return restarts.restart_chains(read_container_events(read_table(spark, root, "container_events")))


def failed_app_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    logs = _logs(spark, root)
    return apps.failed_app_diagnosis(apps.latest_app_state(_apps(spark, root)), metadata.job_metadata(logs), extract.log_errors(logs))


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    return extract.log_message_templates(_logs(spark, root))


# --- quarantines -------------------------------------------------------------------------

def event_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return quarantined_event_lines(read_table(spark, root, "event_lines"))


def app_report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return quarantined_app_stats(read_table(spark, root, "app_stats"))


def timing_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    parts = []
    for name, fields in (("extraction_times", timing_sources.MARKET_FIELDS),
                         ("market_times", timing_sources.MARKET_FIELDS),
                         ("station_times", timing_sources.STATION_FIELDS)):
        bad = timing_sources.quarantined_run_times(read_table(spark, root, name), fields)
        parts.append(bad.select(F.lit(name).alias("source"), "path", "line", "reason"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
