"""The batch jobs: daily extraction, the memory report and the run-time report.

Each job reads its inputs, writes its outputs under a folder it is given,
and returns its main result as a DataFrame.  Outputs are Parquet tables;
events are partitioned by ``load_date``, ``family`` and ``kind``.  Rows carry the
run that wrote them, and ``runs`` names the valid run of each load date, so a
rerun replaces all of its date, also kinds that it no longer finds.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from yarnlens.functions import patterns
from yarnlens.functions.columns import date_folder
from yarnlens.operators import apps, extract, memory, metadata, rolling, timings
from yarnlens.session import shared_dir
from yarnlens.sources.block_events import (BLOCK_EVENT_COLUMNS, BLOCK_EVENT_SCHEMA, quarantined_event_lines,
                                           read_block_events,
                                           read_stored_block_events, record_origin, write_block_events)
from yarnlens.sources import timings as timing_sources
from yarnlens.sources.app_stats import quarantined_app_stats, read_app_stats
from yarnlens.sources.text import existing_paths, list_files, read_dated_lines, read_log_lines


def select_daily_files(files: DataFrame, load_date: str | None = None,
                       families: Iterable[str] = patterns.DEFAULT_FAMILIES) -> DataFrame:
    """Files directly inside ``<load_date>/<family>/`` for one load date (or every date)."""
    date = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" if load_date is None else load_date.replace("-", r"\-")
    folders = "|".join(f.strip("/").replace("/", r"\/") for f in families)
    return files.where(F.col("path").rlike(f"/{date}/({folders})/[^/]+$"))


def _write(df: DataFrame, path: str) -> None:
    """Publish a report as a new Parquet folder; an existing folder is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def _write_dates(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(path))


def _publish(out: str, dates: DataFrame, events: DataFrame | None, rejects: DataFrame) -> None:
    """Write one run's events and rejects, then make it the valid run of its ``dates``."""
    run = F.lit(uuid.uuid4().hex).alias("run")
    if events is not None:
        write_block_events(events.select("*", run), f"{out}/events")
    _write_dates(rejects.select("*", run), f"{out}/rejects")
    _write_dates(dates.select("load_date", run), f"{out}/runs")


def _publish_reports(out: str, dates: DataFrame, reports: dict[str, DataFrame]) -> None:
    """Write one run's reports, each with a ``load_date``, then make it the valid run of its ``dates``."""
    run = F.lit(uuid.uuid4().hex).alias("run")
    for name, report in reports.items():
        _write_dates(report.select("*", run), f"{out}/{name}")
    _write_dates(dates.select("load_date", run), f"{out}/runs")


def published_report(spark: SparkSession, out: str, name: str, schema: StructType) -> DataFrame:
    """A report of the latest run of each date under ``out``; ``schema`` has the columns of the report."""
    stored = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{out}/{name}")
    return _of_valid_runs(stored, out).select(*schema.names)


def _of_valid_runs(df: DataFrame, out: str) -> DataFrame:
    runs = df.sparkSession.read.schema("run string, load_date date").parquet(f"{out}/runs")
    return df.join(runs, ["load_date", "run"], "left_semi")


def extracted_events(spark: SparkSession, out: str) -> DataFrame:
    """The events of the latest run of each load date that the daily extraction stored under ``out``."""
    schema = StructType([*extracted_event_schema().fields, StructField("run", StringType())])
    if not existing_paths(spark, [f"{out}/events"]):
        return spark.createDataFrame([], extracted_event_schema()).select(*extract.BLOCK_EVENT_COLUMNS)
    stored = read_stored_block_events(spark, f"{out}/events", schema)
    return _of_valid_runs(stored, out).select(*extract.BLOCK_EVENT_COLUMNS)


def extraction_rejects(spark: SparkSession, out: str) -> DataFrame:
    """``source_file, reason, load_date`` of the files set aside by the latest run of each load date."""
    schema = "source_file string, reason string, run string, load_date date"
    return _of_valid_runs(spark.read.schema(schema).parquet(f"{out}/rejects"), out).select("source_file", "reason", "load_date")


def daily_log_extract(files: DataFrame, out: str, load_date: str | None = None,
                      families: Iterable[str] = patterns.DEFAULT_FAMILIES,
                      run_date: str | None = None) -> DataFrame:
    """Extract one load date's block events of both kinds and store them.

    ``files`` is the log-file table ``(path, content)``; ``load_date=None``
    runs every load date in it.  Events go to ``<out>/events`` partitioned by
    load date, family and kind, and replace those of the dates run; files
    whose names cannot be parsed go to ``<out>/rejects`` with the reason.  An
    empty result writes no rows.  Returns the stored events, as
    :func:`extracted_events` reads them.
    """
    chosen = select_daily_files(files, load_date, families)
    ident = metadata.job_identity(chosen.select("path"), run_date)
    rejects = (ident.where(F.col("reject_reason").isNotNull())
               .select(F.col("path").alias("source_file"),
                       F.col("reject_reason").alias("reason"), "load_date"))
    events = extract.block_events(chosen, extract.KINDS, run_date)
    spark = files.sparkSession
    dates = ident.select("load_date").distinct() if load_date is None else _one_date(spark, load_date)
    _publish(out, dates, events, rejects)
    stored = extracted_events(spark, out)
    stored = stored.where(F.col("family").isin([f.replace("/", "") for f in families]))
    if load_date is not None:
        stored = stored.where(F.col("load_date") == F.lit(load_date).cast("date"))
    return stored


def _one_date(spark: SparkSession, load_date: str) -> DataFrame:
    return spark.range(1).select(F.lit(load_date).cast("date").alias("load_date"))


def daily_log_extract_from_folders(spark: SparkSession, root: str, out: str, load_date: str,
                                   families: Iterable[str] = patterns.DEFAULT_FAMILIES,
                                   run_date: str | None = None) -> DataFrame:
    """:func:`daily_log_extract` for log folders ``<root>/<load_date>/<family>/`` read in
    splits, so no file is ever held whole and a very large file is spread
    over many tasks.  File names come from a listing, not a read.  Returns the stored events of that date.
    """
    folders = [f"{root.rstrip('/')}/{load_date}/{f.strip('/')}" for f in families]
    paths = list_files(spark, folders)
    names = spark.createDataFrame([(p,) for p in paths], "path string")
    ident = metadata.job_identity(names, run_date)
    rejects = (ident.where(F.col("reject_reason").isNotNull())
               .select(F.col("path").alias("source_file"),
                       F.col("reject_reason").alias("reason"), "load_date"))
    found = existing_paths(spark, folders)
    events = extract.block_events_from_lines(read_log_lines(spark, found), extract.KINDS, run_date) if found else None
    _publish(out, _one_date(spark, load_date), events, rejects)
    stored = extracted_events(spark, out)
    stored = stored.where(F.col("family").isin([f.replace("/", "") for f in families]))
    return stored.where(F.col("load_date") == F.lit(load_date).cast("date"))


def extracted_event_schema() -> StructType:
    """Schema of the table written by :func:`daily_log_extract`."""
    by_name = {f.name: f for f in BLOCK_EVENT_SCHEMA.fields}
    fields = [StructField("source_file", by_name["path"].dataType)]
    fields += [by_name[c] for c in extract.BLOCK_EVENT_COLUMNS if c != "source_file"]
    return StructType(fields)


def store_block_events(events: DataFrame, out: str) -> DataFrame:
    """Store typed events partitioned by load date, family and kind, and read them back."""
    write_block_events(events, out)
    return read_stored_block_events(events.sparkSession, out).select(*BLOCK_EVENT_COLUMNS)


def memory_report_job(spark: SparkSession, events_root: str, out: str,
                      load_date: str | None = None, family: str = "dxg", n: int = 45,
                      legacy_units: bool = False) -> DataFrame:
    """:func:`memory_report` over the event table written by :func:`store_block_events`."""
    return memory_report(read_stored_block_events(spark, events_root), out, load_date, family, n, legacy_units)


def event_records_of_date(spark: SparkSession, root: str, load_date: str, family: str = "dxg") -> DataFrame:
    """Storage events from pipe-delimited files in ``<root>/<load_date>/<family>/storage2/``.

    Files are read in splits.  A date without the folder has no events.
    """
    folder = f"{root.rstrip('/')}/{load_date}/{re.sub('^sc/?', 'sc/', family)}/storage2"
    if not existing_paths(spark, [folder]):
        return spark.createDataFrame([], BLOCK_EVENT_SCHEMA)
    lines = read_log_lines(spark, folder)
    return read_block_events(lines.withColumnsRenamed({"source_file": "path", "seq": "line_no"}))


def memory_report(events: DataFrame, out: str, load_date: str | None = None, family: str = "dxg",
                  n: int = 45, legacy_units: bool = False) -> DataFrame:
    """The memory report for one load date and family of storage events.

    Selects them (on a stored table the filters on load date, family and kind
    prune partition folders), enriches them, and publishes ``jobs_at_count`` (job groups with exactly ``n`` endpoints),
    ``cluster_ids`` and ``memory_ranking`` under ``out``.  Returns the peak
    endpoint count per job type.  ``load_date=None`` reports every date.
    """
    chosen = events.where((F.col("family") == family) & (F.col("kind") == memory.STORAGE))
    if load_date is not None:
        chosen = chosen.where(F.col("load_date") == F.lit(load_date).cast("date"))
    enriched = memory.enrich_events(chosen, legacy_units)
    per_job = memory.endpoints_per_job(enriched)
    _write(memory.jobs_with_endpoint_count(per_job, n), f"{out}/jobs_at_count")
    _write(memory.cluster_ids(chosen), f"{out}/cluster_ids")
    _write(memory.memory_ranking(enriched), f"{out}/memory_ranking")
    return memory.peak_endpoints(per_job)


def runtime_report_job(app_reports: DataFrame, extraction: DataFrame, market: DataFrame,
                       stations: DataFrame, out: str, run_date: str | None = None) -> DataFrame:
    """The run-time report for one date: the application summary, and the stage
    comparison published to ``<out>/stage_timings``.

    Inputs are the typed application reports and the three typed timing
    tables; ``run_date=None`` reports every date.  A date with no input gives
    no rows.
    """
    def on_date(df: DataFrame, column: str) -> DataFrame:
        if run_date is None:
            return df
        return df.where(F.col(column) == F.lit(run_date).cast("date"))

    comparison = timings.stage_timings(on_date(extraction, "run_date"), on_date(market, "run_date"),
                                       on_date(stations, "run_date"))
    _write(comparison, f"{out}/stage_timings")
    summary = apps.app_summary(apps.app_durations(on_date(app_reports, "stats_date")))
    return summary


def memory_reports_from_files(spark: SparkSession, root: str, out: str, load_date: str | None = None, n: int = 45) -> DataFrame:
    """The memory reports of every load date and family, from the extractor's folders of pipe-delimited files.

    Reads the storage files of all dates under ``root`` (or of one) in one plan, and publishes under ``out`` per load date
    and family: ``memory_ranking``, ``peak_endpoints``, ``jobs_at_count`` (job groups with exactly ``n`` endpoints),
    ``cluster_ids`` and ``quarantine`` (lines that are no events).  A date that is run again replaces all it had and no
    other date.  Returns the ranking of the dates run.  Lines are parsed once and their values stored for the reports.
    """
    shared_dir(spark)
    date = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if load_date is None else load_date
    lines = read_dated_lines(spark, root, folder=f"/(load_date=)?{date}/.*/(storage2|kind=storage)/[^/]*$")
    lines = lines.withColumn("line_no", F.lit(None).cast("long"))
    events = memory.enrich_events(read_block_events(lines)).select(
        "load_date", "family", "kind", "job_type", "sscm", "dma_code", "cluster_id", "node", "port", "log_clock",
        "size_in_bytes", "free_in_kb").checkpoint()
    day = ["load_date", "family"]
    endpoints = events.groupBy(*day, "job_type", "sscm", "dma_code").agg(F.count_distinct("node", "port").alias("endpoints"))
    bad = quarantined_event_lines(lines).select(*record_origin(F.col("path")), "path", "line", "reason").drop("kind")
    ranking = memory.memory_ranking_by_date(events)
    _publish_reports(out, events.select("load_date").unionAll(bad.select("load_date")).distinct(), {
        "memory_ranking": ranking,
        "peak_endpoints": endpoints.groupBy(*day, "job_type").agg(F.max("endpoints").alias("peak_endpoints")),
        "jobs_at_count": endpoints.where(F.col("endpoints") == n).drop("endpoints"),
        "cluster_ids": events.where("cluster_id is not null").groupBy(*day, "cluster_id").agg(F.count(F.lit(1)).alias("events")),
        "quarantine": bad,
    })
    found = published_report(spark, out, "memory_ranking", ranking.schema)
    return found if load_date is None else found.where(F.col("load_date") == F.lit(load_date).cast("date"))


def runtime_reports_from_files(spark: SparkSession, app_stats: str, extraction: str, market: str, stations: str, out: str,
                               run_date: str | None = None) -> DataFrame:
    """The run-time reports of every date, from raw files in date folders: JSON application reports and CSV stage timings.

    Each argument is the folder of one kind of file; folders and dates may be missing, and a date gets the reports
    that its files allow.  Publishes ``stage_timings``, ``app_summary`` and ``quarantine`` (records and lines that can't be
    read) per date under ``out``.  A date that is run again replaces all it had and no other date.  Returns the stage
    comparison of the dates run.
    """
    shared_dir(spark)
    only = None if run_date is None else f"/(run_date=)?{run_date}/"
    reports = read_dated_lines(spark, app_stats, "record", only)
    lines = [read_dated_lines(spark, folder, "line", only) for folder in (extraction, market, stations)]
    readers = (timing_sources.read_extraction_times, timing_sources.read_market_times, timing_sources.read_station_times)
    stages = timings.stage_timings(*(read(part) for read, part in zip(readers, lines)))
    summary = apps.app_summary(apps.app_durations(read_app_stats(reports)))
    bad = quarantined_app_stats(reports).select("path", F.col("record").alias("line"), "reason")
    fields = (timing_sources.MARKET_FIELDS, timing_sources.MARKET_FIELDS, timing_sources.STATION_FIELDS)
    for part, names in zip(lines, fields):
        bad = bad.unionByName(timing_sources.quarantined_run_times(part, names))
    dates = reports.select("path")
    for part in lines:
        dates = dates.unionAll(part.select("path"))
    _publish_reports(out, dates.distinct().select(date_folder("path").alias("load_date")).distinct(), {
        "stage_timings": stages.withColumn("load_date", F.col("run_date")),
        "app_summary": summary.withColumn("load_date", F.col("stats_date")),
        "quarantine": bad.withColumn("load_date", date_folder("path")),
    })
    schema = StructType([*stages.schema.fields, StructField("load_date", DateType())])
    found = published_report(spark, out, "stage_timings", schema)
    chosen = found if run_date is None else found.where(F.col("load_date") == F.lit(run_date).cast("date"))
    return chosen.drop("load_date")


def add_to_rolling_memory_report(enriched: DataFrame, out: str) -> None:
    """Store what the rolling report needs of the load dates in ``enriched``, replacing what it had of them.

    Only these events are read.  Rows that are no storage events or have no load date don't count.
    """
    storage = memory.of_kind(enriched).where("load_date is not null")
    totals = rolling.daily_totals(storage)
    _publish_reports(out, storage.select("load_date").distinct(), {"totals": totals, "members": rolling.daily_members(storage)})


def rolling_memory_report(spark: SparkSession, out: str) -> DataFrame:
    """Memory activity per load date and job group over the last 7 and 28 days, from the stored results of each day."""
    group = "load_date date, job_type string, sscm string, dma_code string"
    read = lambda name, columns: published_report(spark, out, name, StructType.fromDDL(f"{group}, {columns}"))
    return rolling.over_days(read("totals", "events long, size_bytes double"), read("members", "kind string, name string, port int"))
