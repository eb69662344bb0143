"""The batch jobs: what they write, what reruns replace, and what empty days leave."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import data_dir, same_rows
from yarnlens.operators import extract, memory
from yarnlens.plans import jobs
from yarnlens.sources.app_stats import read_app_stats
from yarnlens.sources.block_events import read_block_events
from yarnlens.sources.text import read_table
from yarnlens.sources import timings as timing_sources


def _files(spark):
    return read_table(spark, data_dir("sf0.01"), "log_files")


def test_daily_extract_one_date_and_rerun(spark, scratch):
    files = _files(spark)
    date = "2024-02-03"
    first = jobs.daily_log_extract(files, scratch, load_date=date)
    chosen = jobs.select_daily_files(files, date)
    assert same_rows(first, extract.block_events(chosen))
    rows = spark.createDataFrame(first.collect(), first.schema)
    again = jobs.daily_log_extract(files, scratch, load_date=date)
    assert same_rows(again, rows)
    stored = spark.read.parquet(f"{scratch}/events")
    assert stored.where(F.col("load_date") == date).count() == rows.count()
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert [r.reason for r in rejects] == ["too_few_parts"]
    folders = {p for p in os.listdir(f"{scratch}/events") if p.startswith("load_date=")}
    assert folders == {f"load_date={date}"}


def test_daily_extract_of_an_empty_day_writes_nothing(spark, scratch):
    out = jobs.daily_log_extract(_files(spark), scratch, load_date="1999-01-01")
    assert out.count() == 0
    names = os.listdir(f"{scratch}/events")
    assert not [n for n in names if n.startswith("load_date=")]


def test_memory_report_publishes_its_outputs(spark, scratch):
    events = read_block_events(read_table(spark, data_dir("sf0.01"), "event_lines"))
    jobs.store_block_events(events, f"{scratch}/events")
    peak = jobs.memory_report_job(spark, f"{scratch}/events", f"{scratch}/report", n=2)
    dxg = memory.enrich_events(events.where("family = 'dxg' and kind = 'storage'"))
    assert same_rows(peak, memory.peak_endpoints(memory.endpoints_per_job(dxg)))
    ranking = spark.read.parquet(f"{scratch}/report/memory_ranking")
    assert ranking.count() == memory.memory_totals(dxg).count()
    assert same_rows(spark.read.parquet(f"{scratch}/report/jobs_at_count"),
                     memory.jobs_with_endpoint_count(memory.endpoints_per_job(dxg), 2))
    assert spark.read.parquet(f"{scratch}/report/cluster_ids").count() >= 1


def test_runtime_report_for_one_date(spark, scratch):
    root = data_dir("sf0.01")
    reports = read_app_stats(read_table(spark, root, "app_stats"))
    extraction = timing_sources.read_extraction_times(read_table(spark, root, "extraction_times"))
    market = timing_sources.read_market_times(read_table(spark, root, "market_times"))
    stations = timing_sources.read_station_times(read_table(spark, root, "station_times"))
    day = reports.select(F.max("stats_date")).first()[0].isoformat()
    summary = jobs.runtime_report_job(reports, extraction, market, stations, scratch, day)
    assert summary.count() == reports.where(F.col("stats_date") == day).count() > 0
    comparison = spark.read.parquet(f"{scratch}/stage_timings")
    assert {str(r.run_date) for r in comparison.collect()} <= {day}
    nothing = jobs.runtime_report_job(reports, extraction, market, stations,
                                      f"{scratch}/none", "1999-01-01")
    assert nothing.count() == 0


def test_rerun_replaces_kinds_that_are_gone_and_leaves_other_dates(spark, scratch):
    # Log lines made up for the test.
    added = "24/02/03 10:00:00 INFO storage.BlockManagerInfo: Added rdd_1 in memory on h:1 (size: 1.0 KB, free: 2.0 MB)"
    stored = "24/02/03 10:00:00 INFO memory.MemoryStore: Block rdd_1 stored as values in memory (estimated size 1.0 KB, free 2.0 MB)"

    def run(date, text):
        path = f"/logs/{date}/dxg/DXG_1_514_2_2024-02-03_application_1_0001.log"
        files = spark.createDataFrame([(path, text)], "path string, content string")
        jobs.daily_log_extract(files, scratch, load_date=date)
        return sorted((str(r.load_date), r.kind) for r in jobs.extracted_events(spark, scratch).collect())

    other = ("2024-02-04", "estimate")
    assert run("2024-02-04", stored) == [other]
    assert run("2024-02-03", f"{added}\n{stored}") == [("2024-02-03", "estimate"), ("2024-02-03", "storage"), other]
    assert run("2024-02-03", stored) == [("2024-02-03", "estimate"), other]
    assert run("2024-02-03", "nothing") == [other]
