"""Concurrent applications, market turnaround, merged event history and message templates,
against results worked out by hand.  All input rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from compare import data_dir
from yarnlens.operators import apps, extract, timings
from yarnlens.plans import catalog


def test_concurrent_applications(spark):
    rows = [("application_1_1", 0, 10), ("application_1_2", 5, 20), ("application_1_3", 20, 30),
            ("application_1_4", 40, 50), ("application_1_5", 40, 0), ("odd", 0, 9), ("application_2_1", 7, 8),
            ("application_1_6", None, 9)]
    state = spark.createDataFrame(rows, "id string, started_time long, finished_time long")
    found = {tuple(r) for r in apps.concurrent_applications(state).collect()}
    assert found == {("1", 1, 35, 3, 0), ("1", 2, 5, 1, 5), ("2", 1, 1, 1, 7)}


def test_market_turnaround(spark):
    schema = "run_date string, market_code string, start_time string, end_time string"

    def stage(*rows):
        return spark.createDataFrame([("2024-01-01", m, f"2024-01-01 {a}", f"2024-01-01 {b}") for m, a, b in rows], schema)

    found = timings.market_turnaround(
        stage(("514", "01:00:00", "02:00:00"), ("514", "01:00:00", "02:00:00"), (None, "01:00:00", "02:00:00")),
        stage(("514", "01:30:00", "01:40:00"), ("514", "03:00:00", "04:00:00"), ("7", "oops", "01:00:00")),
        stage(("514", "03:30:00", "04:00:00"), ("514", "05:00:00", "04:00:00"), ("8", "01:00:00", "01:00:00"))).collect()
    got = {r.market_code: (r.first_start, r.last_end, r.elapsed_seconds, r.idle_seconds, r.last_stage) for r in found}
    day = lambda hour: datetime(2024, 1, 1, hour)
    assert got == {"514": (day(1), day(4), 10800, 3600, "station"), "8": (day(1), day(1), 0, 0, "station")}


def test_message_templates(spark):
    text = "\n".join(["24/01/01 10:00:00 INFO a.B: Task 17 in  stage 3.0 done", "24/01/01 10:00:01 INFO a.B: Task 9 in  stage 4.1 done",
                      "no level 5", "24/01/01 10:00:02 WARN", "24/01/01 10:00:02 WARN x1y é"])
    name = "DXG_1_514_2_2024-01-01_application_1_0001.log"
    files = spark.createDataFrame([(f"/logs/2024-01-0{d}/dxg/{name}", text) for d in (1, 2)] + [("/logs/2024-01-01/dxg/notes.txt", text)],
                                  "path string, content string")
    found = {(r.level, r.template): (r.lines, r.files, str(r.first_load_date), str(r.last_load_date))
             for r in extract.log_message_templates(files).collect()}
    both = ("2024-01-01", "2024-01-02")
    assert found == {("INFO", "a.B: Task * in  stage * done"): (4, 2, *both), ("WARN", ""): (2, 2, *both), ("WARN", "* é"): (2, 2, *both)}


def test_event_history_counts_every_source_row_once(spark):
    root = data_dir("sf0.001")
    history = catalog.event_history(spark, root)
    sums = history.agg(F.sum("log_copies"), F.sum("archive_copies"), F.min(F.col("log_copies") + F.col("archive_copies"))).first()
    assert tuple(sums)[:2] == (catalog.block_events(spark, root).count(), catalog.read_block_events_report(spark, root).count())
    assert sums[2] >= 1
    keys = [c for c in history.columns if c not in ("load_date", "job_date", "log_copies", "archive_copies")]
    assert history.groupBy(*keys).count().where("count > 1").count() == 0
