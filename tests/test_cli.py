"""The command line: each daily command from raw files, with outputs per date that are never replaced."""

from __future__ import annotations

import json
import os

import pytest

from compare import data_dir
from yarnlens.__main__ import main
from yarnlens.sources.text import register_views

DATE = "2024-02-03"


def put(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write("".join(f"{line}\n" for line in lines))
    return path


def test_report_command_writes_and_refuses_to_overwrite(spark, scratch):
    out = f"{scratch}/peaks"
    assert main(["report", "--tables", data_dir("sf0.01"), "--name", "peak_endpoints",
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["report", "--tables", data_dir("sf0.01"), "--name", "peak_endpoints", "--out", out])


def test_memory_report_of_extracted_logs_counts_only_the_latest_run(spark, scratch):
    # Log lines made up for the test.
    def added(host):
        return f"24/02/03 10:00:00 INFO storage.BlockManagerInfo: Added rdd_1 in memory on {host}:1 (size: 1.0 KB, free: 2.0 MB)"

    log = f"{scratch}/logs/{DATE}/dxg/DXG_1_514_2_{DATE}_application_1_0001.log"
    extract = ["extract", "--logs", f"{scratch}/logs", "--out", f"{scratch}/events", "--date", DATE]
    put(log, added("a"), added("b"), added("c"))
    assert main(extract) == 0
    put(log, added("a"), added("b"))
    assert main(extract) == 0

    report = ["memory-report", "--extracted", f"{scratch}/events", "--out", f"{scratch}/memory", "--endpoints", "2"]
    assert main([*report, "--date", DATE]) == 0
    assert [r.peak_endpoints for r in spark.read.parquet(f"{scratch}/memory/{DATE}/peak_endpoints").collect()] == [2]
    assert spark.read.parquet(f"{scratch}/memory/{DATE}/jobs_at_count").count() == 1
    assert main([*report, "--date", "2024-02-04"]) == 0  # the next day goes beside it
    assert spark.read.parquet(f"{scratch}/memory/2024-02-04/peak_endpoints").count() == 0


def test_memory_report_of_record_files(spark, scratch):
    # Records made up for the test: two endpoints of one job, and one of another family.
    record = ("SCDaily|5|518|73|2024-02-02|1|0001|1_0001_01_000001|8041|ip-1|24/02/03|12:02:53|Added|rdd_1|"
              "{host}|42378||1.0|KB|2.0|MB|41")
    put(f"{scratch}/records/{DATE}/sc/86/storage2/part-00000", record.format(host="a"), record.format(host="b"), "broken")
    put(f"{scratch}/records/{DATE}/dxg/storage2/part-00000", record.format(host="c"))
    report = ["memory-report", "--records", f"{scratch}/records", "--out", f"{scratch}/memory", "--family", "sc86"]
    assert main([*report, "--date", DATE]) == 0
    rows = spark.read.parquet(f"{scratch}/memory/{DATE}/peak_endpoints").collect()
    assert [(r.job_type, r.peak_endpoints) for r in rows] == [("SCDaily", 2)]
    assert main([*report, "--date", "2024-02-04"]) == 0
    with pytest.raises(SystemExit):
        main(report)


def test_runtime_report_of_raw_files(spark, scratch):
    # Applications and run times made up for the test.
    apps = [{"id": f"application_1_000{i}", "name": "DXG_1_514_2_2024-02-02", "startedTime": 1000, "finishedTime": 61000} for i in (1, 2)]
    day = f"{scratch}/{DATE}"
    files = {
        "app-stats": put(f"{day}/apps.json", *map(json.dumps, apps)),
        "extraction": put(f"{day}/extraction.csv", 'M,"North, Upper",500,2024-02-02,2024-02-03 01:00:00,2024-02-03 01:01:00,60'),
        "market": put(f"{day}/market.csv", 'M,"North, Upper",500,2024-02-02,2024-02-03 02:00:00,2024-02-03 02:00:30,30'),
        "stations": put(f"{day}/stations.csv", *(f'M,"North, Upper",500,2024-02-02,{s},2024-02-03 03:00:00,2024-02-03 03:00:05,5' for s in "AB")),
    }
    options = [x for name, path in files.items() for x in (f"--{name}", path)]
    report = ["runtime-report", *options, "--out", f"{scratch}/runtimes"]
    assert main([*report, "--date", DATE]) == 0
    assert spark.read.parquet(f"{scratch}/runtimes/{DATE}/app_summary").count() == 2
    stages = spark.read.parquet(f"{scratch}/runtimes/{DATE}/stage_timings").collect()
    assert len(stages) == 1 and {60, 30, 10} <= set(stages[0])
    with pytest.raises(Exception):
        main([*report, "--date", DATE])
    with pytest.raises(SystemExit):
        main([*report, "--tables", scratch])


def test_views_are_open_to_sql(spark):
    register_views(numbers=spark.range(3))
    assert spark.sql("select sum(id) from numbers").first()[0] == 3
