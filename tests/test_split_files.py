"""Reading logs in splits, without whole files, gives the same lines and events."""

from __future__ import annotations

import os

from compare import data_dir, same_rows
from yarnlens.operators import extract
from yarnlens.sources.text import read_log_lines, read_table


def _write_logs(spark, folder, limit=None):
    """Write the test table's log files as plain files under ``folder``; return the paths."""
    rows = read_table(spark, data_dir("sf0.01"), "log_files").orderBy("path").collect()
    written = []
    for r in rows[:limit]:
        rel = r.path.lstrip("/")
        target = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(r.content)
        written.append((f"file:{target}", r.content))
    return written


def test_split_reading_matches_whole_files(spark, scratch):
    written = _write_logs(spark, scratch)
    files = spark.createDataFrame(written, "path string, content string")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        lines = read_log_lines(spark, os.path.join(scratch, "data"), recursive=True)
        assert lines.rdd.getNumPartitions() > len(written)
        want_lines = extract.numbered_lines(files).where("line is not null")
        nonempty = [p for p, c in written if c]
        assert same_rows(lines, want_lines.where(want_lines.source_file.isin(nonempty)))
        got = extract.block_events_from_lines(lines, slices=7)
        assert same_rows(got, extract.block_events(files))
        plain = extract.block_events_from_lines(lines)
        assert same_rows(plain, extract.block_events(files))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_daily_extract_from_folders(spark, scratch):
    from yarnlens.plans import jobs
    written = _write_logs(spark, f"{scratch}/in")
    files = spark.createDataFrame(written, "path string, content string")
    date = "2024-02-03"
    got = jobs.daily_log_extract_from_folders(spark, f"{scratch}/in/data/lds/logs",
                                              f"{scratch}/out", date)
    want = extract.block_events(jobs.select_daily_files(files, date))
    assert same_rows(got, want) and got.count() > 0
    rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
    assert [r.reason for r in rejects] == ["too_few_parts"]
