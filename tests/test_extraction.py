"""Log extraction on small hand-written logs, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yarnlens.operators import extract, memory

ROOT = "/logs/2024-03-07"
DXG = f"{ROOT}/dxg/DXG_1001_501_7_2024-03-04_application_1700000000000_0001.log"

# Invented log text in the aggregated YARN layout; hosts are made up for the test.
SAMPLE = "\n".join([
    "24/03/05 09:59:59 INFO storage.BlockManagerInfo: Added broadcast_0_piece0 in memory on n1.example.test:4001 (size: 512.0 B, free: 2.0 GB)",
    "Container: container_1700000000000_0001_01_000001 on n1.example.test_8041",
    "LogType:stderr",
    "24/03/05 10:00:00 INFO memory.MemoryStore: Block rdd_3_5 stored as values in memory (estimated size 1.5 MB, free 2.0 GB)",
    "24/03/05 10:00:01 INFO storage.BlockManagerInfo: Added rdd_3_5 in memory on n1.example.test:4001 (size: 1.5 MB, free: 2.0 GB)",
    "24/03/05 10:00:01 INFO storage.BlockManagerInfo: Removed rdd_2_0 on n1.example.test:4001 in memory (size: 512.0 KB, free: 512.0 MB)",
    "24/03/05 10:00:02 INFO storage.BlockManagerInfo: Added rdd_4_0 on disk on n1.example.test:4001 (size: 3.0 MB)",
    "Container: container_1700000000000_0001_01_000002 on n2.example.test_8041",
    "24/03/05 10:00:03 INFO storage.BlockManagerInfo: Added rdd_5_0 in memory on n2.example.test:4002 (size: 1.0 GB, free: 512.0 B)",
    "24/03/06 10:00:01 INFO storage.BlockManagerInfo: Added rdd_6_0 in memory on n1.example.test:4001 (size: 1.0 MB, free: 1.0 GB)",
    "24/03/06 10:00:02 INFO memory.MemoryStore: MemoryStore cleared",
    "Container: truncated",
    "24/03/06 10:00:03 INFO memory.MemoryStore: Block broadcast_1_piece0 stored as bytes in memory (estimated size 4.0 KB, free 1.0 GB)",
]) + "\n"


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame([(DXG, SAMPLE)], "path string, content string")


def _events(spark, files):
    return memory.enrich_events(extract.block_events(files))


def test_sample_events(spark, sample):
    rows = _events(spark, sample).orderBy("seq", "kind").collect()
    got = [(r.seq, r.kind, r.action, r.container_id[-6:] if r.container_id else None,
            r.size_in_bytes, r.free_in_kb) for r in rows]
    assert got == [
        (1, "storage", "Added", None, 512.0, 2097152.0),
        (4, "estimate", "Block", "000001", 1572864.0, 2097152.0),
        (5, "storage", "Added", "000001", 1572864.0, 2097152.0),
        (6, "storage", "Removed", "000001", 524288.0, 524288.0),
        (9, "storage", "Added", "000002", 1073741824.0, 0.5),
        (10, "storage", "Added", "000002", 1048576.0, 1048576.0),
        (13, "estimate", "Block", None, 4096.0, 1048576.0),
    ]
    first = rows[1]
    assert (first.container_host, first.container_port, first.job_type, first.dma_code,
            first.sscm, first.job_date, first.cluster_id, first.app_id, first.family) == \
        ("n1", 8041, "DXG", "501", "7", dt.date(2024, 3, 4), "1700000000000", "0001", "dxg")
    assert first.stored_as == "values" and first.node is None and first.port is None


def test_legacy_units(spark, sample):
    legacy = memory.enrich_events(extract.block_events(sample), legacy_units=True)
    row = legacy.where("seq = 9").first()
    assert (row.size_in_bytes, row.free_in_kb) == (1.0, 512.0)


def test_reports_over_storage_events(spark, sample):
    events = _events(spark, sample)
    a1 = memory.container_memory(events).collect()
    assert len(a1) == 4
    merged = [r for r in a1 if r.events == 2][0]
    assert (merged.total_size_bytes, merged.total_free_kb) == (2097152.0, 2621440.0)
    a2 = {(r.container_id or "")[-6:] or None: r.endpoints
          for r in memory.endpoints_per_container(events).collect()}
    assert a2 == {None: 1, "000001": 1, "000002": 2}
    assert [r.containers for r in memory.containers_per_job(events).collect()] == [2]
    per_job = memory.endpoints_per_job(events)
    assert [r.endpoints for r in per_job.collect()] == [2]
    assert [r.peak_endpoints for r in memory.peak_endpoints(per_job).collect()] == [2]
    assert memory.jobs_with_endpoint_count(per_job, 2).count() == 1
    assert memory.jobs_with_endpoint_count(per_job, 45).count() == 0
    assert [r.cluster_id for r in memory.cluster_ids(events).collect()] == ["1700000000000"]
    ranking = memory.memory_ranking(events).collect()
    assert [(r.rank, r.node[:2], r.log_clock, r.total_size_mb) for r in ranking] == [
        (1, "n2", "10:00:03", 1024.0), (2, "n1", "10:00:01", 3.0),
        (3, "n1", "09:59:59", 0.00048828125)]
    assert ranking[1].total_free_gb == 3.5
    top = memory.memory_ranking_top(events, 2).collect()
    assert [r.rank for r in top] == [1, 2]
    as_records = events.withColumn("path", F.col("source_file")).withColumn("line_no", F.col("seq"))
    timeline = memory.allocation_timeline(as_records).collect()
    assert [r.seq for r in timeline] == [1, 5, 10, 9]


def test_numbering_crlf_blank_lines_and_final_newline(spark):
    files = spark.createDataFrame([("/l/2024-01-01/dxg/a.log", "a\r\n\r\nb\r\n"),
                                   ("/l/2024-01-01/dxg/b.log", "x\n\n"),
                                   ("/l/2024-01-01/dxg/c.log", "")],
                                  "path string, content string")
    rows = [(r.source_file[-5:], r.seq, r.line)
            for r in extract.numbered_lines(files).orderBy("source_file", "seq").collect()]
    assert rows == [("a.log", 1, "a"), ("a.log", 2, ""), ("a.log", 3, "b"),
                    ("b.log", 1, "x"), ("b.log", 2, "")]


def test_context_never_leaks_between_files(spark):
    other = f"{ROOT}/dxg/DXG_1002_501_7_2024-03-04_application_1700000000000_0002.log"
    files = spark.createDataFrame([(DXG, SAMPLE), (other, SAMPLE.split("\n", 1)[0])],
                                  "path string, content string")
    rows = extract.block_events(files).where(F.col("source_file") == other).collect()
    assert len(rows) == 1 and rows[0].container_id is None


def test_header_line_carries_its_own_values(spark, sample):
    lines = extract.lines_with_container(sample).where("seq in (1, 2, 8, 12)").orderBy("seq")
    got = [(r.seq, r.container_id and r.container_id[-6:], r.container_host, r.container_port)
           for r in lines.collect()]
    assert got == [(1, None, None, None), (2, "000001", "n1", 8041), (8, "000002", "n2", 8041),
                   (12, None, None, None)]


def test_header_accepts_any_domain(spark):
    files = spark.createDataFrame([(DXG, "Container: container_1_2_01_000003 on host-7_9000\n"
                                         "Container: container_1_2_01_000004 on h.a.b.c_42 x\n")],
                                  "path string, content string")
    rows = extract.container_headers(extract.numbered_lines(files)).orderBy("seq").collect()
    assert [(r.container_id, r.container_host, r.container_port, r.valid) for r in rows] == [
        ("1_2_01_000003", "host-7", 9000, True), ("1_2_01_000004", "h", 42, True)]


def test_year_2020_two_messages_and_no_matches(spark):
    both = ("20/01/05 10:00:00 INFO storage.BlockManagerInfo: Added a_1 in memory on h:1 "
            "(size: 1.0 KB, free: 1.0 KB) 20/01/05 10:00:00 INFO storage.BlockManagerInfo: "
            "Removed b_2 on h:2 in memory (size: 2.0 KB, free: 1.0 KB)")
    quiet = f"{ROOT}/dxg/DXG_1003_501_7_2024-03-04_application_1700000000000_0003.log"
    files = spark.createDataFrame([(DXG, both), (quiet, "nothing to see\n")],
                                  "path string, content string")
    events = memory.enrich_events(extract.block_events(files)).orderBy("action").collect()
    assert [(r.action, r.block_id, r.port) for r in events] == [("Added", "a_1", 1),
                                                               ("Removed", "b_2", 2)]
    assert events[0].log_ts == dt.datetime(2020, 1, 5, 10, 0, 0)


def test_kinds_argument(spark, sample):
    only = extract.block_events(sample, kinds=["ESTIMATE"])
    assert {r.kind for r in only.collect()} == {"estimate"}
    assert extract.block_events(sample, kinds=["other"]).count() == 0


FILE_NAMES = [
    ("dxg", "DXG_1001_501_7_2024-03-04_application_1700000000000_0001.log",
     ("DXG", "501", "7", dt.date(2024, 3, 4), "0001")),
    ("sc/86", "SC_1002_502_8_2024-03-03_2024-03-04_application_1700000000000_0002.log",
     ("SCDaily", "502", "8", dt.date(2024, 3, 4), "0002")),
    ("sc/87", "SC_1003_502_8_2024-02-26_2024-03-03_application_1700000000000_0003.log.gz",
     ("SCNSI Weekly", "502", "8", dt.date(2024, 3, 3), "0003")),
    ("sc/86", "ScRef_1004_application_1700000000000_0004.log",
     ("ScRef", None, None, dt.date(2024, 3, 7), "0004")),
]


def test_unparsed_candidates_show_format_drift(spark):
    text = ("24/03/05 10:00:01 INFO storage.BlockManagerInfo: Added x in memory on h:1 "
            "(size: 1.0 MiB, free: 1.0 GiB)\n"
            "24/03/05 10:00:01 INFO memory.MemoryStore: MemoryStore cleared\n"
            "24/03/05 10:00:01 INFO BlockManagerInfo: Added y in memory on h:1 (size: 1 B, free: 1 B)\n")
    files = spark.createDataFrame([(DXG, text)], "path string, content string")
    assert [r.seq for r in extract.unparsed_candidate_lines(files).collect()] == [2]


def test_extraction_plan_is_one_scan_and_no_shuffle(spark, scratch):
    path = f"{scratch}/logs"
    copies = [(DXG.replace("_0001.log", f"_{i:04d}.log"), SAMPLE) for i in range(16)]
    spark.createDataFrame(copies, "path string, content string").repartition(16).write.parquet(path)
    files = spark.read.parquet(path)
    assert files.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = extract.block_events(files)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan") == 1


def test_last_header_and_line_count_equal_a_split_into_lines(spark):
    """Invented texts with headers anywhere, two markers in one line, and all line ends."""
    texts = ["", "\n", "Container:", "a\nb", "a\r\nx Container: 1\r\n", "Container: 1\nb Container: é Container: 2 c\nd\n\n", "é\nContainer: 3\r"]
    files = spark.createDataFrame([(t,) for t in texts], "content string")
    found = files.select("content", extract.last_header(F.col("content")).alias("header"), extract.line_count(F.col("content")).alias("lines")).collect()
    for r in found:
        lines = [x.removesuffix("\r") for x in r.content.removesuffix("\n").split("\n")] if r.content else []
        assert (r.header, r.lines) == (next((x for x in reversed(lines) if "Container:" in x), None), len(lines))


def test_text_is_cut_into_lines_once_and_lines_are_chosen_before_they_are_changed(spark):
    """Invented texts: headers first, last, malformed and twice in a line, blank lines, CRs, and no text at all."""
    ok = "Container: container_{0} on h{0}.x_8{0}"
    texts = [None, "", "\n", ok.format(1), f"a\r\n\r\n{ok.format(1)}\r\nb\r\r\n{ok.format(2)} Container: c\nd\n\n", f"{ok.format(3)}\nx\nContainer: broken\ny", "no header\n\r"]
    files = spark.createDataFrame([(DXG.replace("_0001.log", f"_{i}.log"), t) for i, t in enumerate(texts)], "path string, content string")
    expected = []
    for path, text in files.collect():
        container = None
        for seq, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1):
            if "Container:" in line:
                container = next((str(k) for k in (1, 2, 3) if ok.format(k) in line), None)
            expected.append((path, seq, line.removesuffix("\r"), container))
    found = extract.lines_with_container(files).select("source_file", "seq", "line", "container_id").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected
    plan = extract.block_events(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EndsWith(content") == 1
    choice = [x for x in plan.replace("\n", " ").split("+- ") if x.startswith("Filter") and "memory.MemoryStore:" in x]
    assert len(choice) == 1 and "regexp_replace" not in choice[0]
