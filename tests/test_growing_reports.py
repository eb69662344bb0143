"""Results that grow with deliveries: log files in pieces, and reports over the last days."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from compare import data_dir, same_rows
from yarnlens.operators import extract, memory
from yarnlens.plans import catalog, jobs
from yarnlens.streaming import jobs as streams
from yarnlens.streaming.tables import KeyedTable, stream_files

PIECE = "path string, number long, last boolean, text string"


def test_logs_in_pieces_give_the_events_of_whole_files(spark, scratch):
    """Invented logs, cut within headers, messages and CRLF; some pieces share a batch, and one comes twice."""
    header = "Container: container_1_000{} on h{}.nodes_80{}"
    added = "24/03/07 10:00:0{} INFO storage.BlockManagerInfo: Added rdd_1_{} in memory on n:1 (size: 1.0 KB, free: 2.0 MB)"
    text = "\r\n".join(["start", added.format(0, 0), header.format(1, 1, 1), added.format(1, 1), "", added.format(2, 2), "Container: broken",
                        added.format(3, 3), header.format(2, 2, 2), added.format(4, 4)])
    names = ["DXG_1_514_s_2024-03-07_application_1_1.log", "DXG_1_514_s_2024-03-07_application_1_2.log", "notes.txt", "DXG_1_515_s_2024-03-07_application_1_3.log"]
    files = [(f"/logs/2024-03-0{7 + i % 2}/dxg/{name}", text + "\r\n" * (i % 2)) for i, name in enumerate(names)]
    rng, batches = random.Random(3), defaultdict(list)
    for i, (path, content) in enumerate(files):
        cuts = [0, *sorted(rng.sample(range(1, len(content)), 5)), len(content)]
        for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
            batches[min(number // 2, 2) if i else min(number, 2)].append((path, number, end == len(content), content[start:end]))
    batches[2].append(batches[0][0])
    for i in sorted(batches):
        spark.createDataFrame(batches[i], PIECE).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        streams.growing_log_ingest(stream_files(spark, f"{scratch}/in/*", spark.read.parquet(f"{scratch}/in/{i}").schema), f"{scratch}/out")
    expected = extract.block_events(spark.createDataFrame(files, "path string, content string"))
    assert expected.count() == 15
    assert same_rows(streams.ingested_events(spark, f"{scratch}/out"), expected)
    rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
    assert [(r.source_file, r.reason) for r in rejects] == [(files[2][0], "unknown_prefix")]


def test_progress_of_files_is_looked_up_once_per_delivery(spark, scratch, monkeypatch):
    """Invented pieces: a gap in the numbers, a piece without text and one that comes twice."""
    read, found = [], KeyedTable._read_paths
    monkeypatch.setattr(KeyedTable, "_read_paths", lambda table, paths: read.append(paths) or found(table, paths))
    message = "24/03/07 10:00:00 INFO storage.BlockManagerInfo: Added rdd_1_{} in memory on n:1 (size: 1.0 KB, free: 2.0 MB)\n"
    path = "/logs/2024-03-07/dxg/DXG_1_514_s_2024-03-07_application_1_{}.log"
    deliveries = [[(path.format(1), 0, False, message.format(0) + message.format(1)[:30]), (path.format(2), 0, False, None)],
                  [(path.format(1), 0, False, "again"), (path.format(1), 2, True, message.format(1)[30:]), (path.format(2), 1, True, message.format(2))]]
    for i, pieces in enumerate(deliveries):
        spark.createDataFrame(pieces, PIECE).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        streams.growing_log_ingest(stream_files(spark, f"{scratch}/in/*", spark.createDataFrame([], PIECE).schema), f"{scratch}/out")
    events = streams.ingested_events(spark, f"{scratch}/out").select("app_id", "seq", "block_id").collect()
    assert sorted(map(tuple, events)) == [("1", 1, "rdd_1_0"), ("1", 2, "rdd_1_1"), ("2", 1, "rdd_1_2")]
    assert len(read) == len(deliveries)


def test_rolling_report_equals_a_loop_in_any_order_of_dates(spark, scratch):
    events = memory.of_kind(catalog._enriched(spark, data_dir("odd"))).where("load_date is not null")
    rows = events.select("load_date", "job_type", "sscm", "dma_code", "node", "port", "container_id", "size_in_bytes").collect()
    middle = sorted(r.load_date for r in rows)[len(rows) // 2]
    jobs.add_to_rolling_memory_report(events.where(events.load_date >= middle), scratch)
    jobs.add_to_rolling_memory_report(events.where(events.load_date <= middle).limit(50), scratch)
    jobs.add_to_rolling_memory_report(events.where(events.load_date <= middle), scratch)
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        groups[r.job_type, r.sscm, r.dma_code][r.load_date].append(r)
    expected = []
    for group, days in groups.items():
        for day in days:
            row = [day, *group]
            for n in (7, 28):
                some = [r for back in range(n) for r in days.get(day - dt.timedelta(back), ())]
                sizes = [r.size_in_bytes for r in some if r.size_in_bytes is not None]
                row += [len(some), sum(sizes) if sizes else None,
                        len({(r.node, r.port) for r in some if r.node is not None and r.port is not None}),
                        len({r.container_id for r in some if r.container_id is not None})]
            expected.append(tuple(row))
    found = jobs.rolling_memory_report(spark, scratch)
    assert same_rows(found, spark.createDataFrame(expected, found.schema))
