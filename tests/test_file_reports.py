"""Both report jobs over folders of raw files: all dates at once, missing files, and reruns."""

from __future__ import annotations

import json
import os

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from yarnlens.plans import jobs


def write(root, path, *lines):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))


def event(node, size, clock="10:00:00", cluster="1"):
    """A made-up record of 22 fields."""
    return f"DXG|1|514|s|2024-03-07|{cluster}|0001|c1|80|h|24/03/07|{clock}|Added|rdd_1_1|{node}|7337||{size}|MB|1|GB|5"


def test_memory_reports_of_all_dates(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    write(root, "2024-03-07/dxg/storage2/part-0", event("n1", 5), event("n2", 9) + "\r", "", "broken|line")
    write(root, "2024-03-07/sc/86/storage2/part-0", event("n1", 1))
    write(root, "2024-03-07/dxg/estimate2/part-0", event("n3", 100))
    write(root, "2024-03-08/dxg/storage2/part-0", event("n1", 2), event("n1", 3))
    ranks = lambda df: sorted((str(r.load_date), r.family, r.rank, r.node, r.total_size_mb) for r in df.collect())
    first = [("2024-03-07", "dxg", 1, "n2", 9.0), ("2024-03-07", "dxg", 2, "n1", 5.0), ("2024-03-07", "sc86", 1, "n1", 1.0)]
    assert ranks(jobs.memory_reports_from_files(spark, root, out, n=2)) == [*first, ("2024-03-08", "dxg", 1, "n1", 5.0)]
    day = [StructField("load_date", DateType()), StructField("family", StringType())]
    peaks = StructType([*day, StructField("job_type", StringType()), StructField("peak_endpoints", LongType())])
    read = lambda name, schema: sorted(tuple(map(str, r)) for r in jobs.published_report(spark, out, name, schema).collect())
    assert read("peak_endpoints", peaks) == [("2024-03-07", "dxg", "DXG", "2"), ("2024-03-07", "sc86", "DXG", "1"), ("2024-03-08", "dxg", "DXG", "1")]
    bad = StructType([*day, StructField("line", StringType()), StructField("reason", StringType())])
    assert read("quarantine", bad) == [("2024-03-07", "dxg", "", "empty"), ("2024-03-07", "dxg", "broken|line", "field_count:2")]
    at_count = StructType([*day, StructField("dma_code", StringType())])
    assert read("jobs_at_count", at_count) == [("2024-03-07", "dxg", "514")]

    write(root, "2024-03-08/dxg/storage2/part-0", event("n4", 7))
    assert ranks(jobs.memory_reports_from_files(spark, root, out, "2024-03-08")) == [("2024-03-08", "dxg", 1, "n4", 7.0)]
    schema = jobs.published_report(spark, out, "memory_ranking", StructType([*day, StructField("rank", LongType()), StructField("node", StringType())]))
    assert sorted((str(r.load_date), r.rank, r.node) for r in schema.collect()) == [
        ("2024-03-07", 1, "n1"), ("2024-03-07", 1, "n2"), ("2024-03-07", 2, "n1"), ("2024-03-08", 1, "n4")]


def test_runtime_reports_of_dates_that_lack_files(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    app = lambda i: json.dumps({"id": f"application_1_{i}", "name": "n", "startedTime": 0, "finishedTime": 61000})
    write(root, "apps/2024-03-07/a.json", app(1), "{broken")
    write(root, "apps/2024-03-08/a.json", app(2))
    for day, taken in (("2024-03-07", 5), ("2024-03-09", 6)):
        for name in ("extraction", "market"):
            write(root, f"{name}/{day}/t.csv", f'c,"A, B",514,{day},s,e,{taken}')
        write(root, f"stations/{day}/t.csv", f"c,A,514,{day},st,s,e,{taken}", f"c,A,514,{day},st2,s,e,{taken}", "too,short")
    folders = [f"{root}/{name}" for name in ("apps", "extraction", "market", "stations")]
    run = lambda *folders, **options: sorted((str(r[0]), *r[1:]) for r in jobs.runtime_reports_from_files(spark, *folders, out, **options).collect())
    assert run(*folders) == [("2024-03-07", "514", 5, 5, 2, 10), ("2024-03-09", "514", 6, 6, 2, 12)]
    day = StructField("load_date", DateType())
    read = lambda name, *columns: sorted(tuple(map(str, r)) for r in jobs.published_report(
        spark, out, name, StructType([day, *(StructField(c, StringType()) for c in columns)])).collect())
    assert read("app_summary", "id", "duration") == [("2024-03-07", "application_1_1", "1 mins 1 sec"), ("2024-03-08", "application_1_2", "1 mins 1 sec")]
    assert read("quarantine", "reason") == [("2024-03-07", "field_count:2"), ("2024-03-07", "invalid_json"), ("2024-03-09", "field_count:2")]

    assert run(*folders[:2], f"{root}/missing", folders[3], run_date="2024-03-09") == []
    assert read("stage_timings", "market_code") == [("2024-03-07", "514")]
    assert len(read("app_summary", "id")) == 2
