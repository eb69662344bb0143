"""Reports that follow events in time, against plain loops over the same rows."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict

import pytest

from compare import data_dir, same_rows
from yarnlens.operators import extract, lifecycle, memory, restarts
from yarnlens.plans import catalog
from yarnlens.sources.container_events import read_container_events
from yarnlens.sources.text import read_table

NOTHING_FIRST = lambda v: (v is not None, v)


def rdd_replay(rows):
    """Apply every event in order to what each endpoint holds."""
    groups = defaultdict(list)
    for r in rows:
        named = re.fullmatch(r"rdd_([0-9]+)_([0-9]+)", r.block_id or "")
        if named and r.log_ts:
            groups[r.cluster_id, r.app_id, named[1]].append((r, named[2]))
    out = []
    for key, events in groups.items():
        events.sort(key=lambda e: tuple(map(NOTHING_FIRST, (e[0].log_ts, e[0].seq, e[0].path, e[0].line_no))))
        held, peak, added, removed, again = {}, 0.0, set(), set(), set()
        for r, part in events:
            if r.action == "Added":
                held[r.node, r.port, part] = r.size_in_bytes or 0.0
                added.add(part)
                if part in removed:
                    again.add(part)
            elif r.action == "Removed":
                held.pop((r.node, r.port, part), None)
                removed.add(part)
            peak = max(peak, sum(held.values()))
        out.append((*key, len(added), len(again), peak, len(held)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rdd_storage_equals_a_replay(spark, scale):
    storage = memory.of_kind(catalog._enriched(spark, data_dir(scale)))
    found = lifecycle.rdd_storage_report(storage)
    expected = rdd_replay(storage.collect())
    assert expected
    assert same_rows(found, spark.createDataFrame(expected, found.schema))


def test_rdd_storage_of_one_busy_application(spark):
    """Made-up events: one application has nearly all, sizes change in place, and one is missing."""
    rng = random.Random(2)
    rows = [("1", "7" if i % 20 else None, f"rdd_{rng.randrange(2)}_{rng.randrange(6)}", rng.choice(["n1", "n2", None]), 1,
             rng.choice(["Added", "Added", "Removed", "Moved"]), rng.choice([1.5, 20.0, None]), rng.choice([0, i // 4]), i, "p", i)
            for i in range(1500)] + [("1", "8", "rdd_1_1x", "n1", 1, "Added", 1.0, 1, 1, "p", 1), ("1", "9", "rdd_3_1", "n1", 1, "Moved", 1.0, 1, 1, "p", 1)]
    columns = "cluster_id string, app_id string, block_id string, node string, port int, action string, size_in_bytes double, at long, seq long, path string, line_no long"
    storage = spark.createDataFrame(rows, columns).selectExpr("*", "timestamp_seconds(at) log_ts")
    found = lifecycle.rdd_storage_report(storage)
    assert same_rows(found, spark.createDataFrame(rdd_replay(storage.collect()), found.schema))


def chains_by_loop(records):
    spans = {}
    for text in records:
        try:
            e = json.loads(text)
        except ValueError:
            continue
        if not isinstance(e, dict) or not all(isinstance(e.get(k), str) for k in ("application", "container", "node")) or type(e.get("time")) is not int:
            continue
        span = spans.setdefault((e["application"], e["node"].split(":")[0]), {}).setdefault(e["container"], [e["time"], e["time"], False])
        span[0], span[1] = min(span[0], e["time"]), max(span[1], e["time"])
        span[2] |= e.get("event") == "FINISHED" and type(e.get("exitStatus")) is int and e["exitStatus"] != 0
    out = []
    for key, containers in spans.items():
        taken, back = set(), {}
        for name, (first, _, _) in sorted(containers.items(), key=lambda c: (c[1][0], c[0])):
            free = [(last, old) for old, (_, last, lost) in containers.items() if lost and last < first and old not in taken]
            if free:
                last, old = max(free)
                taken.add(old)
                back[name] = old
                start, steps = old, 1
                while start in back:
                    start, steps = back[start], steps + 1
                out.append((*key, name, old, last, first, first - last, start, steps))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restart_chains_equal_a_loop(spark, scale):
    records = read_table(spark, data_dir(scale), "container_events")
    found = restarts.restart_chains(read_container_events(records))
    expected = chains_by_loop([r.record for r in records.collect() if r.record is not None])
    assert expected
    assert same_rows(found, spark.createDataFrame(expected, found.schema))


def test_long_chains_and_ties(spark):
    """Made-up containers: one application loses hundreds in a row, many at the same moment, on two hosts."""
    rng = random.Random(1)
    records = ["[]", "{", '{"application": 3}']
    for i in range(900):
        at = i if i < 300 else rng.randrange(300)
        host = "h1:80" if i < 700 else "h2"
        for event, time in (("CREATED", at * 10), ("FINISHED", at * 10 + rng.choice([0, 5, 40]))):
            records.append(json.dumps({"application": "a", "container": f"c{i:04}", "node": host, "event": event, "time": time,
                                       "exitStatus": rng.choice([0, 1, -100, None]) if i >= 300 else 1}))
    rows = spark.createDataFrame([("p", r) for r in records], "path string, record string")
    found = restarts.restart_chains(read_container_events(rows))
    expected = chains_by_loop(records)
    assert max(row[-1] for row in expected) > 10
    assert same_rows(found, spark.createDataFrame(expected, found.schema))
    assert restarts.restart_chains(read_container_events(rows.limit(0))).count() == 0


LEVEL = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.,][0-9]+)? (INFO|WARN|ERROR|DEBUG|TRACE)")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_failure_diagnosis_equals_a_loop(spark, scale):
    root = data_dir(scale)
    lines = defaultdict(list)
    for r in catalog.lines_with_container(spark, root).collect():
        lines[r.source_file].append(r)
    logs = defaultdict(list)
    for r in catalog.log_job_metadata(spark, root).collect():
        logs[f"application_{r.cluster_id}_{r.app_id}"].append((r.load_date, r.source_file))
    expected = []
    for app in catalog.latest_app_state(spark, root).collect():
        if app.final_status not in ("FAILED", "KILLED"):
            continue
        row = [app.id, app.name, app.final_status]
        if app.id not in logs:
            expected.append((*row, *[None] * 6))
            continue
        path = min(logs[app.id])[1]
        log = sorted(lines[path], key=lambda r: r.seq)
        errors = [r for r in log if (m := LEVEL.match(r.line)) and m[1] == "ERROR"]
        if not errors:
            expected.append((*row, path, 0, *[None] * 4))
            continue
        first, cause = min(errors, key=lambda r: (r.line[:17], r.seq)), None
        for r in log:
            if r.seq > first.seq:
                if LEVEL.match(r.line) or "Container:" in r.line:
                    break
                if r.line.startswith("Caused by: "):
                    cause = r.line.removeprefix("Caused by: ")
        expected.append((*row, path, len(errors), first.seq, first.line, first.container_id, cause))
    found = catalog.failed_app_diagnosis(spark, root)
    assert expected
    assert same_rows(found, spark.createDataFrame(expected, found.schema))


def test_first_error_of_a_log(spark):
    """Invented logs: containers out of time order, traces with several causes, no cause, no error, and CRLF."""
    stamp = lambda clock, rest: f"24/03/07 10:00:{clock} {rest}"
    header = "Container: container_1_{} on h{}.x_80"
    logs = {
        "1": [stamp("01", "ERROR early: no container"), header.format(1, 1), stamp("09", "ERROR late"), "Caused by: wrong",
              header.format(2, 2), stamp("00", "INFO fine"), stamp("00", "ERROR first"), "\tat a.b(C:1)", "Caused by: outer", "Caused by: inner: it\r",
              "... 3 more", stamp("05", "WARN then"), "Caused by: not this"],
        "2": [stamp("01", "ERROR alone"), "Caused by ", "x Caused by: no", "Container: truncated", "Caused by: after a header"],
        "3": [stamp("01", "INFO ERROR is only a word"), "Caused by: x"],
    }
    files = spark.createDataFrame([(f"/2024-03-07/dxg/DXG_1_514_s_2024-03-07_application_1_{i}.log", "\n".join(text) + "\n")
                                   for i, text in logs.items()], "path string, content string")
    found = {r.source_file[-5]: tuple(r)[1:] for r in extract.log_errors(files).collect()}
    assert found == {"1": (3, 7, stamp("00", "ERROR first"), "1_2", "inner: it"), "2": (1, 1, stamp("01", "ERROR alone"), None, None)}
