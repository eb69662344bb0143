"""Sliced scans against a plain sequential scan, with one key holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from yarnlens.functions.ordering import with_global_position
from yarnlens.functions.scans import keyed_next, keyed_run_ids, keyed_running_sum, keyed_segments


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        key = "hot" if i % 10 else rng.choice(["a", "b", None])
        value = rng.choice(["Added", "Removed", None, "Added"])
        amount = rng.choice([1.0, 2.5, None, -4.0])
        rows.append((key, rng.choice([None, i // 3]), i, value, amount))
    return rows


def _brute(rows):
    runs, sums = {}, {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        run, last, total = 0, object(), None
        for r in group:
            if r[3] != last:
                run += 1
            last = r[3]
            if r[4] is not None:
                total = (total or 0.0) + r[4]
            runs[r[2]] = run
            sums[r[2]] = total
    return runs, sums


def test_sliced_scans_match_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, line_no long, action string, amount double")
    runs, sums = _brute(rows)
    got = keyed_run_ids(df, ["key"], ["seq", "line_no"], "action", slices=7).collect()
    assert {r.line_no: r.run_id for r in got} == runs
    got = keyed_running_sum(df, ["key"], ["seq", "line_no"], F.col("amount"), "total",
                            slices=7).collect()
    assert {r.line_no: r.total for r in got} == sums


def test_global_position_is_a_dense_order(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "a long, b long")
    out = with_global_position(df, [F.col("a").desc(), F.col("b").asc()], "pos", partitions=5)
    got = [(r.a, r.b, r.pos) for r in out.collect()]
    want = sorted(((i % 13, i) for i in range(500)), key=lambda t: (-t[0], t[1]))
    assert [(a, b) for a, b, _ in got] == want
    assert [p for _, _, p in got] == list(range(1, 501))


def test_sliced_segments_match_sequential(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 7 else "cold", i, rng.choice([0, 1, 5, 400, 0, 2])) for i in range(1200)]
    df = spark.createDataFrame(rows, "key string, line_no long, step long") \
        .withColumn("t", F.sum("step").over(Window.partitionBy("key").orderBy("line_no")))

    def gap(previous, current):
        return previous.isNull() | (current["t"] - previous["t"] > 300)

    got = {r.line_no: r.segment for r in
           keyed_segments(df, ["key"], ["t", "line_no"], ["t"], gap, "segment", slices=6).collect()}
    want = {}
    for key in ("hot", "cold"):
        total, segment, last = 0, 0, None
        for k, line_no, step in rows:
            if k != key:
                continue
            total += step
            if last is None or total - last > 300:
                segment += 1
            last = total
            want[line_no] = segment
    assert got == want


def test_sliced_next_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, line_no long, action string, amount double")
    got = {r.line_no: (r.nxt.action, r.nxt.line_no) if r.nxt else None for r in
           keyed_next(df, ["key"], ["seq", "line_no"], ["action", "line_no"], "nxt",
                      slices=6).collect()}
    want = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for group in by_key.values():
        group.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        for a, b in zip(group, group[1:] + [None]):
            want[a[2]] = (b[3], b[2]) if b else None
    assert got == want
