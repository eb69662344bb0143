"""Properties of the extraction and sequence operators on generated logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yarnlens.operators import extract, sequences

PATH = "/logs/2024-03-07/dxg/DXG_1_501_7_2024-03-06_application_1700000000000_0001.log"

# Made-up log lines of the shapes the extractor knows, plus noise.
HEADER = "Container: container_1700000000000_0001_01_{n:06d} on h{n}.example.test_8041"
ADDED = ("24/03/05 10:00:{s:02d} INFO storage.BlockManagerInfo: Added rdd_{n}_0 in memory on "
         "h{n}.example.test:4001 (size: {n}.5 KB, free: 1.0 GB)")
REMOVED = ("24/03/05 10:00:{s:02d} INFO storage.BlockManagerInfo: Removed rdd_{n}_0 on "
           "h{n}.example.test:4001 in memory (size: {n}.5 KB, free: 1.0 GB)")
ESTIMATE = ("24/03/05 10:00:{s:02d} INFO memory.MemoryStore: Block rdd_{n}_0 stored as values "
            "in memory (estimated size {n}.0 B, free 2.0 GB)")
NOISE = ["", "LogType:stderr", "24/03/05 10:00:00 WARN x.Y: nothing", "\tat a.b(C.java:1)"]

line = st.one_of(
    st.builds(lambda n: HEADER.format(n=n), st.integers(1, 9)),
    st.builds(lambda n, s: ADDED.format(n=n, s=s), st.integers(1, 9), st.integers(0, 59)),
    st.builds(lambda n, s: REMOVED.format(n=n, s=s), st.integers(1, 9), st.integers(0, 59)),
    st.builds(lambda n, s: ESTIMATE.format(n=n, s=s), st.integers(1, 9), st.integers(0, 59)),
    st.sampled_from(NOISE),
)

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _events(spark, lines, partitions=1):
    files = spark.createDataFrame([(PATH, "\n".join(lines))], "path string, content string")
    return extract.block_events(files.repartition(partitions))


def _strip_seq(rows):
    return sorted((tuple(v for k, v in r.asDict().items() if k != "seq") for r in rows),
                  key=repr)


@SETTINGS
@given(st.lists(line, max_size=40), st.integers(0, 40), st.integers(1, 3))
def test_noise_lines_change_only_seq(spark, lines, at, extra):
    at = min(at, len(lines))
    noisy = lines[:at] + ["noise"] * extra + lines[at:]
    before = _events(spark, lines).collect()
    after = _events(spark, noisy).collect()
    assert _strip_seq(before) == _strip_seq(after)
    shifted = sorted(r.seq + (extra if r.seq > at else 0) for r in before)
    assert shifted == sorted(r.seq for r in after)


@SETTINGS
@given(st.lists(line, max_size=40))
def test_partition_count_does_not_change_results(spark, lines):
    one = _events(spark, lines, 1).collect()
    many = _events(spark, lines, 4).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))


@SETTINGS
@given(st.lists(st.sampled_from(["Added", "Removed", None]), max_size=60))
def test_run_lengths_add_up(spark, actions):
    df = spark.createDataFrame([("k", i, a) for i, a in enumerate(actions)],
                               "key string, pos long, action string")
    runs = sequences.label_runs(df, "action", ["key"], ["pos"])
    lengths = sequences.run_lengths(runs, "action", ["key"], ["pos"])
    total = lengths.agg(F.sum("length")).first()[0] or 0
    assert total == len(actions)
    assert lengths.count() == len([a for i, a in enumerate(actions)
                                   if i == 0 or a != actions[i - 1]])
