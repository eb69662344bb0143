"""The bucketed keyed table that streams upsert into."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import same_rows
from yarnlens.streaming.tables import KeyedTable


def test_upserts_rewrite_only_touched_buckets_and_replays_count_once(spark, scratch):
    table = KeyedTable(spark, scratch, ["k"], (F.col("k") / 10).cast("int"))
    first = spark.createDataFrame([(i, "a") for i in range(30)], "k int, v string")
    table.replace_rows(first, 0)
    second = spark.createDataFrame([(5, "b"), (7, "b"), (8, None)], "k int, v string")
    table.replace_rows(second, 1)
    table.replace_rows(second, 1)
    buckets = [n for n in os.listdir(f"{scratch}/version=1") if n.startswith("_bucket=")]
    assert buckets == ["_bucket=0"]
    want = spark.createDataFrame([(i, "b" if i in (5, 7) else (None if i == 8 else "a"))
                                  for i in range(30)], "k int, v string")
    assert same_rows(table.read(), want)
    assert same_rows(table.read(before=1), first)


def test_each_span_of_versions_starts_with_the_whole_table(spark, scratch):
    table = KeyedTable(spark, scratch, ["k"], F.col("k"))
    for batch in (0, 1, table.SPAN + 2, table.SPAN + 3):
        table.replace_rows(spark.createDataFrame([(batch, "a")], "k int, v string"), batch)
    assert table._versions() == [table.SPAN + 2, table.SPAN + 3]
    assert sorted(r.k for r in table.read().collect()) == [0, 1, table.SPAN + 2, table.SPAN + 3]


def test_a_version_has_few_files_however_many_tasks_hold_its_rows(spark, scratch):
    """Every task holds rows of every bucket, yet a bucket isn't written once per task."""
    table = KeyedTable(spark, f"{scratch}/state", ["id"], F.col("id") % 5)
    rows = spark.range(400).repartition(16)
    table.replace_rows(rows, 0)
    assert len(table.read().inputFiles()) == 5
    assert table.read().count() == 400
