"""Physical plans: pruning, partial limits and top-k sorts where the reports rely on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir
from yarnlens.operators import memory
from yarnlens.plans import catalog, jobs
from yarnlens.sources.block_events import read_block_events, read_stored_block_events
from yarnlens.sources.text import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_blocks_limit_each_task_before_the_shuffle(spark):
    plan = _plan(catalog.top_blocks_per_app(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_ranking_top_is_a_top_k_sort(spark):
    plan = _plan(catalog.memory_ranking_top(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_stored_events_prune_partitions_and_columns(spark, scratch):
    events = read_block_events(read_table(spark, data_dir("sf0.01"), "event_lines"))
    jobs.store_block_events(events, scratch)
    chosen = read_stored_block_events(spark, scratch).where(
        (F.col("family") == "dxg") & (F.col("kind") == "storage")
        & (F.col("load_date") == F.lit("2023-10-12").cast("date")))
    plan = _plan(memory.endpoints_per_job(chosen))
    assert "PartitionFilters: [isnotnull(family" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<job_type:string,dma_code:string,sscm:string,node:string,port:int>" in scan


def test_reports_have_no_python_nodes(spark):
    root = data_dir("sf0.01")
    for name in ("block_events", "memory_ranking", "latest_app_state", "stage_timings",
                 "ordered_concat", "dot_scores"):
        plan = _plan(getattr(catalog, name)(spark, root))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
