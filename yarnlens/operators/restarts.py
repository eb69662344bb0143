"""Containers that were lost, and the ones that took their place.

On each host an application's lost containers wait for a successor, and each new
container takes the one lost last.  So losses and starts in time order match
like opening and closing brackets, and the partner of a start is the loss before it
at the same depth.  Depths are running totals, which sliced scans work out
without gathering an application's containers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.scans import keyed_previous, keyed_running, keyed_running_sum
from yarnlens.session import shared_dir

KEY = ["application", "host"]


def container_spans(events: DataFrame) -> DataFrame:
    """Each container's first and last event, and whether it was lost (ended with an exit status other than 0)."""
    lost = F.coalesce((F.col("event") == "FINISHED") & (F.col("exit_status") != 0), F.lit(False))
    return events.groupBy(*KEY, "container").agg(
        F.min("time").alias("first_ms"), F.max("time").alias("last_ms"), F.bool_or(lost).alias("lost"))


def replacements(spans: DataFrame) -> DataFrame:
    """``application, host, container, replaced, old_last_ms, new_first_ms`` of containers that took a lost one's place.

    Containers come by first event, then name.  Each takes the lost container that ended last before
    it began (of several, the last by name) and that none has taken yet.
    """
    shared_dir(spans.sparkSession)
    order = ["at", "ends", "container"]  # at one moment, containers begin before others end
    begins = spans.select(*KEY, F.col("first_ms").alias("at"), F.lit(1).alias("ends"), "container", F.lit(-1).alias("step"))
    ends = spans.where("lost").select(*KEY, F.col("last_ms").alias("at"), F.lit(2).alias("ends"), "container", F.lit(1).alias("step"))
    balance = keyed_running_sum(begins.unionAll(ends), KEY, order, F.col("step"), "balance").checkpoint()
    # Every start that finds nobody waiting lowers the ground that depths are counted from.
    grounded = keyed_running(balance, KEY, order, F.least("balance", F.lit(0)), "ground", F.min).checkpoint()
    depth = F.col("balance") - F.col("ground") + F.when(F.col("step") < 0, 1).otherwise(0)
    paired = keyed_previous(grounded.withColumn("depth", depth), [*KEY, "depth"], order, ["at", "container", "step"], "before")
    return paired.where("step < 0 and before.step > 0").select(
        *KEY, "container", F.col("before.container").alias("replaced"), F.col("before.at").alias("old_last_ms"),
        F.col("at").alias("new_first_ms"))


def restart_chains(events: DataFrame) -> DataFrame:
    """Every container that took a lost one's place on its host, the gap between them, and its chain.

    ``chain_start`` is the first container of the chain of replacements and ``restart_no`` how many
    steps lead back to it.  Each round of joins doubles the steps that a link spans, so a chain of a
    thousand restarts takes ten rounds.  Links are written between rounds.
    """
    found = replacements(container_spans(events)).checkpoint()
    links = found.select(*KEY, "container", F.col("replaced").alias("back"), F.lit(1).cast("long").alias("steps"))
    done = None
    while True:
        further = links.select(*KEY, F.col("container").alias("back"), F.col("back").alias("further"), F.col("steps").alias("more"))
        joined = links.join(further, [*KEY, "back"], "left").select(
            *KEY, "container", F.coalesce("further", "back").alias("back"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()
        total = joined.agg(F.sum("steps")).first()[0]
        if total == done:
            break
        links, done = joined, total
    return found.join(links, [*KEY, "container"]).select(
        *KEY, "container", "replaced", "old_last_ms", "new_first_ms",
        (F.col("new_first_ms") - F.col("old_last_ms")).alias("gap_ms"), F.col("back").alias("chain_start"),
        F.col("steps").alias("restart_no"))
