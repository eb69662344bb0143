"""Block and container lifecycles: how long blocks were held, running memory
balances, cached RDDs and activity sessions.

These follow events in time order within a key (an endpoint's block, an
endpoint, an RDD, a container).  All of them use sliced scans, so a busy endpoint or
container is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.scans import keyed_next, keyed_previous, keyed_running_sum, keyed_segments
from yarnlens.session import shared_dir

ENDPOINT_KEY = ["cluster_id", "app_id", "node", "port"]
TIME_ORDER = ["log_ts", "seq", "path", "line_no"]


def _time_order():
    return [F.col(c).asc_nulls_first() for c in TIME_ORDER]


def block_lifetimes(storage: DataFrame) -> DataFrame:
    """Each ``Added`` event paired with the release that directly follows it on the same
    endpoint and block, and the whole seconds the block was held.

    If the next event of the block on that endpoint is not ``Removed`` (or there
    is none), ``removed_ts`` and ``held_seconds`` are NULL.  The next event comes
    from a sliced scan (:func:`yarnlens.functions.scans.keyed_next`).
    """
    key = ENDPOINT_KEY + ["block_id"]
    rows = storage.select("path", "line_no", *key, "log_ts", "seq", "action", "size_in_bytes")
    paired = keyed_next(rows, key, TIME_ORDER, ["action", "log_ts"], "_next") \
        .where(F.col("action") == "Added")
    released = F.coalesce(F.col("_next.action") == "Removed", F.lit(False))
    removed_ts = F.when(released, F.col("_next.log_ts"))
    held = F.when(released, F.unix_seconds(removed_ts) - F.unix_seconds(F.col("log_ts")))
    return paired.select("path", "line_no", "cluster_id", "app_id", "node", "port", "block_id",
                         F.col("log_ts").alias("added_ts"), removed_ts.alias("removed_ts"),
                         held.alias("held_seconds"), "size_in_bytes")


def endpoint_memory_balance(storage: DataFrame) -> DataFrame:
    """Per endpoint, the running sum of bytes added minus bytes removed, in time order.

    The running sum is a sliced scan
    (:func:`yarnlens.functions.scans.keyed_running_sum`), so an endpoint that
    carries most of the traffic is still spread over many tasks.
    """
    size = F.coalesce("size_in_bytes", F.lit(0.0))
    signed = (F.when(F.col("action") == "Added", size)
              .when(F.col("action") == "Removed", -size)
              .otherwise(F.lit(0.0)))
    rows = storage.select("path", "line_no", *ENDPOINT_KEY, "log_ts", "seq", "action",
                          "size_in_bytes")
    balanced = keyed_running_sum(rows, ENDPOINT_KEY, TIME_ORDER, signed, "net_bytes")
    return balanced.select("path", "line_no", *ENDPOINT_KEY, "log_ts", "net_bytes")


def container_activity_sessions(enriched: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each container's activity split into sessions separated by quiet gaps.

    A new session starts at a container's first event and wherever the gap to
    the previous event exceeds ``gap_seconds``.  Session numbers come from a
    sliced scan (:func:`yarnlens.functions.scans.keyed_segments`), and the
    sessions are then a partial aggregate, so a container with most of the
    events is still spread over many tasks.
    """
    key = ["cluster_id", "app_id", "container_id"]
    timed = (enriched.where(F.col("log_ts").isNotNull() & F.col("container_id").isNotNull())
             .select(*key, "log_ts", "path", "line_no"))

    def quiet_before(previous, current):
        gap = F.unix_micros(current["log_ts"]) - F.unix_micros(previous["log_ts"])
        return previous.isNull() | (gap > F.lit(int(gap_seconds) * 1_000_000))

    numbered = keyed_segments(timed, key, ["log_ts", "path", "line_no"], ["log_ts"],
                              quiet_before, "session_no")
    return (numbered.groupBy(*key, "session_no")
            .agg(F.min("log_ts").alias("start_ts"), F.max("log_ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("events")))


def rdd_storage_report(storage: DataFrame) -> DataFrame:
    """What each application kept cached, per RDD: partitions, partitions cached again after a
    removal, the most bytes held at once, and the blocks still held at the end.

    An ``Added`` event sets the size that its endpoint holds of the block, in place of any
    size before it; ``Removed`` ends that.  So each event changes the RDD's total by the
    difference to what the endpoint held, and the peak is the largest running total of the
    differences.  Everything else needs no order beyond first and last events, which are plain
    aggregates.  Rows without a time are left out; a missing size counts as nothing.
    """
    shared_dir(storage.sparkSession)
    app = ["cluster_id", "app_id"]
    shape = r"^rdd_([0-9]+)_([0-9]+)\z"
    rows = storage.where(F.col("log_ts").isNotNull() & F.col("block_id").rlike(shape)).select(
        *app, F.regexp_extract("block_id", shape, 1).alias("rdd_id"), F.regexp_extract("block_id", shape, 2).alias("part"),
        "node", "port", "action", *TIME_ORDER,
        F.when(F.col("action") == "Added", F.coalesce("size_in_bytes", F.lit(0.0))).otherwise(0.0).alias("held"))
    changes = rows.where(F.col("action").isin("Added", "Removed"))
    before = keyed_previous(changes, [*app, "node", "port", "rdd_id", "part"], TIME_ORDER, ["held"], "_before")
    change = F.col("held") - F.coalesce("_before.held", F.lit(0.0))
    steps = before.withColumn("change", change).drop("_before", "held").checkpoint()

    place, added, removed = F.struct(*TIME_ORDER), F.col("action") == "Added", F.col("action") == "Removed"
    rdd = [*app, "rdd_id"]
    totals = keyed_running_sum(steps, rdd, TIME_ORDER, F.col("change"), "total").groupBy(*rdd).agg(F.max("total").alias("peak_bytes"))
    parts = steps.groupBy(*rdd, "part").agg(
        F.max(F.when(added, place)).alias("last_added"), F.min(F.when(removed, place)).alias("first_removed"))
    partitions = parts.groupBy(*rdd).agg(
        F.count("last_added").alias("partitions"), F.count_if(F.col("last_added") > F.col("first_removed")).alias("recached"))
    held = (steps.groupBy(*rdd, "part", "node", "port").agg(F.max_by("action", place).alias("last"))
            .groupBy(*rdd).agg(F.count_if(F.col("last") == "Added").alias("held_blocks")))
    others = rows.select(*rdd).distinct()  # an RDD that was only named has a row too
    every = others
    for report in (totals, partitions, held):
        every = every.unionByName(report, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    return every.groupBy(*rdd).agg(count("partitions"), count("recached"), F.coalesce(F.max("peak_bytes"), F.lit(0.0)).alias("peak_bytes"),
                                   count("held_blocks"))
