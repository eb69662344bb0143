"""Memory reports over a range of days that are put together from what is stored of each day.

Of every load date two small tables are kept: totals per job group, and the endpoints and
containers that the group used.  Totals add up over any days.  For distinct counts a
member enters the count on a day that it is seen, and leaves when the range has passed
that day or when it is seen again, so each range counts it once and no day is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["job_type", "sscm", "dma_code"]


def daily_totals(storage: DataFrame) -> DataFrame:
    """Events and bytes per load date and job group."""
    return storage.groupBy("load_date", *GROUP).agg(F.count(F.lit(1)).alias("events"), F.sum("size_in_bytes").alias("size_bytes"))


def daily_members(storage: DataFrame) -> DataFrame:
    """The distinct endpoints (with host and port) and containers of each load date and job group."""
    endpoint = F.when(F.col("node").isNotNull() & F.col("port").isNotNull(), F.struct(F.lit("endpoints").alias("kind"), F.col("node").alias("name"), "port"))
    container = F.when(F.col("container_id").isNotNull(), F.struct(
        F.lit("containers").alias("kind"), F.col("container_id").alias("name"), F.lit(None).cast("int").alias("port")))
    members = storage.select("load_date", *GROUP, F.explode(F.array_compact(F.array(endpoint, container))).alias("member"))
    return members.select("load_date", *GROUP, "member.*").distinct()


def _day(date: str = "load_date") -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def over_days(totals: DataFrame, members: DataFrame, ranges: Sequence[int] = (7, 28)) -> DataFrame:
    """For each load date and job group with events, the events, bytes, endpoints and containers of the last days.

    ``ranges`` names the numbers of days, that date included; columns end in ``_7d`` and so on.  Missing sizes are
    skipped; a sum without any is NULL.
    """
    rows = totals.select("*", _day().alias("day"))
    seen = members.select("*", _day().alias("day"))
    again = F.lead("day").over(Window.partitionBy(*GROUP, "kind", "name", "port").orderBy("day"))
    stays = seen.withColumn("again", again)
    steps = rows.select(*GROUP, "day", F.lit(True).alias("own"), "load_date", "events", "size_bytes")
    names = []
    for days in ranges:
        until = F.least(F.col("day") + days, F.coalesce("again", F.col("day") + days))
        for kind in ("endpoints", "containers"):
            names.append(f"{kind}_{days}d")
            change = stays.where(F.col("kind") == kind).select(
                *GROUP, F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(until.alias("day"), F.lit(-1).alias("n")))).alias("x"))
            change = change.groupBy(*GROUP, "x.day").agg(F.sum("x.n").alias(names[-1])).withColumn("own", F.lit(False))
            steps = steps.unionByName(change, allowMissingColumns=True)
    by_day = Window.partitionBy(*GROUP).orderBy("day")
    columns = []
    for days in ranges:
        last = by_day.rangeBetween(1 - days, 0)
        columns += [F.sum("events").over(last).alias(f"events_{days}d"), F.sum("size_bytes").over(last).alias(f"size_bytes_{days}d")]
        columns += [F.coalesce(F.sum(f"{kind}_{days}d").over(by_day), F.lit(0)).alias(f"{kind}_{days}d") for kind in ("endpoints", "containers")]
    return steps.select("load_date", *GROUP, "own", *columns).where("own").drop("own")
