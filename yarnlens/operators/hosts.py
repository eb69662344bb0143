"""Executor host pools: hosts linked by serving the same applications.

Two hosts are linked when both appear as an endpoint node of one
application.  Linking every host of an application to its smallest one gives
the same pools with one link per host and application, and the pools are the
connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.components import connected_components


def host_groups(storage: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the smallest node name (text order) in its pool.

    ``storage`` is block events with ``node``, ``cluster_id`` and ``app_id``;
    rows missing any of them are ignored.  Even a long chain of applications
    takes few rounds.
    """
    app = ["cluster_id", "app_id"]
    served = storage.select("node", *app).dropna().distinct()
    least = served.groupBy(*app).agg(F.min("node").alias("least"))
    found = connected_components(served.join(least, app), "node", "least")
    return found.select(F.col("id").alias("node"), F.col("component").alias("group_id"))
