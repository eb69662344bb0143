"""Approximate aggregates for cheap reports at scale.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile
summaries) that Spark builds in each map task and merges after the shuffle,
so their cost per group is bounded no matter how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_endpoints_per_job(storage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct endpoints ``(node, port)`` per job type, sscm and market.

    ``rsd`` is the sketch's relative standard deviation.  Groups whose
    endpoints are all incomplete still appear, with 0.
    """
    pair = F.when(F.col("node").isNotNull() & F.col("port").isNotNull(),
                  F.struct("node", "port"))
    return (storage.groupBy("job_type", "sscm", "dma_code")
            .agg(F.approx_count_distinct(pair, rsd).cast("long").alias("endpoints_approx")))


def approx_block_size_quantiles(storage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of ``size_in_bytes`` per job type.

    Each estimate is a value of the group whose rank is within ``n / accuracy``
    of the exact rank.
    """
    sized = storage.where(F.col("size_in_bytes").isNotNull())
    q = F.percentile_approx("size_in_bytes", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("job_type").agg(q.alias("_q"))
            .select("job_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
