"""Connected groups of a graph, by star operations that shorten every path.

Each round first links all larger neighbours of a node to its smallest one, then
does the same for the smaller neighbours.  Paths shrink by more than half, so
even a long chain needs few rounds.  All steps are joins and aggregations with
partial results, and a node with very many links is only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.session import shared_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id, component`` of every linked node; a component is named by its smallest node.

    Direction, repeats and links of a node to itself don't matter; links with a null
    end are skipped.  Each round is checkpointed, so lost executors cost no
    more than the running round.
    """
    shared_dir(links.sparkSession)
    ends = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = ends.where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    alone = edges.where("u = v").select("u", "v")
    edges = edges.where("u <> v")
    before = None
    while (now := _print(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionAll(least).distinct().checkpoint()
    roots = edges.select(F.col("v").alias("u"), "v")
    return edges.unionAll(roots).unionAll(alone).groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))


def _print(edges: DataFrame) -> tuple:
    """Tells one set of edges from another."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first())
