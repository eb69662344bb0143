"""Whole-table positions without funnelling rows through one task.

A window with no partition key (``row_number() over (order by ...)``) moves
every row into a single task.  :func:`with_global_position` sorts with a range
shuffle instead, so each task sorts one slice of the order, and then adds to
each row the number of rows in the slices before it.  That count table has
one row per shuffle partition, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yarnlens.session import shared_dir


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row) for positions to be
    deterministic.  The sorted slices are checkpointed to the shared checkpoint folder, so the counts and the rows come from the same
    materialised partitions even if executors are lost.  The result keeps the
    sorted order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.min("_row").alias("_first"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", "_first",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    positioned = ranged.join(F.broadcast(offsets), "_slice")
    return (positioned
            .withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long"))
            .drop("_slice", "_row", "_first", "_before"))


def join_back(df: DataFrame, per_key: DataFrame, keys: Sequence[str],
              how: str = "inner") -> DataFrame:
    """Join a per-key aggregate of ``df`` back onto ``df``, NULL keys matching NULL keys.

    The aggregate's key columns are renamed first, so the join is never an
    ambiguous self-join.  With adaptive execution, a hot key's partition of
    ``df`` is split across tasks (skew join) instead of landing on one.
    """
    renamed = per_key.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                             *[c for c in per_key.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"_key_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"_key_{i}" for i in range(len(keys))])
