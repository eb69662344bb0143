"""Ordered scans per key that stay balanced when one key holds most of the rows.

A window partitioned by key sends every row of a key to one task, so a key
holding a third of the data becomes a third of the job in one task.  These
scans cut the table's order ``(key, order)`` into slices instead:

1. a bounded sample of the rows gives the slices' bounds, once; the bounds are then
   constants of the plan, so a row's slice never changes, also if a task is run again;
2. a per-chunk summary (one row per key and slice, combined before it is shuffled)
   is scanned per key and tells each chunk what the chunks before it leave behind;
3. that one row is put in front of its chunk, and each chunk is scanned on its own.

Rows are shuffled once, by key and slice, and never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import WindowSpec

#: Sampled rows for each slice; more make the slices more even.
SAMPLED = 20

_ALL_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            slices: int | None) -> DataFrame:
    """``df`` with ``_slice``, which grows along the order of keys and rows.

    The sample holds the rows whose hashes are smallest, so it is the same each time.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct(*[F.col(c) for c in [*keys, *order]])
    picked = df.select(place.alias("place")).orderBy(F.xxhash64("place")).limit(SAMPLED * n)
    every = F.filter(F.array_sort(F.collect_list("place")), lambda _, i: i % SAMPLED == SAMPLED - 1)
    bounds = picked.agg(every.alias("bounds"))
    kind = bounds.schema["bounds"].dataType
    constant = F.from_json(F.lit(bounds.select(F.to_json("bounds")).first()[0]), ArrayType(kind.elementType))
    steps = [1 << k for k in reversed(range(n.bit_length()))]
    # The row's place is part of what goes from step to step, so that it is worked out once.
    found = F.aggregate(
        F.array(*map(F.lit, steps)), F.struct(place.alias("place"), F.lit(0).alias("at")),
        lambda found, step: F.struct(found["place"].alias("place"), F.when(
            F.try_element_at(constant, found["at"] + step) <= found["place"], found["at"] + step).otherwise(found["at"]).alias("at")),
        lambda found: found["at"])
    return df.withColumn("_slice", found)


def _scan(rows: DataFrame, carried: DataFrame, keys: Sequence[str], order: Sequence[str],
          scan: Callable[[DataFrame, WindowSpec], DataFrame], last: bool = False) -> DataFrame:
    """What ``scan`` adds to ``rows`` with a window over each chunk and its row of ``carried``.

    The carried row comes first in its chunk, or last.
    """
    both = rows.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    place = F.col("_own").desc() if last else F.col("_own").asc()
    window = Window.partitionBy(*keys, "_slice").orderBy(place, *[F.col(c).asc_nulls_first() for c in order])
    return scan(both, window).where("_own").drop("_own", "_slice")


def keyed_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str,
                  how: Callable[[str], Column] = F.sum, slices: int | None = None) -> DataFrame:
    """Add ``name``: ``how`` (a sum, a minimum or a maximum) of ``value`` over the rows of the key up to each row.

    NULL values are skipped, and the result is NULL until the first other one.  ``order``
    must be a total order within each key.
    """
    sliced = _sliced(df.withColumn("_v", value), keys, order, slices)
    totals = sliced.groupBy(*keys, "_slice").agg(how("_v").alias("_v"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_ALL_BEFORE)
    carried = totals.withColumn("_v", how("_v").over(before))
    return _scan(sliced, carried, keys, order, lambda both, w: both.withColumn(
        name, how("_v").over(w.rowsBetween(*_UP_TO_HERE)))).drop("_v")


def keyed_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                      name: str, slices: int | None = None) -> DataFrame:
    """:func:`keyed_running` with a sum."""
    return keyed_running(df, keys, order, value, name, F.sum, slices)


def keyed_segments(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str], starts: Callable[[Column, Column], Column],
                   name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based number of the segment each row belongs to, per key.

    ``starts(previous, current)`` says whether a row opens a new segment; both
    are structs of the ``carry`` columns, ``previous`` of the row before in
    ``order`` (NULL at a key's first row, which must start a segment).
    ``order`` must be a total order within each key.
    """
    sliced = _sliced(df, keys, order, slices).withColumn("_now", F.struct(*carry))
    begins = lambda previous: F.when(starts(previous, F.col("_now")), 1).otherwise(0)
    chunk = Window.partitionBy(*keys, "_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    previous = F.lag("_now").over(chunk)
    place = F.struct(*order)
    chunks = (sliced.withColumn("_inner", F.when(previous.isNotNull(), begins(previous)))
              .groupBy(*keys, "_slice")
              .agg(F.min_by("_now", place).alias("_now"), F.max_by("_now", place).alias("_last"), F.sum("_inner").alias("_inner")))
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    opened = chunks.withColumn("_before", F.lag("_last").over(by_slice))
    begun = begins(F.col("_before")) + F.coalesce("_inner", F.lit(0))
    carried = (opened.withColumn("_number", F.sum(begun).over(by_slice.rowsBetween(*_ALL_BEFORE)))
               .where("_number is not null").select(*keys, "_slice", "_number", F.col("_before").alias("_now")))

    def number(both: DataFrame, w) -> DataFrame:
        begin = F.when(F.col("_own"), begins(F.lag("_now").over(w))).otherwise(F.col("_number"))
        return both.withColumn("_begin", begin).withColumn(name, F.sum("_begin").over(w.rowsBetween(*_UP_TO_HERE)).cast("long"))

    return _scan(sliced, carried, keys, order, number).drop("_now", "_number", "_begin")


def keyed_run_ids(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  name: str = "run_id", slices: int | None = None) -> DataFrame:
    """Add ``name``: 1 at each key's first row, plus one wherever ``value`` changes.

    Values compare with NULL equal to NULL.  ``order`` must be a total order
    within each key.
    """
    def changes(previous: Column, current: Column) -> Column:
        return previous.isNull() | ~previous[value].eqNullSafe(current[value])

    return keyed_segments(df, keys, order, [value], changes, name, slices)


def keyed_fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row of its key.

    A struct value whose fields are all NULL is not NULL, so it is carried
    forward like any other value.  ``order`` must be a total order within
    each key.
    """
    sliced = _sliced(df, keys, order, slices)
    filled = F.when(F.col(value).isNotNull(), F.struct(*order))
    chunks = sliced.groupBy(*keys, "_slice").agg(F.max_by(value, filled).alias(value))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_ALL_BEFORE)
    carried = chunks.withColumn(value, F.last(value, ignorenulls=True).over(before))
    return _scan(sliced, carried, keys, order, lambda both, w: both.withColumn(
        name, F.last(value, ignorenulls=True).over(w.rowsBetween(*_UP_TO_HERE))))


def keyed_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
               name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: a struct of the ``carry`` columns of the next row of the key in
    ``order`` (NULL at a key's last row).  ``order`` must be a total order within
    each key."""
    sliced = _sliced(df, keys, order, slices).withColumn("_now", F.struct(*carry))
    chunks = sliced.groupBy(*keys, "_slice").agg(F.min_by("_now", F.struct(*order)).alias("_now"))
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    carried = chunks.withColumn("_now", F.lead("_now").over(by_slice))
    return _scan(sliced, carried, keys, order, lambda both, w: both.withColumn(
        name, F.lead("_now").over(w)), last=True).drop("_now")


def keyed_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   name: str, slices: int | None = None) -> DataFrame:
    """:func:`keyed_next` for the row before (NULL at a key's first row)."""
    sliced = _sliced(df, keys, order, slices).withColumn("_now", F.struct(*carry))
    chunks = sliced.groupBy(*keys, "_slice").agg(F.max_by("_now", F.struct(*order)).alias("_now"))
    carried = chunks.withColumn("_now", F.lag("_now").over(Window.partitionBy(*keys).orderBy("_slice")))
    return _scan(sliced, carried, keys, order, lambda both, w: both.withColumn(name, F.lag("_now").over(w))).drop("_now")
