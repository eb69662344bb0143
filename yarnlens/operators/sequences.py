"""Operators over each application's ordered sequence of events.

Events of one key (by default the application, ``cluster_id, app_id``; NULL
is its own value) are taken in ``seq`` order, then by record path and line,
NULLs first.  That order is total, so every result is deterministic.

* :func:`split_rows`, :func:`leading_span` and :func:`fold_by_key` need no
  ordered scan: they are a projection, or an aggregate joined back, so a hot
  application is combined in every map task before any shuffle.
* :func:`label_runs` needs each row's predecessor; it scans ordered slices of
  each key and carries the state across slices.
* :func:`ordered_concat` builds its strings in ordered chunks first, so a long
  sequence is never collected as one list of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.ordering import join_back
from yarnlens.functions.scans import keyed_run_ids

APP_KEY = ("cluster_id", "app_id")
EVENT_ORDER = ("seq", "path", "line_no")


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def added_predicate() -> Column:
    """``action = 'Added'``, with NULL counting as false."""
    return F.coalesce(F.col("action") == "Added", F.lit(False))


def split_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Every row once, with ``side`` ``match`` or ``rest``; a NULL predicate is false."""
    p = F.coalesce(predicate, F.lit(False))
    return df.withColumn("side", F.when(p, F.lit("match")).otherwise(F.lit("rest")))


def leading_span(df: DataFrame, predicate: Column, keys: Sequence[str] = APP_KEY,
                 order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """``in_span``: the predicate holds for the row and every earlier row of its key.

    Computed as "before the key's first failure": the first failure per key is
    a partial aggregate joined back, so no key is ever sorted in one task.
    """
    p = F.coalesce(predicate, F.lit(False))
    position = F.struct(*[F.col(c).isNotNull().alias(f"_has_{c}") for c in order[:1]],
                        *[F.col(c) for c in order])
    tagged = df.withColumn("_pos", position).withColumn("_ok", p)
    first_fail = (tagged.where(~F.col("_ok")).groupBy(*keys)
                  .agg(F.min("_pos").alias("_first_fail")))
    joined = join_back(tagged, first_fail, keys, "left")
    in_span = F.col("_ok") & (F.col("_first_fail").isNull() | (F.col("_pos") < F.col("_first_fail")))
    return joined.withColumn("in_span", in_span).drop("_pos", "_ok", "_first_fail")


def label_runs(df: DataFrame, value: str = "action", keys: Sequence[str] = APP_KEY,
               order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """``run_id``: 1 at a key's first row, plus one at every change of ``value``.

    Values compare exactly, and NULL equals NULL.  The scan is split into
    ordered slices, so one long application never lands in a single task
    (:func:`yarnlens.functions.scans.keyed_run_ids`).
    """
    return keyed_run_ids(df, list(keys), list(order), value, "run_id")


def run_lengths(runs: DataFrame, value: str = "action", keys: Sequence[str] = APP_KEY,
                order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """One row per run of :func:`label_runs`: its value, length and first and last ``seq``."""
    position = F.struct(*[F.col(c).isNotNull().alias(f"_has_{c}") for c in order[:1]],
                        *[F.col(c) for c in order])
    return (runs.withColumn("_pos", position)
            .groupBy(*keys, "run_id")
            .agg(F.first(value, ignorenulls=True).alias(value),
                 F.count(F.lit(1)).alias("length"),
                 F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
            .select(*keys, "run_id", value, "length",
                    F.col(f"_first.{order[0]}").alias(f"first_{order[0]}"),
                    F.col(f"_last.{order[0]}").alias(f"last_{order[0]}")))


def action_step() -> Column:
    """+1 for ``Added``, -1 for ``Removed``, 0 for anything else."""
    return (F.when(F.col("action") == "Added", F.lit(1))
            .when(F.col("action") == "Removed", F.lit(-1)).otherwise(F.lit(0)))


def fold_by_key(df: DataFrame, mapped: Column, probe: int = -1,
                keys: Sequence[str] = APP_KEY) -> DataFrame:
    """Per key: the sum and product of a mapped value, and whether ``probe`` occurs."""
    return (df.withColumn("_v", mapped).groupBy(*keys)
            .agg(F.sum("_v").cast("long").alias("total"),
                 F.product("_v").alias("product"),
                 F.coalesce(F.bool_or(F.col("_v") == probe), F.lit(False)).alias("has_probe")))


def ordered_concat(df: DataFrame, piece: Column, keys: Sequence[str] = APP_KEY,
                   order: Sequence[str] = EVENT_ORDER, chunk: int = 4096) -> DataFrame:
    """Per key, the pieces joined in order (``forward``) and that string reversed (``backward``).

    Rows are first combined into strings per key and ``chunk`` consecutive
    values of the leading order column, in parallel; only those chunk strings
    are then joined per key.
    """
    lead = order[0]
    bucket = F.floor(F.col(lead) / F.lit(chunk))
    position = F.struct(*[F.col(c) for c in order], piece.alias("_piece"))
    chunks = (df.select(*keys, bucket.alias("_bucket"), position.alias("_p"))
              .groupBy(*keys, "_bucket")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("_p")),
                                            lambda x: x["_piece"]), "").alias("_text")))
    whole = (chunks.groupBy(*keys)
             .agg(F.array_join(F.transform(
                 F.array_sort(F.collect_list(F.struct("_bucket", "_text"))),
                 lambda x: x["_text"]), "").alias("forward")))
    return whole.withColumn("backward", F.reverse("forward"))


def action_initial() -> Column:
    """The first character of ``action``, or ``?`` when it is NULL or empty."""
    return F.coalesce(F.when(F.length("action") > 0, F.substring("action", 1, 1)), F.lit("?"))


def dot_scores(vectors: DataFrame, reference: Column, vector: str = "embedding",
               key: str = "vec_id") -> DataFrame:
    """Each vector's dot product with ``reference``, over the shorter of the two lengths.

    ``reference`` is a column expression (for example a scalar subquery).  A
    NULL vector or a NULL element among the used positions gives NULL; an
    empty vector gives 0.
    """
    staged = vectors.select(key, F.col(vector).cast("array<double>").alias("_a"),
                            reference.cast("array<double>").alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    n = F.least(F.size(a), F.size(b))
    products = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x * y)
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return staged.select(key, F.when(a.isNotNull() & b.isNotNull(), score).alias("score"))


def first_vector(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> Column:
    """The vector of the row with the smallest key, as a scalar subquery column."""
    return vectors.select(F.min_by(vector, key)).scalar()
