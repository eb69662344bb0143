"""Joins that leave the text of untouched documents where it is, and tables between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.session import fresh_path

#: Hashed keys are told apart by their remainder; so many values are broadcast at most.
REMAINDERS = 1 << 20


def split_by_key(docs: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``key`` may be among ``keys``, and those whose isn't, without a shuffle of ``docs``.

    Only remainders of hashed keys are broadcast, a million numbers at most whatever
    the input, so the first part may hold a few rows too many.  A null key counts as a value.
    """
    rest = lambda: F.pmod(F.xxhash64(key), F.lit(REMAINDERS)).cast("int")
    found = F.broadcast(keys.select(rest().alias("_rest")).distinct())
    docs = docs.withColumn("_rest", rest())
    return docs.join(found, "_rest", "left_semi").drop("_rest"), docs.join(found, "_rest", "left_anti").drop("_rest")


def stored(rows: DataFrame) -> DataFrame:
    """The rows written as a table in the shared folder, which takes far less space than a checkpoint."""
    path = fresh_path(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
