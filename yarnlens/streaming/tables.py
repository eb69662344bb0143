"""Streaming sources over landing folders, and a keyed table that streams upsert into.

A landing folder receives whole files over time.  :func:`stream_files`
reads them as a stream, one row per record, with an explicit schema (file
streams never infer one).

:class:`KeyedTable` is a bucketed, versioned Parquet table: each
micro-batch writes the buckets it touches as a new version named by its
batch id.  A batch that is replayed after a restart rewrites the same
version from the same older versions, so the table ends up as if every
batch ran exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_files(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                 file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """A stream of the records in the files landing in ``folder``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


class KeyedTable:
    """A table keyed by ``keys`` that micro-batches upsert into.

    Rows are grouped into buckets by ``bucket`` (a column expression of the
    key, ideally one that new rows share, such as a range of application
    numbers or a day).  A micro-batch rewrites only the buckets its rows
    touch, as ``<root>/version=<batch id>/_bucket=<b>/``, so its cost follows
    the batch, not the table.  The table is, per bucket, the newest
    committed version holding that bucket.  A replayed batch reads the same
    older versions and overwrites its own version, so every batch counts once.
    The first version of every :data:`SPAN` batch ids holds all buckets, so no
    more than that many versions are ever looked into.
    """

    SPAN = 64

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 bucket: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.bucket = bucket if bucket is not None else F.lit("all")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(conf)

    def _versions(self, before: int | None = None) -> list[int]:
        """Committed versions of the newest span that has any, oldest first."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        numbers = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("version=")), reverse=True)
        found: list[int] = []
        for number in numbers:
            if before is not None and number >= before:
                continue
            if found and number // self.SPAN < found[0] // self.SPAN:
                break
            if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"version={number}/_SUCCESS")):
                found.append(number)
        return found[::-1]

    def _latest_buckets(self, before: int | None = None) -> dict[str, str]:
        """Bucket folder name -> path of its newest committed version."""
        jvm, root, fs = self._fs()
        latest: dict[str, str] = {}
        for number in self._versions(before):
            path = jvm.org.apache.hadoop.fs.Path(root, f"version={number}")
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith("_bucket="):
                    latest[name] = status.getPath().toString()
        return latest

    def _read_paths(self, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The whole table as of before batch ``before`` (or now), or None if empty."""
        return self._read_paths(sorted(self._latest_buckets(before).values()))

    def _touched(self, batch: DataFrame, before: int) -> tuple[DataFrame, DataFrame | None]:
        versions = self._versions(before)
        if versions and versions[-1] // self.SPAN < before // self.SPAN:
            return batch, self.read(before)
        tagged = batch.withColumn("_bucket", self.bucket.cast("string"))
        names = {f"_bucket={r[0]}" if r[0] else "_bucket=__HIVE_DEFAULT_PARTITION__"
                 for r in tagged.select("_bucket").distinct().collect()}
        latest = self._latest_buckets(before)
        current = self._read_paths(sorted(p for n, p in latest.items() if n in names))
        return tagged.drop("_bucket"), current

    def rows_before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """What the table held before a batch, at least in the buckets that the batch touches; None if nothing."""
        return self._touched(batch, batch_id)[1]

    def _write(self, df: DataFrame, batch_id: int) -> None:
        # Tasks that each hold rows of all buckets would write a small file for every bucket.
        (df.withColumn("_bucket", self.bucket.cast("string")).hint("rebalance", "_bucket")
         .write.mode("overwrite").partitionBy("_bucket")
         .parquet(f"{self.root}/version={batch_id}"))

    def replace_rows(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert: rows of ``batch`` replace the rows with the same keys."""
        self.replace_rows_of(*self._touched(batch, batch_id), batch_id)

    def replace_rows_of(self, batch: DataFrame, current: DataFrame | None, batch_id: int) -> None:
        """:meth:`replace_rows` for a batch whose :meth:`rows_before` are at hand as ``current``, so they are not looked up again."""
        if current is None:
            merged = batch
        else:
            cond = [current[k].eqNullSafe(batch[k]) for k in self.keys]
            merged = current.join(batch.select(*self.keys), cond, "left_anti").unionByName(batch)
        self._write(merged, batch_id)

    def merge_rows(self, batch: DataFrame, batch_id: int,
                   merge: Callable[[DataFrame, DataFrame], DataFrame],
                   initial: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert with a merge function of (current rows of the touched buckets, batch)."""
        batch, current = self._touched(batch, batch_id)
        merged = initial(batch) if current is None else merge(current, batch)
        self._write(merged, batch_id)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream writer until every file present has been processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """The current rows of a :class:`KeyedTable`.

    If no row was ever written, this is an empty table of ``schema``, or an error without one.
    """
    table = KeyedTable(spark, root, keys).read()
    if table is None and schema is None:
        raise ValueError(f"no version written under {root}")
    return spark.createDataFrame([], schema) if table is None else table


__all__ = ["stream_files", "KeyedTable", "run_to_end", "latest"]
