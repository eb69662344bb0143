"""Exact deduplication by a stream with keyed state that never expires.

Documents stream in from their files.  The state, on disk (RocksDB) and
checkpointed, has one entry per text: its digest, the smallest document id seen
with it, and where that document lies (file and row), with a count.  New files only
touch the entries of their own texts.  A digest seen before is a hit, and a hit
counts only if the full texts are the same: they are grouped byte by byte, so
texts whose digests collide stay apart.

Copies are combined in every task before they are shuffled, in the stream and in
the comparison of full texts, so a text that makes up a third of the corpus
costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yarnlens.session import fresh_path, shared_dir

#: State lives in RocksDB, without disk space set aside beforehand for each of its many small stores.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    r"""The text with every run of ``[\x20\x09-\x0D]`` as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _rows(files: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    """Digest, place and text of each row; rows are ordered by id, then by file and row, those without an id last."""
    row = F.col(id_col).cast("long")
    place = F.struct(row.isNull().alias("unnamed"), row.alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return files.select(place.alias("place"), normalised(F.col(text_col)).alias("body")).select(
        digest(F.col("body")).alias("digest"), "place", "body")


def update_index(spark: SparkSession, documents: str, index: str, id_col: str = "doc_id", text_col: str = "text",
                 digest=lambda text: F.sha2(text, 256), files_per_batch: int = 10_000) -> DataFrame:
    """Stream the files of ``documents`` that ``index`` has not seen into it; its entries ``digest, first, n``.

    ``index`` is a folder that all executors share; it holds the stream's progress
    and state and the entries that each batch changed.  A batch that runs again after a
    failure writes the same entries.
    """
    schema = spark.read.parquet(documents).schema
    pattern = f"{documents[:-1]}[{documents[-1]}]"  # a pattern also matches a table that is a single file
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    entries = _rows(files, id_col, text_col, digest).groupBy("digest").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{index}/entries/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        (entries.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
         .option("checkpointLocation", f"{index}/state").start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = spark.read.schema("digest string, first struct<unnamed: boolean, doc_id: long, file: string, row: long>, n long")
    return found.parquet(f"{index}/entries").groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n"))


def exact_duplicates(spark: SparkSession, documents: str, index: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row in the Parquet table at ``documents``.

    Texts are the same if they are identical after each run of white space became one
    space; null counts as empty.  The row with the smallest id stays, the first in file
    order if several have it; rows without an id stay only if no other has their
    text.  Without ``index`` the stream starts afresh.  Only id and text are read.
    """
    shared_dir(spark)
    known = update_index(spark, documents, index or fresh_path(spark, "text-index"), id_col, text_col, digest).checkpoint()
    rows = _rows(spark.read.parquet(documents), id_col, text_col, digest).withColumn("check", F.xxhash64("body"))
    hits = rows.join(known.where("n > 1").select("digest"), "digest").select("digest", "check", "place", "body")
    full = hits.checkpoint().groupBy("digest", "check", "body").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    full = full.select("digest", "check", "first", "n")
    found = rows.select("digest", "check", "place").join(full, ["digest", "check"], "left")
    first = F.coalesce("first", "place")
    return found.select("place.doc_id", first["doc_id"].alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                        (F.col("place") == first).alias("kept"), "digest")
