"""Streaming jobs: incremental log extraction, application state and event windows.

All three checkpoint their progress, so a stopped job restarts where it left
off, and all three write idempotently per micro-batch (a replayed batch
overwrites exactly what it wrote before), so every input is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yarnlens.operators import apps, extract, memory, metadata
from yarnlens.sources.app_stats import read_app_stats
from yarnlens.sources.block_events import read_block_events
from yarnlens.streaming.tables import KeyedTable, run_to_end

LOG_FILE_SCHEMA = StructType([StructField("path", StringType()), StructField("content", StringType())])


def log_file_stream(spark: SparkSession, folder: str, fmt: str = "text",
                    file_pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Whole log files landing in ``folder`` as a stream of ``(path, content)``.

    ``fmt="text"`` reads raw log files, one row per file; ``fmt="parquet"``
    reads landed ``(path, content)`` tables.  ``recursive`` also picks up
    files in subfolders.
    """
    reader = spark.readStream
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "text":
        files = reader.text(folder, wholetext=True)
        return files.select(F.col("_metadata.file_path").alias("path"),
                            F.col("value").alias("content"))
    return reader.schema(LOG_FILE_SCHEMA).format(fmt).load(folder)


def incremental_log_ingest(files: DataFrame, out: str, run_date: str | None = None) -> None:
    """Extract block events from log files as they land, until no new file is left.

    ``files`` is a stream of whole files.  Each micro-batch writes its events
    to ``<out>/events/batch=<id>`` and its rejected files to
    ``<out>/rejects/batch=<id>``, replacing whatever an earlier attempt of the
    same batch wrote; progress is checkpointed in ``<out>/_checkpoint``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        events = extract.block_events(batch, extract.KINDS, run_date)
        events.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        rejects = metadata.rejected_files(batch)
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")

    run_to_end(files.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")


#: What is kept of each file between its deliveries: the number of its next piece, the lines so far, the container
#: that they end with, and the text after the last line break.
_PROGRESS = ("path string, next_piece long, lines_before long, tail string, "
             "last_container struct<container_id: string, container_host: string, container_port: int>")


def growing_log_ingest(pieces: DataFrame, out: str, run_date: str | None = None) -> None:
    """Extract block events from log files that are still being written, until no new piece is left.

    ``pieces`` is a stream of ``path, number, last, text``: consecutive parts of each file, numbered from 0 and cut
    anywhere, ``last`` true for a file's final one.  A file's pieces must arrive in order; several may come at once, and
    pieces that came before are skipped.  Only new text is read: a table keyed by path keeps each file's line
    number, container and unfinished line, bucketed by load date, so files that are finished are not touched again.
    A batch that is repeated after a stop starts from the same rows and replaces what it wrote.  Results are those of
    :func:`incremental_log_ingest`; a rejected file is written once, with its first piece.
    """
    day = F.regexp_extract("path", "/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    progress = KeyedTable(pieces.sparkSession, f"{out}/progress", ["path"], F.when(day != "", day).otherwise("undated"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = progress.rows_before(batch.select("path"), batch_id)
        if before is not None:
            before = before.persist()
        known = batch.sparkSession.createDataFrame([], _PROGRESS) if before is None else before
        # The progress joins the pieces once, and each file keeps one copy of it when its pieces are put together.
        state = known.select(F.col("path").alias("_path"), F.struct(*known.columns).alias("known"))
        new = (batch.join(state, F.col("path") == F.col("_path"), "left")
               .where("known.next_piece is null or number >= known.next_piece")
               .groupBy("path").agg(F.array_sort(F.collect_list(F.struct("number", "text"))).alias("parts"),
                                    F.bool_or("last").alias("last"), F.max("number").alias("number"), F.first("known").alias("known")))
        text = F.concat(F.coalesce("known.tail", F.lit("")), F.array_join(F.col("parts.text"), ""))
        joined = new.select(
            "path", "last", "number", "known.last_container", F.coalesce("known.lines_before", F.lit(0)).alias("lines_before"),
            F.col("known").isNull().alias("first"), text.alias("text"))
        open_line = F.when(F.col("last"), "").otherwise(F.substring_index("text", "\n", -1))
        whole = F.left("text", F.length("text") - F.length("tail"))
        files = joined.withColumn("tail", open_line).withColumn("content", whole).drop("text")
        # Texts are searched once; the progress is then made of these short values.
        files = files.withColumns({"lines": extract.line_count(F.col("content")), "last_header": extract.last_header(F.col("content"))}).persist()
        events = extract.block_events(files, extract.KINDS, run_date, resumed=True)
        events.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        metadata.rejected_files(files.where("first")).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        progress.replace_rows_of(files.select(
            "path", (F.col("number") + 1).alias("next_piece"),
            (F.col("lines_before") + F.col("lines")).alias("lines_before"), "tail",
            F.when(F.col("last_header").isNull(), F.col("last_container")).otherwise(extract.header_fields(F.col("last_header"))).alias("last_container")), before, batch_id)
        files.unpersist()
        if before is not None:
            before.unpersist()

    run_to_end(pieces.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")


def ingested_events(spark: SparkSession, out: str) -> DataFrame:
    """The events written by :func:`incremental_log_ingest`."""
    return spark.read.parquet(f"{out}/events").select(*extract.BLOCK_EVENT_COLUMNS)


def app_bucket(width: int = 1000) -> F.Column:
    """Bucket of an application id: its cluster and a range of ``width`` application
    numbers.  YARN numbers applications in order, so new reports touch few buckets.
    Ids of any other shape are spread over 64 buckets by their hash."""
    number = F.regexp_extract("id", r"_([0-9]+)$", 1)
    cluster = F.regexp_extract("id", r"^application_([0-9]+)_", 1)
    other = F.concat(F.lit("other-"), F.pmod(F.xxhash64("id"), F.lit(64)).cast("string"))
    numbered = F.concat(cluster, F.lit("-"), F.floor(number.try_cast("long") / width).cast("string"))
    return F.when(cluster != "", F.coalesce(numbered, other)).otherwise(other)


def streaming_app_state(records: DataFrame, out: str) -> None:
    """Keep the current state of every application as report records stream in.

    ``records`` is a stream of ``(path, record)`` JSON report lines.  Each
    micro-batch upserts its reports into the keyed table ``<out>/state``
    (:func:`yarnlens.operators.apps.merge_app_state`), rewriting only the
    buckets of application numbers it touches, so the table equals
    :func:`yarnlens.operators.apps.latest_app_state` of everything seen, in
    any arrival order.
    """
    spark = records.sparkSession
    table = KeyedTable(spark, f"{out}/state", ["id"], app_bucket())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        reports = read_app_stats(batch)
        table.merge_rows(reports, batch_id, apps.merge_app_state, apps.latest_app_state)

    run_to_end(records.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")


def storage_event_windows(lines: DataFrame, out: str, lateness: str = "7 days",
                          width: str = "10 minutes") -> None:
    """Storage events and bytes per event-time window and job type, as records stream in.

    ``lines`` is a stream of record lines ``(path, line_no, line)``.  Windows
    are tumbling and aligned to the hour; records later than ``lateness``
    behind the newest event time are dropped, which bounds the state kept.
    Each micro-batch upserts the windows it changed into ``<out>/windows``,
    bucketed by day, so only the days a batch touches are rewritten.
    """
    spark = lines.sparkSession
    storage = memory.of_kind(memory.enrich_events(read_block_events(lines)))
    windows = (storage.where(F.col("log_ts").isNotNull())
               .withWatermark("log_ts", lateness)
               .groupBy(F.window("log_ts", width).alias("_w"), "job_type")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.sum("size_in_bytes").alias("size_bytes"))
               .select(F.col("_w.start").alias("window_start"), "job_type", "events",
                       "size_bytes"))
    table = KeyedTable(spark, f"{out}/windows", ["window_start", "job_type"],
                       F.date_format("window_start", "yyyy-MM-dd"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace_rows(batch, batch_id)

    writer = windows.writeStream.outputMode("update").foreachBatch(per_batch)
    run_to_end(writer, f"{out}/_checkpoint")
