"""Block-memory reports over typed block events.

Most reports read *storage* events (BlockManagerInfo ``Added`` and
``Removed`` messages).  Their size and free amounts are summed alike: the
totals measure memory *activity* on an endpoint, not memory held at a moment,
and the summed free reading is a volume of readings, not free memory.

Every report groups with Spark's two-phase aggregation (partial aggregates in
each map task, then one shuffle by the group keys), so a hot market or job
type is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yarnlens.functions.columns import (finite_double, log_timestamp, size_label, to_bytes,
                                        to_kilobytes)
from yarnlens.functions.ordering import join_back, with_global_position
from yarnlens.functions.scans import keyed_running_sum
from yarnlens.sources.block_events import BLOCK_EVENT_COLUMNS, PARTITION_COLUMNS, RECORD_COLUMNS

STORAGE = "storage"
ESTIMATE = "estimate"

ENRICHED_COLUMNS = BLOCK_EVENT_COLUMNS + [
    "log_ts", "log_epoch_s", "allocated_size", "free_size", "size_value", "free_value",
    "size_in_bytes", "free_in_kb",
]

RANKING_KEYS = ["job_type", "dma_code", "node", "port", "log_clock"]


def enrich_events(events: DataFrame, legacy_units: bool = False) -> DataFrame:
    """Add timestamps, size labels and byte and kilobyte amounts to every event.

    ``size_in_bytes`` converts B, KB, MB, GB and TB with base 1024 and
    ``free_in_kb`` is the free amount in KB; an unknown unit gives NULL.
    ``legacy_units=True`` applies the original reports' rules instead (size
    converts only KB and MB, free only MB and GB, other units unchanged) so
    that old figures can be reproduced.
    """
    log_ts = log_timestamp("log_date", "log_clock")
    size_value = finite_double("size")
    free_value = finite_double("free")
    return events.select(
        *events.columns,
        log_ts.alias("log_ts"),
        F.unix_seconds(log_ts).alias("log_epoch_s"),
        size_label("size", "size_unit").alias("allocated_size"),
        size_label("free", "free_unit").alias("free_size"),
        size_value.alias("size_value"),
        free_value.alias("free_value"),
        to_bytes(size_value, F.col("size_unit"), legacy_units).alias("size_in_bytes"),
        to_kilobytes(free_value, F.col("free_unit"), legacy_units).alias("free_in_kb"),
    )


def of_kind(events: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Rows of one kind (``storage`` or ``estimate``); ``None`` keeps all kinds."""
    return events if kind is None else events.where(F.col("kind") == kind)


def event_keys(events: DataFrame) -> DataFrame:
    """The identifying fields of each storage event."""
    return of_kind(events).select("path", "line_no", "app_id", "seq", "job_type", "sscm",
                                  "dma_code")


def container_memory(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Block-memory activity per container, endpoint, job type, application and second."""
    return (of_kind(enriched, kind)
            .groupBy("container_id", "node", "port", "job_type", "app_id", "log_ts")
            .agg(F.sum("size_in_bytes").alias("total_size_bytes"),
                 F.sum("free_in_kb").alias("total_free_kb"),
                 F.count(F.lit(1)).alias("events")))


def endpoints_per_container(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Distinct executor endpoints ``(node, port)`` per job type and container."""
    return (of_kind(enriched, kind).groupBy("job_type", "container_id")
            .agg(F.count_distinct("node", "port").alias("endpoints")))


def containers_per_job(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Distinct containers per job type, sscm and market."""
    return (of_kind(enriched, kind).groupBy("job_type", "sscm", "dma_code")
            .agg(F.count_distinct("container_id").alias("containers")))


def endpoints_per_job(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Distinct executor endpoints per job type, sscm and market."""
    return (of_kind(enriched, kind).groupBy("job_type", "sscm", "dma_code")
            .agg(F.count_distinct("node", "port").alias("endpoints")))


def _first_rows(df: DataFrame, limit: int | None, *order: str) -> DataFrame:
    """All rows, or the first ``limit`` in ``order`` (NULLs first) as a printed report shows."""
    if limit is None:
        return df
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(limit)


def peak_endpoints(per_job: DataFrame, limit: int | None = None) -> DataFrame:
    """The largest endpoint count of any market group, per job type."""
    peaks = per_job.groupBy("job_type").agg(F.max("endpoints").alias("peak_endpoints"))
    return _first_rows(peaks, limit, "job_type")


def jobs_with_endpoint_count(per_job: DataFrame, n: int = 45,
                             limit: int | None = None) -> DataFrame:
    """Job groups that used exactly ``n`` executor endpoints."""
    jobs = per_job.where(F.col("endpoints") == n).select("job_type", "dma_code", "sscm")
    return _first_rows(jobs, limit, "job_type", "dma_code", "sscm")


def cluster_ids(events: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Distinct YARN cluster ids with their event counts."""
    return (of_kind(events, kind).where(F.col("cluster_id").isNotNull())
            .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("events")))


def memory_totals(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Memory moved per job type, market, endpoint and time of day.

    The clock ignores the date, so the same second on different days merges.
    """
    return (of_kind(enriched, kind).groupBy(*RANKING_KEYS)
            .agg((F.sum("size_in_bytes") / F.lit(1048576.0)).alias("total_size_mb"),
                 (F.sum("free_in_kb") / F.lit(1048576.0)).alias("total_free_gb")))


def _ranking_order():
    return [F.col("total_size_mb").desc_nulls_last()] + [F.col(k).asc_nulls_first()
                                                        for k in RANKING_KEYS]


def memory_ranking(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """Endpoints ranked by memory moved at each time of day, largest first.

    Ties are broken by the group keys, so the rank is a total order.  The rank
    is assigned with a range-partitioned sort, never in one task.
    """
    ranked = with_global_position(memory_totals(enriched, kind), _ranking_order(), "rank")
    return ranked.select("rank", *RANKING_KEYS, "total_size_mb", "total_free_gb")


def memory_ranking_by_date(enriched: DataFrame, kind: str | None = STORAGE) -> DataFrame:
    """:func:`memory_ranking` for each load date and family on its own, so each has a rank 1.

    Ranks are running counts over sliced scans, so a date with most of the rows is spread over many tasks.
    """
    day = ["load_date", "family"]
    totals = of_kind(enriched, kind).groupBy(*day, *RANKING_KEYS).agg(
        (F.sum("size_in_bytes") / F.lit(1048576.0)).alias("total_size_mb"),
        (F.sum("free_in_kb") / F.lit(1048576.0)).alias("total_free_gb")).checkpoint()
    ordered = totals.withColumns({"_none": F.col("total_size_mb").isNull(), "_less": -F.col("total_size_mb")})
    ranked = keyed_running_sum(ordered, day, ["_none", "_less", *RANKING_KEYS], F.lit(1).cast("long"), "rank")
    return ranked.select(*day, "rank", *RANKING_KEYS, "total_size_mb", "total_free_gb")


def memory_ranking_top(enriched: DataFrame, k: int = 20, kind: str | None = STORAGE) -> DataFrame:
    """The first ``k`` rows of :func:`memory_ranking`.

    A top-k sort keeps ``k`` rows per task and merges them, so only ``k``
    rows per task ever move.
    """
    top = memory_totals(enriched, kind).orderBy(*_ranking_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_ranking_order())).cast("long")
    return top.select(rank.alias("rank"), *RANKING_KEYS, "total_size_mb",
                      "total_free_gb").orderBy("rank")


def allocation_timeline(enriched: DataFrame) -> DataFrame:
    """Memory allocations (``Added`` storage events) in order per application and endpoint.

    ``position`` follows app id, endpoint host and port, and the line number in
    the source log, all numerically where numbers, NULLs first.
    """
    added = of_kind(enriched).where(F.col("action") == "Added")
    order = [F.col(c).asc_nulls_first() for c in ("app_id", "node", "port", "seq", "path",
                                                  "line_no")]
    timeline = with_global_position(added, order, "position")
    return timeline.select("position", "path", "line_no", "app_id", "seq", "job_type", "sscm",
                           "dma_code", "log_ts", "node", "port", "block_id", "allocated_size",
                           "free_size")


def _sum_where(cond, value="size_in_bytes"):
    return F.sum(F.when(cond, F.col(value)))


def container_event_summary(enriched: DataFrame) -> DataFrame:
    """Per container: event counts by kind, bytes added, first and last log time."""
    return (enriched.groupBy("cluster_id", "app_id", "container_id")
            .agg(F.count(F.when(F.col("kind") == ESTIMATE, F.lit(1))).alias("estimates"),
                 F.count(F.when(F.col("kind") == STORAGE, F.lit(1))).alias("storage"),
                 _sum_where(F.col("action") == "Added").alias("added_bytes"),
                 F.min("log_ts").alias("first_ts"),
                 F.max("log_ts").alias("last_ts")))


def daily_memory_by_family(enriched: DataFrame) -> DataFrame:
    """Daily storage activity and breadth per load date, family and job type."""
    return (of_kind(enriched).groupBy("load_date", "family", "job_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 _sum_where(F.col("action") == "Added").alias("added_bytes"),
                 _sum_where(F.col("action") == "Removed").alias("removed_bytes"),
                 F.count_distinct("cluster_id", "app_id").alias("applications"),
                 F.count_distinct("container_id").alias("containers"),
                 F.count_distinct("node", "port").alias("endpoints")))


def hourly_storage_activity(enriched: DataFrame) -> DataFrame:
    """Storage traffic per UTC hour and job type."""
    timed = of_kind(enriched).where(F.col("log_ts").isNotNull())
    return (timed.groupBy(F.date_trunc("hour", "log_ts").alias("hour"), "job_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 _sum_where(F.col("action") == "Added").alias("added_bytes"),
                 _sum_where(F.col("action") == "Removed").alias("removed_bytes")))


def estimate_vs_storage(enriched: DataFrame) -> DataFrame:
    """Per application: bytes executors estimated for stored blocks vs bytes recorded as added."""
    per_app = (enriched.groupBy("cluster_id", "app_id")
               .agg(_sum_where(F.col("kind") == ESTIMATE).alias("estimated_bytes"),
                    _sum_where((F.col("kind") == STORAGE) & (F.col("action") == "Added"))
                    .alias("added_bytes")))
    ratio = F.when(F.col("added_bytes") != 0, F.col("estimated_bytes") / F.col("added_bytes"))
    return per_app.withColumn("ratio", ratio)


def endpoint_low_free(enriched: DataFrame) -> DataFrame:
    """Per endpoint of each application: the lowest free memory reported, and when."""
    rows = of_kind(enriched).where(F.col("free_in_kb").isNotNull())
    lowest = F.min(F.struct(F.col("free_in_kb"), F.col("log_ts").isNull(), F.col("log_ts")))
    return (rows.groupBy("cluster_id", "app_id", "node", "port")
            .agg(lowest.alias("_low"), F.count(F.lit(1)).alias("reports"))
            .select("cluster_id", "app_id", "node", "port",
                    F.col("_low.free_in_kb").alias("min_free_kb"),
                    F.col("_low.log_ts").alias("at_ts"), "reports"))


def top_blocks_per_app(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest block allocations of each application.

    Spark turns ``row_number() <= k`` into a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per application.
    """
    rows = enriched.where((F.col("action") == "Added") & F.col("size_in_bytes").isNotNull())
    w = Window.partitionBy("cluster_id", "app_id").orderBy(
        F.col("size_in_bytes").desc(), F.col("block_id").asc_nulls_first(),
        F.col("path").asc_nulls_first(), F.col("line_no").asc_nulls_first())
    return (rows.withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") <= k)
            .select("cluster_id", "app_id", "position", "block_id", "node", "port",
                    "size_in_bytes", "path", "line_no"))


def late_event_records(enriched: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Events that reached the extractor's output more than ``max_lag_days`` after they were logged."""
    lag = F.datediff(F.col("load_date"), F.to_date("log_ts"))
    return (enriched.where(F.col("log_ts").isNotNull())
            .withColumn("lag_days", lag.cast("int"))
            .where(F.col("lag_days") > max_lag_days)
            .select("path", "line_no", "load_date", "family", "app_id", "log_ts", "lag_days"))


def deduplicated_block_events(events: DataFrame) -> DataFrame:
    """One row per distinct event record (folder values and the 22 fields; NULLs equal).

    The kept row is the copy with the smallest path, then line number, and
    ``copies`` counts the rows that share it.  Copies are combined in each map
    task before the shuffle, so a record repeated many times stays cheap.
    """
    keys = PARTITION_COLUMNS + RECORD_COLUMNS
    grouped = (events.groupBy(*keys)
               .agg(F.min(F.struct("path", "line_no")).alias("_first"),
                    F.count(F.lit(1)).alias("copies")))
    return grouped.select(F.col("_first.path").alias("path"),
                          F.col("_first.line_no").alias("line_no"), *keys, "copies")


def duplicate_event_records(lines: DataFrame) -> DataFrame:
    """Record lines written more than once, with where each copy sits.

    Lines compare exactly, ignoring one trailing carriage return.  ``paths`` is
    the sorted list of distinct files holding the line.  Few lines repeat, so
    a first pass finds the hashes that do, and only their lines are gathered.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    records = (lines.select(text.alias("line"), "path", "line_no").where(F.col("line") != "")
               .withColumn("_hash", F.xxhash64("line")))
    repeated = records.groupBy("_hash").count().where("count > 1").select("_hash")
    grouped = (records.join(repeated, "_hash", "left_semi")
               .groupBy("line")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.array_sort(F.collect_set("path")).alias("paths"),
                    F.min(F.struct("path", "line_no")).alias("_first")))
    return (grouped.where(F.col("copies") > 1)
            .select("line", "copies", "paths", F.col("_first.path").alias("first_path"),
                    F.col("_first.line_no").alias("first_line_no")))


def endpoint_skew(enriched: DataFrame) -> DataFrame:
    """Per application, the share of its storage bytes moved by its busiest endpoint.

    A share near 1 means one executor carried the application's block traffic.
    Bytes are first summed per endpoint (partial aggregation), then the
    per-application totals and maximum are taken from those sums.
    """
    storage = of_kind(enriched).where(F.col("node").isNotNull() & F.col("port").isNotNull())
    per_endpoint = (storage.groupBy("cluster_id", "app_id", "node", "port")
                    .agg(F.sum("size_in_bytes").alias("_bytes")))
    busiest = F.max_by(F.struct("node", "port"),
                       F.struct(F.coalesce("_bytes", F.lit(float("-inf"))),
                                F.col("node"), F.col("port")))
    per_app = (per_endpoint.groupBy("cluster_id", "app_id")
               .agg(F.count(F.lit(1)).alias("endpoints"),
                    F.sum("_bytes").alias("total_bytes"),
                    F.max("_bytes").alias("top_bytes"),
                    busiest.alias("_top")))
    share = F.when(F.col("total_bytes") > 0, F.col("top_bytes") / F.col("total_bytes"))
    return per_app.select("cluster_id", "app_id", "endpoints", "total_bytes",
                          F.col("_top.node").alias("top_node"), F.col("_top.port").alias("top_port"),
                          "top_bytes", share.alias("top_share"))


def endpoint_pressure_hours(enriched: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Per executor endpoint and UTC hour, the share of its storage reports whose free
    memory is under ``fraction`` of the largest free reading the endpoint ever gave.

    The largest reading per endpoint is a partial aggregate joined back (a busy
    endpoint's rows are split by adaptive skew handling, not gathered).
    """
    endpoint = ["cluster_id", "app_id", "node", "port"]
    rows = (of_kind(enriched)
            .where(F.col("free_in_kb").isNotNull() & F.col("log_ts").isNotNull()
                   & F.col("node").isNotNull() & F.col("port").isNotNull()))
    ceiling = rows.groupBy(*endpoint).agg(F.max("free_in_kb").alias("_ceiling"))
    low = F.col("free_in_kb") < F.lit(fraction) * F.col("_ceiling")
    hours = (join_back(rows, ceiling, endpoint)
             .groupBy(*endpoint, F.date_trunc("hour", "log_ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("reports"),
                  F.count(F.when(low, F.lit(1))).alias("low_reports")))
    return hours.withColumn("low_share", F.col("low_reports") / F.col("reports"))


def event_history(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Events extracted from logs and events stored earlier as one history, each event once.

    Rows are the same event if their kind and all record fields but the job
    date are equal (NULLs too).  The earliest load and job dates stay, and
    ``log_copies`` and ``archive_copies`` count the rows of either source.
    """
    fields = ["kind", *(c for c in RECORD_COLUMNS if c != "job_date")]
    either = [df.select(*fields, "load_date", "job_date", F.lit(i).alias("_archived"))
              for i, df in enumerate([logs, archive])]
    return (either[0].unionByName(either[1]).groupBy(*fields)
            .agg(F.min("load_date").alias("load_date"), F.min("job_date").alias("job_date"),
                 F.count_if(F.col("_archived") == 0).alias("log_copies"),
                 F.count_if(F.col("_archived") == 1).alias("archive_copies")))
