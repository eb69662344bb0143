"""Application run times and resource use from YARN reports.

A daily report lists every application the resource manager knew that day,
so an application that ran across midnight appears twice (first as
``RUNNING`` with ``finishedTime`` 0) and late or repeated reports are common.
:func:`latest_app_state` merges snapshots into one current row per
application; the merge is associative and commutative, so days can be
applied one at a time, in any order, as a daily upsert does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.columns import (duration_label, duration_minutes, duration_seconds,
                                        from_epoch_ms)
from yarnlens.functions.ordering import join_back
from yarnlens.functions.scans import keyed_next, keyed_running_sum

STATE_COLUMNS = ["id", "stats_date", "name", "state", "final_status", "started_time",
                 "finished_time", "memory_seconds", "vcore_seconds", "reports"]

# Snapshot preference, most important first: the latest report day, then the
# larger finish time, memory and vcore seconds (NULL lowest); the remaining
# fields only make the choice deterministic.
_PREFERENCE = ["stats_date", "finished_time", "memory_seconds", "vcore_seconds", "name", "state",
               "final_status", "started_time"]


def app_durations(apps: DataFrame) -> DataFrame:
    """Start and finish as UTC timestamps and the run time in ms, minutes and seconds.

    No status filter: an unfinished application (finish time 0) gets a
    negative duration, which the reports keep.
    """
    elapsed = F.col("finished_time") - F.col("started_time")
    return apps.select(
        "stats_date", "id", "name", "final_status", "started_time", "finished_time",
        from_epoch_ms("started_time").alias("start_ts"),
        from_epoch_ms("finished_time").alias("finish_ts"),
        elapsed.alias("elapsed_ms"),
        duration_minutes(elapsed).alias("minutes"),
        duration_seconds(elapsed).alias("seconds"),
        "memory_seconds", "vcore_seconds",
    )


def app_summary(durations: DataFrame) -> DataFrame:
    """Each application's run time as ``<m> mins <s> sec`` with its resource use."""
    return durations.select("stats_date", "name", "id",
                            duration_label("minutes", "seconds").alias("duration"),
                            "start_ts", "finish_ts", "memory_seconds", "vcore_seconds")


def _snapshots(apps: DataFrame, reports: F.Column) -> DataFrame:
    return apps.select("id", F.struct(*_PREFERENCE).alias("_snap"), reports.alias("reports"))


def _merge(snapshots: DataFrame) -> DataFrame:
    merged = snapshots.groupBy("id").agg(F.max("_snap").alias("_snap"),
                                        F.sum("reports").alias("reports"))
    return merged.select("id", *[F.col(f"_snap.{c}").alias(c) for c in _PREFERENCE if c != "id"],
                         "reports").select(*STATE_COLUMNS)


def latest_app_state(apps: DataFrame) -> DataFrame:
    """One current row per application id, with the number of reports merged into it."""
    return _merge(_snapshots(apps, F.lit(1).cast("long")))


def merge_app_state(state: DataFrame, apps: DataFrame) -> DataFrame:
    """Upsert a batch of reports into a table of current states (same result as
    :func:`latest_app_state` over all reports seen so far)."""
    return _merge(_snapshots(state, F.col("reports")).unionByName(
        _snapshots(apps, F.lit(1).cast("long"))))


def _finished(state: DataFrame) -> DataFrame:
    return state.where(F.col("finished_time") > 0)


def app_status_daily(state: DataFrame) -> DataFrame:
    """Finished applications per UTC finish day and final status, with run time and resources."""
    day = F.to_date(from_epoch_ms("finished_time"))
    return (_finished(state).groupBy(day.alias("day"), "final_status")
            .agg(F.count(F.lit(1)).alias("apps"),
                 F.sum(F.col("finished_time") - F.col("started_time")).alias("elapsed_ms"),
                 F.sum("memory_seconds").alias("memory_seconds"),
                 F.sum("vcore_seconds").alias("vcore_seconds")))


def runtime_outliers(state: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Applications whose run time exceeds their family's mean by ``threshold`` standard deviations.

    The family is the application name up to the first ``_`` (``DXG``, ``SC``,
    ``ScRef``).  Family statistics are a partial aggregate joined back, so a
    large family is never gathered into one task.
    """
    runs = _finished(state).select(
        "id", F.substring_index("name", "_", 1).alias("family"),
        (F.col("finished_time") - F.col("started_time")).alias("elapsed_ms"))
    stats = runs.groupBy("family").agg(F.avg("elapsed_ms").alias("mean_ms"),
                                       F.stddev_pop("elapsed_ms").alias("_sd"))
    joined = join_back(runs, stats, ["family"])
    flagged = joined.where((F.col("_sd") > 0)
                           & (F.col("elapsed_ms") > F.col("mean_ms") + threshold * F.col("_sd")))
    return flagged.select("id", "family", "elapsed_ms", "mean_ms",
                          ((F.col("elapsed_ms") - F.col("mean_ms")) / F.col("_sd")).alias("z"))


def market_resource_use(state: DataFrame) -> DataFrame:
    """YARN resource use per UTC start day, job family and market, from application names."""
    parts = F.split("name", "_", -1)
    family = F.try_element_at(parts, F.lit(1))
    market = F.when(family.isin("DXG", "SC"), F.try_element_at(parts, F.lit(3)))
    return (_finished(state)
            .groupBy(F.to_date(from_epoch_ms("started_time")).alias("day"),
                     family.alias("family"), market.alias("market"))
            .agg(F.count(F.lit(1)).alias("apps"),
                 F.sum("memory_seconds").alias("memory_seconds"),
                 F.sum("vcore_seconds").alias("vcore_seconds"),
                 F.sum(F.col("finished_time") - F.col("started_time")).alias("elapsed_ms")))


def application_id(cluster_id: str = "cluster_id", app_id: str = "app_id") -> F.Column:
    """YARN's application id, ``application_<cluster>_<app>``."""
    return F.concat(F.lit("application_"), F.col(cluster_id), F.lit("_"), F.col(app_id))


def log_stats_coverage(log_jobs: DataFrame, state: DataFrame) -> DataFrame:
    """Applications with logs against applications with YARN reports (full outer join).

    ``log_jobs`` is the job identity of accepted log files; ``state`` the
    current application states.
    """
    logs = (log_jobs.select(application_id().alias("id"), "load_date")
            .where(F.col("id").isNotNull())
            .groupBy("id").agg(F.min("load_date").alias("first_load_date"))
            .withColumn("_log", F.lit(True)))
    reports = (state.select("id", "final_status").where(F.col("id").isNotNull())
               .withColumn("_report", F.lit(True)))
    joined = logs.join(reports, "id", "full_outer")
    return joined.select("id", F.coalesce(F.col("_log"), F.lit(False)).alias("has_log"),
                         F.coalesce(F.col("_report"), F.lit(False)).alias("has_report"),
                         "first_load_date", "final_status")


def app_memory_vs_runtime(enriched: DataFrame, state: DataFrame) -> DataFrame:
    """Each application's storage-event activity beside its YARN run time and resources."""
    storage = (enriched.where((F.col("kind") == "storage") & F.col("cluster_id").isNotNull()
                              & F.col("app_id").isNotNull()))
    activity = (storage.groupBy(application_id().alias("id"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.sum("size_in_bytes").alias("total_size_bytes"),
                     F.count_distinct("node", "port").alias("endpoints")))
    elapsed = F.when(F.col("finished_time") > 0, F.col("finished_time") - F.col("started_time"))
    return activity.join(state, "id").select(
        "id", "events", "total_size_bytes", "endpoints", "final_status",
        elapsed.alias("elapsed_ms"), "memory_seconds", "vcore_seconds")


def concurrent_applications(state: DataFrame) -> DataFrame:
    """How long each cluster ran one, two, three or more applications at once.

    Starts and ends are summed per cluster and millisecond; those that cancel
    out change nothing.  A running sum of the rest is the number of
    applications until the next change.  Unfinished applications and ids
    without a cluster are left out.
    """
    parts = F.split("id", "_")
    runs = state.where((F.col("finished_time") > F.col("started_time")) & (F.size(parts) > 2))
    change = F.explode(F.array(F.struct(F.col("started_time").alias("at"), F.lit(1).alias("n")),
                               F.struct(F.col("finished_time").alias("at"), F.lit(-1).alias("n"))))
    changes = (runs.select(parts[1].alias("cluster_id"), change.alias("_c"))
               .groupBy("cluster_id", F.col("_c.at").alias("at")).agg(F.sum("_c.n").alias("n"))
               .where("n <> 0"))
    until = keyed_next(changes, ["cluster_id"], ["at"], ["at"], "_next")
    level = keyed_running_sum(until, ["cluster_id"], ["at"], F.col("n"), "apps")
    return (level.where("apps > 0").groupBy("cluster_id", "apps")
            .agg(F.sum(F.col("_next.at") - F.col("at")).alias("total_ms"),
                 F.count(F.lit(1)).alias("periods"), F.min("at").alias("first_ms")))


def failed_app_diagnosis(state: DataFrame, jobs: DataFrame, errors: DataFrame) -> DataFrame:
    """The first error in the log of every application that failed or was killed.

    ``state`` is the current state of the applications, ``jobs`` the identity of each accepted log file, and
    ``errors`` its first error (:func:`yarnlens.operators.extract.log_errors`).  Of an application's logs the one loaded
    first counts, then the smallest path.  Without a log, all of its columns are NULL; without errors, ``errors`` is 0.
    """
    failed = state.where(F.col("final_status").isin("FAILED", "KILLED")).select("id", "name", "final_status")
    undated = F.col("load_date").isNull()
    logs = (jobs.select(F.concat_ws("_", F.lit("application"), "cluster_id", "app_id").alias("id"), undated.alias("undated"),
                        "load_date", "source_file")
            .groupBy("id").agg(F.min(F.struct("undated", "load_date", "source_file"))["source_file"].alias("source_file")))
    return (failed.join(logs, "id", "left").join(errors, "source_file", "left")
            .select("id", "name", "final_status", "source_file",
                    F.when(F.col("source_file").isNotNull(), F.coalesce("errors", F.lit(0))).alias("errors"),
                    "error_seq", "error_line", "container_id", "cause"))
