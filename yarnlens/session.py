"""Session settings and the shared folder that jobs write to.

All jobs assume a UTC session: log clocks carry no zone and YARN reports use
epoch milliseconds, so every timestamp and date in this package is UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE re-plans joins and coalesces
#: small shuffle partitions at run time; skew-join splitting covers hot keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "yarnlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session zone UTC, which every timestamp rule here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their outputs, checkpoints and lineage cuts under it.  Only when
    the session names no such folder (a local test session) does this create
    one and register it, so that ``DataFrame.checkpoint`` also works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="yarnlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/yarnlens/{name}-{uuid.uuid4().hex}"
