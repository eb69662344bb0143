"""The life of YARN containers: one JSON event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.sources.app_stats import json_text, json_whole


def read_container_events(records: DataFrame) -> DataFrame:
    """``application, host, container, event, time, exit_status`` from JSON records ``(path, record)``.

    Records that are no JSON object or lack a text application, container or node or a
    whole time (epoch ms) are left out; repeats stay.  ``host`` is the node up to its first colon.
    An exit status that is no whole number is NULL.
    """
    v = F.col("_v")
    fields = (records.select(F.try_parse_json("record").alias("_v")).where(F.schema_of_variant(v).startswith("OBJECT"))
              .select(json_text(v, "application").alias("application"),
                      F.substring_index(json_text(v, "node"), ":", 1).alias("host"), json_text(v, "container").alias("container"),
                      json_text(v, "event").alias("event"), json_whole(v, "time").alias("time"),
                      json_whole(v, "exitStatus").alias("exit_status")))
    return fields.dropna(subset=["application", "host", "container", "time"])
