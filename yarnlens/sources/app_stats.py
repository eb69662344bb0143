"""Daily YARN application reports: one JSON object per line.

Records are parsed with Spark's ``VARIANT`` type, which keeps each field's
JSON type, so a number where text is expected (or text where a number is
expected) becomes NULL instead of being coerced.  Only the fields the
reports use are extracted; every other field is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from yarnlens.functions.columns import date_folder

#: JSON field -> column, for text fields.
TEXT_FIELDS = {"id": "id", "name": "name", "user": "user", "queue": "queue", "state": "state",
               "finalStatus": "final_status"}
#: JSON field -> column, for whole-number fields (epoch milliseconds and resource seconds).
NUMBER_FIELDS = {"startedTime": "started_time", "finishedTime": "finished_time",
                 "memorySeconds": "memory_seconds", "vcoreSeconds": "vcore_seconds"}

APP_STATS_SCHEMA = StructType(
    [StructField("stats_date", DateType())]
    + [StructField(c, StringType()) for c in TEXT_FIELDS.values()]
    + [StructField(c, LongType()) for c in NUMBER_FIELDS.values()])
APP_STATS_COLUMNS = [f.name for f in APP_STATS_SCHEMA.fields]

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_text(v: Column, field: str) -> Column:
    """A field of a JSON value if it is text, else NULL."""
    value = F.try_variant_get(v, f"$.{field}", "string")
    return F.when(F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant")) == "STRING", value)


def json_whole(v: Column, field: str) -> Column:
    """A field of a JSON value if it is a whole number, else NULL."""
    kind = F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))
    is_whole = kind.isin(*_INTEGER_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(is_whole, F.try_variant_get(v, f"$.{field}", "bigint"))


def _parsed(records: DataFrame) -> DataFrame:
    v = F.try_parse_json("record")
    return records.select("path", "record", v.alias("_v"))


def _readable(v: Column) -> Column:
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    id_is_text = F.coalesce(
        F.schema_of_variant(F.variant_get(v, "$.id", "variant")) == "STRING", F.lit(False))
    return is_object & id_is_text


def read_app_stats(records: DataFrame) -> DataFrame:
    """Typed application reports from JSON records ``(path, record)``.

    ``stats_date`` is the date folder of the path.  A missing, null or
    non-integer number gives NULL; repeated records stay.
    """
    parsed = _parsed(records)
    v = F.col("_v")
    return parsed.where(_readable(v)).select(
        date_folder("path").alias("stats_date"),
        *[json_text(v, field).alias(col) for field, col in TEXT_FIELDS.items()],
        *[json_whole(v, field).alias(col) for field, col in NUMBER_FIELDS.items()],
    )


def quarantined_app_stats(records: DataFrame) -> DataFrame:
    """Records that are not a JSON object with a text ``id``, with the reason."""
    parsed = _parsed(records)
    v = F.col("_v")
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_an_object"))
              .otherwise(F.lit("no_text_id")))
    return parsed.where(~_readable(v)).select("path", "record", reason.alias("reason"))
