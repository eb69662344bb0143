"""Pipe-delimited block-event records: reading, repairing and storing them.

An extractor writes one record per block event, 22 ``|``-separated fields
with no header, into ``<root>/<load_date>/<dxg|sc/NN>/<estimate2|storage2>/``.
Old files differ in two ways that :func:`read_block_events` repairs:

* the log date kept one year digit (``9/01/10`` for 2019-01-10);
* where no container was known, the three container fields were written as
  one empty field, so the record has 20 fields.

Typed events are stored as a table partitioned by ``load_date``, ``family``
and ``kind`` (:func:`write_block_events`), which lets Spark prune a day and
family straight from the folder layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from yarnlens.functions.columns import (blank_to_null, parse_int, strip_cr, widen_year)

#: The 22 record fields in file order, with their types after reading.
RECORD_FIELDS = [
    ("job_type", StringType()), ("job_id", StringType()), ("dma_code", StringType()),
    ("sscm", StringType()), ("job_date", DateType()), ("cluster_id", StringType()),
    ("app_id", StringType()), ("container_id", StringType()), ("container_port", IntegerType()),
    ("container_host", StringType()), ("log_date", StringType()), ("log_clock", StringType()),
    ("action", StringType()), ("block_id", StringType()), ("node", StringType()),
    ("port", IntegerType()), ("stored_as", StringType()), ("size", StringType()),
    ("size_unit", StringType()), ("free", StringType()), ("free_unit", StringType()),
    ("seq", LongType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

#: Where a record came from: its file, its line, and what the folders say.
ORIGIN_FIELDS = [
    ("path", StringType()), ("line_no", LongType()), ("load_date", DateType()),
    ("family", StringType()), ("kind", StringType()),
]

#: Schema of typed block events read from records.
BLOCK_EVENT_SCHEMA = StructType([StructField(n, t) for n, t in ORIGIN_FIELDS + RECORD_FIELDS])
BLOCK_EVENT_COLUMNS = [f.name for f in BLOCK_EVENT_SCHEMA.fields]
PARTITION_COLUMNS = ["load_date", "family", "kind"]

_EVENT_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/(dxg|sc/[0-9]+)/(estimate|storage)2/[^/]*$"
# The layout written by :func:`write_event_records` (Hive-style folders).
_RECORD_PATH = (r"/load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/family=([^/]+)/"
                r"kind=(estimate|storage)/[^/]*$")


def record_origin(path: F.Column) -> list[F.Column]:
    """``load_date``, ``family`` (``dxg``, ``sc86`` ...) and ``kind`` from a record file's path.

    Paths follow the extractor's layout ``<load_date>/<dxg|sc/NN>/<kind>2/``
    or the folders :func:`write_event_records` writes.
    """
    def part(i: int) -> F.Column:
        return F.coalesce(blank_to_null(F.regexp_extract(path, _EVENT_PATH, i)),
                          blank_to_null(F.regexp_extract(path, _RECORD_PATH, i)))

    return [
        F.try_to_date(part(1), "yyyy-MM-dd").alias("load_date"),
        F.regexp_replace(part(2), "/", "").alias("family"),
        part(3).alias("kind"),
    ]


def _typed(name: str, raw: F.Column) -> F.Column:
    value = blank_to_null(raw)
    if name == "job_date":
        value = F.try_to_date(value, "yyyy-M-d")
    elif name == "log_date":
        value = widen_year(value)
    elif name in ("container_port", "port"):
        value = parse_int(value, "int")
    elif name == "seq":
        value = parse_int(value, "bigint")
    return value.alias(name)


def split_block_event_lines(lines: DataFrame) -> DataFrame:
    """Every record line with its fields split and its field count (``_fields``, ``_n``).

    The fields pass through an explode of one item, as Spark would else move later
    filters below it and split a line anew for every field that they name.
    """
    fields = F.explode(F.array(F.split(strip_cr("line"), r"\|", -1)))
    return (lines.select("path", "line_no", "line", fields.alias("_fields"))
            .withColumn("_n", F.size("_fields")))


def read_block_events(lines: DataFrame) -> DataFrame:
    """Typed block events from record lines ``(path, line_no, line)``.

    Lines of 22 fields map in order; 20-field lines have one container field,
    so the three container columns are NULL and the later fields follow.
    Empty fields are NULL.  Repeated records stay.  Other lines are left to
    :func:`quarantined_event_lines`.  One narrow stage, no shuffle.
    """
    split = split_block_event_lines(lines).where(F.col("_n").isin(20, 22))
    long_form = F.col("_n") == 22
    cols = []
    for i, name in enumerate(RECORD_COLUMNS):
        if i < 7:
            raw = F.col("_fields")[i]
        elif i < 10:
            raw = F.when(long_form, F.col("_fields")[i])
        else:
            raw = F.when(long_form, F.col("_fields")[i]).otherwise(F.col("_fields")[i - 2])
        cols.append(_typed(name, raw))
    return split.select("path", "line_no", *record_origin(F.col("path")), *cols)


def quarantined_event_lines(lines: DataFrame) -> DataFrame:
    """Record lines that are not events, with the reason (``empty`` or ``field_count``)."""
    split = split_block_event_lines(lines)
    empty = strip_cr("line") == ""
    return (split.where(empty | ~F.col("_n").isin(20, 22))
            .select("path", "line_no", "line",
                    F.when(empty, F.lit("empty")).otherwise(
                        F.concat(F.lit("field_count:"), F.col("_n").cast("string")))
                    .alias("reason")))


def write_block_events(events: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Store typed events partitioned by ``load_date``, ``family`` and ``kind``.

    Only the partitions present in ``events`` are replaced (dynamic partition
    overwrite), so rerunning one load date leaves every other date alone.  An
    empty input writes no partition folders and no blank records.  Rows are
    not shuffled for the write: a hot partition value is written by every
    task that holds its rows instead of by one task.
    """
    (events.sortWithinPartitions(*PARTITION_COLUMNS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .format(fmt)
     .save(root))


def write_event_records(events: DataFrame, root: str) -> None:
    """Write typed events as pipe-delimited records, 22 unquoted fields per line.

    Files go to ``<root>/load_date=<d>/family=<f>/kind=<k>/``, replacing only
    the partitions present.  NULL fields are written empty, so
    :func:`read_block_events` reads the records back to the same values.
    """
    records = events.select(*PARTITION_COLUMNS, *[F.col(c).cast("string").alias(c)
                                                 for c in RECORD_COLUMNS])
    (records.sortWithinPartitions(*PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .option("sep", "|").option("quote", "\u0000").option("escape", "\u0000")
     .option("nullValue", "").option("emptyValue", "")
     .csv(root))


def read_stored_block_events(spark: SparkSession, root: str,
                             schema: StructType = BLOCK_EVENT_SCHEMA,
                             fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_block_events` with its declared schema.

    Partition values are typed by the schema, so ``load_date`` comes back as
    a date, and filters on the partition columns prune folders.
    """
    data = (spark.read.schema(schema).format(fmt)
            .option("basePath", root).load(root))
    return data.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
