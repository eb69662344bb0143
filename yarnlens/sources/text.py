"""Readers that turn files into the record tables the jobs consume.

The jobs take DataFrames, not paths, so the same code runs on files read
here, on tables already landed in a warehouse, and on test tables:

* log files:      ``(path string, content string)``, one row per file;
* line records:   ``(path string, line_no bigint, line string)``, one row per
  line of a file, numbered from one;
* JSON records:   ``(path string, record string)``, one row per JSON line.

A whole file is one row, so a single file must fit in a task's memory and
stay under 2 GB; the jobs scale with the number of files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_log_files(spark: SparkSession, paths: str | Iterable[str],
                   recursive: bool = False) -> DataFrame:
    """One row per file: its path and full text (``path``, ``content``).

    Folders are listed one level deep unless ``recursive`` is set.  Empty
    files are skipped by Spark's text source.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.text(_as_list(paths), wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("value").alias("content"))


def read_line_records(spark: SparkSession, paths: str | Iterable[str],
                      recursive: bool = False) -> DataFrame:
    """One row per line of each file (``path``, ``line_no``, ``line``).

    Text sources carry no row index, so each file is read whole and its lines
    are numbered in the same task, with no shuffle.  A final newline adds no
    empty line.
    """
    files = read_log_files(spark, paths, recursive)
    content = F.col("content")
    body = F.regexp_replace(content, "\n\\z", "")
    lines = F.when(content != "", F.split(body, "\n", -1)).otherwise(
        F.array().cast("array<string>"))
    return (files
            .select("path", F.posexplode(lines).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def read_json_records(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row per JSON line, unparsed (``path``, ``record``)."""
    lines = spark.read.text(_as_list(paths))
    return lines.select(F.col("_metadata.file_path").alias("path"),
                        F.col("value").alias("record"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed record table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The paths that exist, checked with the Hadoop file system of each path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            found.append(p)
    return found


def read_daily_logs(spark: SparkSession, root: str, load_date: str,
                    families: Iterable[str] = ("dxg", "sc/86", "sc/87")) -> DataFrame:
    """One load date's log files from ``<root>/<load_date>/<family>/``, one row per file.

    Only files directly inside each family folder are read; a family folder
    that does not exist that day is skipped, and a day with none gives no rows.
    """
    folders = existing_paths(spark, [f"{root.rstrip('/')}/{load_date}/{f.strip('/')}"
                                     for f in families])
    if not folders:
        return spark.createDataFrame([], "path string, content string")
    return read_log_files(spark, folders)


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames to SQL as temporary views named by the keywords."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def read_log_lines(spark: SparkSession, paths: str | Iterable[str],
                   recursive: bool = False) -> DataFrame:
    """Every line of the log files under ``paths``, numbered from 1 per file,
    without reading any file whole (``source_file``, ``seq``, ``line``).

    Files are read in splits, as any text file is, so a very large file is
    spread over many tasks.  A first pass only counts the lines of each split,
    which gives each split its offset in its file; the second numbers the lines
    as it reads them, so nothing but the counts is stored.  Both passes use one
    file listing and so the same splits.  Lines end at LF and a trailing CR is removed.
    """
    from yarnlens.functions.ordering import join_back
    from yarnlens.session import shared_dir

    shared_dir(spark)
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(_as_list(paths))
    tagged = raw.select(F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_row"),
                        F.regexp_replace("value", "\r\\z", "").alias("line"))
    sizes = tagged.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_rows"),
                                                         F.min("_row").alias("_first"))
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("source_file", "_split", "_first",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")).checkpoint()
    joined = join_back(tagged, offsets, ["source_file", "_split"])
    seq = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long")
    return joined.select("source_file", seq.alias("seq"), "line")


def list_files(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Paths of the files directly inside each folder (names starting with ``_`` or ``.`` skipped)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")):
                found.append(status.getPath().toString())
    return found


def read_dated_lines(spark: SparkSession, root: str, column: str = "line", folder: str | None = None) -> DataFrame:
    """``path`` and text of every line of the files anywhere under ``root``, read in splits; no rows if it doesn't exist.

    Lines end at LF; a CR stays.  Date folders written by Spark (``run_date=2024-03-07``) count as plain ones
    (``2024-03-07``).  ``folder`` is a pattern that a file's path must match; other files are not read.
    """
    if not existing_paths(spark, [root]):
        return spark.createDataFrame([], f"path string, {column} string")
    path = F.col("_metadata.file_path")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    chosen = lines if folder is None else lines.where(path.rlike(folder))
    return chosen.select(F.regexp_replace(path, "/run_date=", "/").alias("path"), F.col("value").alias(column))
