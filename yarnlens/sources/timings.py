"""Per-market and per-station stage run times: headerless CSV, one line per run.

Lines are ``coll,market_name,market_code,collection_date,start,end,time_taken``
(stations add ``station`` after the collection date).  Market names holding
commas are double-quoted.  Header lines (first field ``coll``) and empty
lines are skipped; lines with another field count are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.columns import blank_to_null, date_folder, parse_int, strip_cr

#: One CSV field after its comma: a double-quoted text (quotes doubled inside) or plain text.
CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'

MARKET_FIELDS = ["coll", "market_name", "market_code", "collection_date", "start_time",
                 "end_time", "time_taken"]
STATION_FIELDS = ["coll", "market_name", "market_code", "collection_date", "station",
                  "start_time", "end_time", "time_taken"]


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed, as an array of text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(r'^".*"$'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'))
        .otherwise(f))


def _split(lines: DataFrame) -> DataFrame:
    text = strip_cr("line")
    fields = csv_fields(text)
    return lines.select("path", text.alias("_text"), fields.alias("_fields"))


def _data_lines(split: DataFrame) -> DataFrame:
    return split.where((F.col("_text") != "") & (F.col("_fields")[0] != "coll"))


def read_run_times(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Typed run times from CSV lines ``(path, line)``; ``fields`` names the columns."""
    rows = _data_lines(_split(lines)).where(F.size("_fields") == len(fields))
    cols = [blank_to_null(F.col("_fields")[i]).alias(name) for i, name in enumerate(fields[:-1])]
    taken = parse_int(F.col("_fields")[len(fields) - 1], "int").alias(fields[-1])
    return rows.select(date_folder("path").alias("run_date"), *cols, taken)


def quarantined_run_times(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Data lines whose field count is not ``len(fields)``, with path, line and the count."""
    rows = _data_lines(_split(lines)).where(F.size("_fields") != len(fields))
    return rows.select("path", F.col("_text").alias("line"),
                       F.concat(F.lit("field_count:"), F.size("_fields").cast("string"))
                       .alias("reason"))


def read_extraction_times(lines: DataFrame) -> DataFrame:
    """Per-market data-extraction run times."""
    return read_run_times(lines, MARKET_FIELDS)


def read_market_times(lines: DataFrame) -> DataFrame:
    """Per-market processing run times."""
    return read_run_times(lines, MARKET_FIELDS)


def read_station_times(lines: DataFrame) -> DataFrame:
    """Per-station processing run times."""
    return read_run_times(lines, STATION_FIELDS)
