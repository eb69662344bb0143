"""Block-memory events from YARN-aggregated container logs.

Input is a table of whole log files ``(path, content)``.  The extraction is
one narrow stage per file, with no shuffle:

1. The text is split into *sections* at every line that contains
   ``Container:``.  Each section starts with its container header (the first
   section may be the lines before any header), so every line of a section
   belongs to that section's container and the header is parsed once.
2. Each section's starting line number comes from the positions of the header
   lines, so lines keep their 1-based number in the file (blank lines count).
3. Lines are exploded, tested with a plain substring test, and only the
   candidates are matched against the full line shapes.

Because the container context is attached while a file is still one row, no
line is ever shuffled to rebuild file order, and the cost is linear in the
file's size.  A file is one row, so it must fit in a task (under 2 GB).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yarnlens.functions import patterns
from yarnlens.functions.columns import strip_cr
from yarnlens.functions.scans import keyed_fill_forward, keyed_next
from yarnlens.operators.metadata import accepted_files

ESTIMATE = "estimate"
STORAGE = "storage"
KINDS = (ESTIMATE, STORAGE)

EVENT_FIELDS = ["log_date", "log_clock", "action", "block_id", "node", "port", "stored_as",
                "size", "size_unit", "free", "free_unit"]

JOB_COLUMNS = ["load_date", "family", "job_type", "job_id", "dma_code", "sscm", "job_date",
               "cluster_id", "app_id"]
CONTAINER_COLUMNS = ["container_id", "container_port", "container_host"]
BLOCK_EVENT_COLUMNS = (["source_file", "load_date", "family", "kind"] + JOB_COLUMNS[2:]
                       + CONTAINER_COLUMNS + EVENT_FIELDS + ["seq"])

_SEP = "\t"


def extract_fields(text: Column, pattern: str, names: Sequence[str]) -> Column:
    """A struct of the pattern's groups, named ``names``, found by unanchored search,
    or NULL when the text does not have that shape.  Groups must not capture tabs."""
    groups = shape_groups(text, pattern, len(names))
    return F.when(groups.isNotNull(),
                  F.struct(*[groups[i].alias(name) for i, name in enumerate(names)]))


def _lines_of(content: Column) -> Column:
    """Lines between LF characters; a final LF adds no empty line; no lines if empty."""
    return F.when(content != "", F.split(_without_last_feed(content), "\n", -1)).otherwise(F.array().cast("array<string>"))


def _without_last_feed(content: Column) -> Column:
    return F.when(content.endswith("\n"), F.left(content, F.length(content) - 1)).otherwise(content)


def numbered_lines(files: DataFrame) -> DataFrame:
    """Every line of every file, numbered from 1 (``source_file``, ``seq``, ``line``).

    A trailing carriage return is removed from each line; blank lines count.
    """
    exploded = files.select(
        F.col("path").alias("source_file"),
        F.posexplode(_lines_of(F.col("content"))).alias("pos", "line"))
    return exploded.select("source_file", (F.col("pos") + 1).cast("long").alias("seq"),
                           strip_cr("line").alias("line"))


def header_fields(line: Column) -> Column:
    """Container id, host (first label) and port of a header line; a struct of NULLs if malformed."""
    found = extract_fields(line, patterns.HEADER_PATTERN,
                           ["container_id", "container_host", "container_port"])
    return F.struct(found["container_id"].alias("container_id"),
                    found["container_host"].alias("container_host"),
                    found["container_port"].try_cast("int").alias("container_port"))


def _sections(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per container section of each file, with its lines, its first line number and its header.

    The text is split once, into lines; a section is a slice of them, from its header up to the next one.
    """
    lines = F.col("_lines")
    starts = F.array_compact(F.transform(
        lines, lambda line, i: F.when((i == 0) | line.contains(patterns.HEADER_MARKER), i + 1)))
    sections = F.zip_with(starts, F.slice(starts, 2, F.size(lines)), lambda start, following: F.struct(
        start.alias("start"),
        F.slice(lines, start, F.coalesce(following, F.size(lines) + 1) - start).alias("lines")))
    exploded = (files.select(*columns, _lines_of(F.col("content")).alias("_lines"))
                .select(*columns, F.explode_outer(sections).alias("_section")))
    first_line = F.try_element_at("_section.lines", F.lit(1))
    header = F.when(first_line.contains(patterns.HEADER_MARKER), header_fields(strip_cr(first_line)))
    return exploded.select(*columns, F.col("_section.start").cast("long").alias("_start"),
                           header.alias("_container"), F.col("_section.lines").alias("_lines"))


def lines_with_container(files: DataFrame, columns: Sequence[str] = (), resumed: bool = False,
                         containing: Sequence[str] = ()) -> DataFrame:
    """Every numbered line with the container whose header most recently precedes it.

    A header line carries its own values; a malformed header clears the
    context until the next one; context never passes between files.
    ``columns`` are extra file-level columns to carry along.  With ``resumed``, the texts carry on
    earlier parts of their files: ``lines_before`` counts the lines of those and ``last_container`` is what they end with.
    With ``containing``, only lines that hold one of these texts are kept; others are dropped before anything
    else is done with them.
    """
    carried = ["lines_before", "last_container"] if resumed else []
    sections = _sections(files.withColumnRenamed("path", "source_file"),
                         ["source_file", *columns, *carried])
    if resumed:
        sections = sections.withColumns({"_start": F.col("_start") + F.col("lines_before"),
                                         "_container": F.coalesce("_container", "last_container")})
    exploded = sections.select("source_file", *columns, "_start", "_container",
                               F.posexplode_outer("_lines").alias("_p", "line"))
    kept = exploded.where(F.col("_p").isNotNull())
    if containing:
        kept = kept.where(reduce(or_, [F.col("line").contains(text) for text in containing]))
    return kept.select(
        "source_file", *columns,
        (F.col("_start") + F.col("_p")).cast("long").alias("seq"),
        strip_cr("line").alias("line"),
        F.col("_container.container_id").alias("container_id"),
        F.col("_container.container_host").alias("container_host"),
        F.col("_container.container_port").alias("container_port"),
    )


def _marker(line: Column) -> Column:
    out = None
    for m in patterns.MARKERS:
        out = F.when(line.contains(m), F.lit(m)) if out is None else out.when(line.contains(m), F.lit(m))
    return out


def candidate_lines(lines: DataFrame) -> DataFrame:
    """Lines that could be a header or a block message, by a case-sensitive substring test.

    ``marker`` is the first of ``Container:``, ``memory.MemoryStore:`` and
    ``storage.BlockManagerInfo:`` that the line contains.
    """
    return (lines.withColumn("marker", _marker(F.col("line")))
            .where(F.col("marker").isNotNull()))


def container_headers(lines: DataFrame) -> DataFrame:
    """Every line containing ``Container:``, with its parsed id, host and port."""
    headers = lines.where(F.col("line").contains(patterns.HEADER_MARKER))
    h = header_fields(F.col("line"))
    return headers.select("source_file", "seq", h["container_id"].alias("container_id"),
                          h["container_host"].alias("container_host"),
                          h["container_port"].alias("container_port"),
                          F.col("line").rlike(patterns.HEADER_PATTERN).alias("valid"))


_ESTIMATE_GROUPS = ["log_date", "log_clock", "block_id", "stored_as", "size", "size_unit",
                    "free", "free_unit"]
_STORAGE_GROUPS = ["log_date", "log_clock", "action", "block_id", "node", "port", "size",
                   "size_unit", "free", "free_unit"]


def shape_groups(line: Column, pattern: str, count: int) -> Column:
    """The ``count`` groups of the first match of ``pattern`` in ``line``, as an array
    of text, or NULL when the line does not have that shape.

    One test and one ``regexp_replace`` that joins every group with a tab, so
    the groups cost two regex passes, not one per group.
    """
    joined = _SEP.join(f"${i + 1}" for i in range(count))
    rewritten = F.regexp_replace(line, "(?s)^.*?" + pattern + ".*$", joined)
    return F.when(line.rlike(pattern), F.split(rewritten, _SEP, -1))


def _event_sql(kind: str, groups: str, names: Sequence[str]) -> str:
    """SQL text of one event struct built from a column of group arrays (NULL if no match)."""
    position = {name: i for i, name in enumerate(names)}
    fixed = {"action": "'Block'", "node": "CAST(NULL AS STRING)", "port": "CAST(NULL AS STRING)",
             "stored_as": "CAST(NULL AS STRING)"}
    fields = [f"'kind', '{kind}'"]
    for name in EVENT_FIELDS:
        value = f"{groups}[{position[name]}]" if name in position else fixed[name]
        fields.append(f"'{name}', {value}")
    return f"CASE WHEN {groups} IS NOT NULL THEN named_struct({', '.join(fields)}) END"


def _normalise_kinds(kinds: Iterable[str]) -> set[str]:
    return {k.lower() for k in kinds}


def with_line_events(lines: DataFrame, kinds: Iterable[str] = KINDS) -> DataFrame:
    """``lines`` with ``_events``: every event of each line, as an array.

    The tests are independent, so a line holding both storage shapes gives
    two events.  Each shape is matched once per line in a projection of its
    own, before the events are assembled, so nothing is matched twice, and only
    where the line has the shape's fixed words.
    """
    wanted = _normalise_kinds(kinds)
    line = F.col("line")
    on_estimate = F.lit(ESTIMATE in wanted) & line.contains(patterns.ESTIMATE_MARKER)
    on_storage = F.lit(STORAGE in wanted) & line.contains(patterns.STORAGE_MARKER)
    matched = lines.select(
        "*",
        F.when(on_estimate, shape_groups(line, patterns.ESTIMATE_PATTERN,
                                         len(_ESTIMATE_GROUPS))).alias("_g_estimate"),
        F.when(on_storage & line.contains(" in memory on "),
               shape_groups(line, patterns.ADDED_PATTERN, len(_STORAGE_GROUPS))).alias("_g_added"),
        F.when(on_storage & line.contains(" in memory (size: "),
               shape_groups(line, patterns.REMOVED_PATTERN, len(_STORAGE_GROUPS))).alias("_g_removed"))
    events = F.expr("array_compact(array({}, {}, {}))".format(
        _event_sql(ESTIMATE, "_g_estimate", _ESTIMATE_GROUPS),
        _event_sql(STORAGE, "_g_added", _STORAGE_GROUPS),
        _event_sql(STORAGE, "_g_removed", _STORAGE_GROUPS)))
    return matched.select(*lines.columns, events.alias("_events"))


def block_events(files: DataFrame, kinds: Iterable[str] = KINDS,
                 run_date: str | None = None, resumed: bool = False) -> DataFrame:
    """Typed block-memory events of every accepted log file.

    Each event carries the file's job identity (from its path), its container
    (from the latest header) and its line number.  ``kinds`` picks
    ``estimate`` and/or ``storage`` (any case); other values give no events.
    ``run_date`` is the job date of ``ScRef`` files (default: the load date).
    ``resumed`` is for later parts of files, as in :func:`lines_with_container`.
    """
    candidates = lines_with_container(accepted_files(files, run_date), JOB_COLUMNS, resumed,
                                      [patterns.ESTIMATE_MARKER, patterns.STORAGE_MARKER])
    events = with_line_events(candidates, kinds).select("*", F.explode_outer("_events").alias("_e")).where("_e.kind is not null")
    return events.select(
        "source_file", "load_date", "family", F.col("_e.kind").alias("kind"),
        *JOB_COLUMNS[2:], *CONTAINER_COLUMNS,
        *[F.col(f"_e.{name}").alias(name) for name in EVENT_FIELDS if name != "port"],
        F.col("_e.port").try_cast("int").alias("port"), "seq",
    ).select(*BLOCK_EVENT_COLUMNS)


def unparsed_candidate_lines(files: DataFrame, run_date: str | None = None) -> DataFrame:
    """Candidate block-message lines of accepted files that no event shape parses.

    These show format drift, such as newer loggers or new unit names.
    """
    accepted = accepted_files(files, run_date).select("path", "content")
    lines = candidate_lines(numbered_lines(accepted))
    blocks = lines.where(F.col("marker").isin(patterns.ESTIMATE_MARKER, patterns.STORAGE_MARKER))
    # An explode between the match and the filter keeps Spark from matching again in the filter.
    events = with_line_events(blocks).select("*", F.explode_outer("_events").alias("_e"))
    return events.where("_e.kind is null").select("source_file", "seq", "line", "marker")


def log_level_counts(files: DataFrame, run_date: str | None = None) -> DataFrame:
    """Lines per severity (INFO, WARN, ERROR, DEBUG, TRACE) in each accepted log file."""
    accepted = accepted_files(files, run_date).select("path", "content")
    level = F.regexp_extract("line", patterns.LEVEL_PATTERN, 1)
    return (numbered_lines(accepted)
            .select("source_file", level.alias("level"))
            .where(F.col("level") != "")
            .groupBy("source_file", "level")
            .agg(F.count(F.lit(1)).alias("lines")))


def last_header(content: Column) -> Column:
    """The last line of a text that contains ``Container:``, without its carriage return; NULL without one."""
    marker = patterns.HEADER_MARKER
    after = F.substring_index(content, marker, -1)
    before = F.left(content, F.length(content) - F.length(after) - len(marker))
    line = F.concat(F.substring_index(before, "\n", -1), F.lit(marker), F.substring_index(after, "\n", 1))
    return F.when(content.contains(marker), strip_cr(line))


def line_count(content: Column) -> Column:
    """Number of lines of a file, as :func:`numbered_lines` counts them, without
    splitting it: the LF characters, plus one for a last line without LF."""
    feeds = F.octet_length(content) - F.octet_length(F.replace(content, F.lit("\n"), F.lit("")))
    unterminated = (content != "") & ~content.endswith("\n")
    return (feeds + F.when(unterminated, F.lit(1)).otherwise(F.lit(0))).cast("long")


__all__ = [
    "extract_fields", "numbered_lines", "lines_with_container", "candidate_lines",
    "container_headers", "with_line_events",
    "block_events", "unparsed_candidate_lines", "log_level_counts", "line_count",
    "attach_container", "block_events_from_lines", "log_gaps", "log_errors",
]


def attach_container(lines: DataFrame, slices: int | None = None) -> DataFrame:
    """Numbered lines ``(source_file, seq, line)`` with the container of the latest header
    at or before each line, for lines read without their whole file.

    Header structs are carried forward per file by a sliced scan
    (:func:`yarnlens.functions.scans.keyed_fill_forward`), so one very large
    file is spread over many tasks.  A malformed header carries a struct of
    NULLs, which clears the context.
    """
    line = F.col("line")
    staged = lines.withColumn(
        "_header", F.when(line.contains(patterns.HEADER_MARKER), header_fields(line)))
    filled = keyed_fill_forward(staged, ["source_file"], ["seq"], "_header", "_container", slices)
    return filled.select(*lines.columns,
                         F.col("_container.container_id").alias("container_id"),
                         F.col("_container.container_host").alias("container_host"),
                         F.col("_container.container_port").alias("container_port"))


def block_events_from_lines(lines: DataFrame, kinds: Iterable[str] = KINDS,
                            run_date: str | None = None, slices: int | None = None) -> DataFrame:
    """:func:`block_events` for numbered lines, such as :func:`yarnlens.sources.text.read_log_lines`
    gives for files too large to read whole.

    Only header and candidate lines take part in the container scan and are
    stored by it.  Names are parsed once per file, from the stored lines.
    """
    line = F.col("line")
    on_block = line.contains(patterns.ESTIMATE_MARKER) | line.contains(patterns.STORAGE_MARKER)
    with_container = attach_container(lines.where(line.contains(patterns.HEADER_MARKER) | on_block), slices)
    paths = with_container.select(F.col("source_file").alias("path")).distinct()
    named = accepted_files(paths, run_date).select(F.col("path").alias("source_file"), *JOB_COLUMNS)
    candidates = with_container.where(on_block).join(named, "source_file")
    events = with_line_events(candidates, kinds).select("*", F.explode_outer("_events").alias("_e")).where("_e.kind is not null")
    return events.select(
        "source_file", "load_date", "family", F.col("_e.kind").alias("kind"),
        *JOB_COLUMNS[2:], *CONTAINER_COLUMNS,
        *[F.col(f"_e.{name}").alias(name) for name in EVENT_FIELDS if name != "port"],
        F.col("_e.port").try_cast("int").alias("port"), "seq",
    ).select(*BLOCK_EVENT_COLUMNS)


_LINE_STAMP = r"^([0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"


def log_gaps(files: DataFrame, run_date: str | None = None) -> DataFrame:
    """Per accepted log file and container, the longest quiet gap between consecutive
    timestamped lines and the line it follows, to find hung executors.

    Lines count when they start with ``yy/MM/dd HH:mm:ss``; lines before the
    first header form their own group (NULL container).  The next timestamped
    line comes from a sliced scan, and the per-container summary is a partial
    aggregate.  Ties between equal gaps go to the earliest line.
    """
    accepted = accepted_files(files, run_date).select("path", "content")
    lines = lines_with_container(accepted)
    stamp = F.regexp_extract("line", _LINE_STAMP, 1)
    timed = (lines.where(stamp != "")
             .select("source_file", "container_id", "seq",
                     F.try_to_timestamp(stamp, F.lit("yy/MM/dd HH:mm:ss")).alias("ts"))
             .where(F.col("ts").isNotNull()))
    key = ["source_file", "container_id"]
    paired = keyed_next(timed, key, ["seq"], ["ts"], "_next")
    gap = F.unix_seconds(F.col("_next.ts")) - F.unix_seconds(F.col("ts"))
    ranked = paired.withColumn("_gap", gap)
    widest = F.max_by(F.struct("seq", "ts"),
                      F.struct(F.col("_gap"), -F.col("seq")))
    return (ranked.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("timed_lines"), F.max("_gap").alias("longest_gap_s"),
                 F.when(F.max("_gap").isNotNull(), widest).alias("_at"))
            .select(*key, "timed_lines", "longest_gap_s",
                    F.col("_at.seq").alias("gap_after_seq"), F.col("_at.ts").alias("gap_after_ts")))


def log_message_templates(files: DataFrame) -> DataFrame:
    """Log messages grouped by severity and template, to spot new formats and rare messages.

    A template is the message with every space-separated piece that holds a
    digit replaced by ``*``.  Lines are counted per file first, so a common
    message costs one row per file in the second grouping.
    """
    message = F.regexp_replace(F.regexp_replace("line", patterns.LEVEL_PATTERN, ""), "^ ", "")
    lines = (numbered_lines(accepted_files(files).select("path", "content"))
             .select(F.col("source_file").alias("path"), F.regexp_extract("line", patterns.LEVEL_PATTERN, 1).alias("level"),
                     F.regexp_replace(message, "(?<![^ ])[^ 0-9]*[0-9][^ ]*", "*").alias("template"))
             .where("level <> ''"))
    per_file = accepted_files(lines.groupBy("path", "level", "template").agg(F.count(F.lit(1)).alias("lines")))
    return (per_file.groupBy("level", "template")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
                 F.min("load_date").alias("first_load_date"), F.max("load_date").alias("last_load_date")))


def log_errors(files: DataFrame, run_date: str | None = None) -> DataFrame:
    """Per accepted log file with ERROR lines: their number, and the first one by time with its container and cause.

    ``error_seq, error_line, container_id`` describe the ERROR line with the earliest stamp (then line number), as
    containers follow each other in a file.  ``cause`` is what the last ``Caused by: `` line below it says, up to the
    next line with a severity or a container header; NULL without one.

    A file is cut at container headers and then at lines with a severity, so every message holds its own
    stack trace, and nothing is shuffled but one row per file.
    """
    accepted = accepted_files(files, run_date).select(F.col("path").alias("source_file"), "content")
    sections = _sections(accepted, ["source_file"]).where(
        F.exists("_lines", lambda line: line.contains(" ERROR")))
    # Lines carry their position through the cut.
    numbered = F.array_join(F.transform("_lines", lambda line, i: F.concat(i.cast("string"), F.lit("\t"), strip_cr(line))), "\n")
    severity = patterns.LEVEL_PATTERN.removeprefix("^")
    messages = sections.select("source_file", "_start", "_container",
                               F.explode(F.split(numbered, f"\n(?=[0-9]+\t{severity})", -1)).alias("_message"))
    head = F.substring_index("_message", "\n", 1)
    line = F.regexp_replace(head, "^[0-9]+\t", "")
    cause = F.regexp_extract("_message", "(?s)^.*\n[0-9]+\tCaused by: ([^\n]*)", 1)
    has_cause = F.col("_message").rlike("\n[0-9]+\tCaused by: ")
    errors = messages.where(F.regexp_extract(head, f"^[0-9]+\t{severity}", 1) == "ERROR")
    first = F.min(F.struct(
        F.substring(line, 1, 17).alias("stamp"), (F.col("_start") + F.substring_index(head, "\t", 1).cast("long")).alias("error_seq"),
        line.alias("error_line"), F.col("_container.container_id").alias("container_id"), F.when(has_cause, cause).alias("cause")))
    return (errors.groupBy("source_file").agg(F.count(F.lit(1)).alias("errors"), first.alias("_first"))
            .select("source_file", "errors", "_first.error_seq", "_first.error_line", "_first.container_id", "_first.cause"))
