"""The log-file jobs restated as DuckDB SQL over the raw ``log_files`` table.

Where the Spark jobs in :mod:`yarnlens.operators.extract` attach containers
while a file is still one row, these statements use a window over numbered
lines instead (``last_value ... IGNORE NULLS``), and they match each line
shape with RE2 rather than Java regular expressions.  Both must agree.
"""

from yarnlens.functions import patterns

_LAYOUT = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)/[^/]+$"
# RE2 has no look-ahead: the port must be followed by white space or the end.
_HEADER = r"Container: container_(\S+) on ([^.\s]+)\S*_([0-9]+)(?:\s|$)"
_STAMP = r"([0-9]{2}/[0-9]{2}/[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[.,][0-9]+)?"
_QTY = r"(-?[0-9]+(?:\.[0-9]+)?) (\w+)"
_ESTIMATE = (_STAMP + r" INFO memory\.MemoryStore: Block (\w+) stored as (\w+) in memory "
             r"\(estimated size " + _QTY + r", free " + _QTY + r"\)")
_ADDED = (_STAMP + r" INFO storage\.BlockManagerInfo: (\w+) (\w+) in memory on (\S+):([0-9]+) "
          r"\(size: " + _QTY + r", free: " + _QTY + r"\)")
_REMOVED = (_STAMP + r" INFO storage\.BlockManagerInfo: (\w+) (\w+) on (\S+):([0-9]+) in memory "
            r"\(size: " + _QTY + r", free: " + _QTY + r"\)")
_LEVEL = patterns.LEVEL_PATTERN


def _q(s: str) -> str:
    return s.replace("'", "''")


#: Numbered lines of every file (``lines``: source_file, seq, line).
LINES_CTE = r"""
files_ AS (
  SELECT path, content,
         CASE WHEN content = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END AS ls
  FROM log_files
),
lines AS (
  SELECT path AS source_file, unnest(range(1, len(ls) + 1)) AS seq,
         regexp_replace(unnest(ls), '\r$', '') AS line
  FROM files_
)"""

#: Job identity of every file (``ident``), with ``reject_reason`` NULL when accepted.
IDENTITY_CTE = rf"""
named AS (
  SELECT path,
         TRY_CAST(nullif(regexp_extract(path, '{_LAYOUT}', 1), '') AS DATE) AS load_date,
         nullif(regexp_extract(path, '{_LAYOUT}', 2), '') AS folder,
         string_split(replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''),
                              '.log', ''), '_') AS p
  FROM log_files
),
named2 AS (
  SELECT *, p[1] AS prefix, len(p) AS n,
         CASE regexp_extract(folder, '^sc/([0-9]+)$', 1)
           WHEN '86' THEN 'Daily' WHEN '87' THEN 'NSI Weekly' WHEN '88' THEN 'Cal Weekly'
           WHEN '89' THEN 'NSI Monthly' WHEN '90' THEN 'Cal Monthly' END AS label
  FROM named
),
dated AS (
  SELECT *,
         CASE WHEN regexp_matches(p[5], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(p[5] AS DATE) END AS d4,
         CASE WHEN regexp_matches(p[6], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(p[6] AS DATE) END AS d5
  FROM named2
),
ident AS (
  SELECT path, load_date, replace(folder, '/', '') AS family,
         CASE WHEN prefix = 'DXG' THEN 'DXG' WHEN prefix = 'SC' THEN 'SC' || label
              WHEN prefix = 'ScRef' THEN 'ScRef' END AS job_type,
         p[2] AS job_id,
         CASE WHEN prefix IN ('DXG', 'SC') THEN p[3] END AS dma_code,
         CASE WHEN prefix IN ('DXG', 'SC') THEN p[4] END AS sscm,
         CASE WHEN prefix = 'DXG' THEN d4 WHEN prefix = 'SC' THEN d5
              WHEN prefix = 'ScRef' THEN load_date END AS job_date,
         CASE WHEN prefix = 'DXG' THEN p[7] WHEN prefix = 'SC' THEN p[8]
              WHEN prefix = 'ScRef' THEN p[4] END AS cluster_id,
         CASE WHEN prefix = 'DXG' THEN p[8] WHEN prefix = 'SC' THEN p[9]
              WHEN prefix = 'ScRef' THEN p[5] END AS app_id,
         CASE WHEN prefix IS NULL OR prefix NOT IN ('DXG', 'SC', 'ScRef') THEN 'unknown_prefix'
              WHEN n < CASE prefix WHEN 'DXG' THEN 8 WHEN 'SC' THEN 9 ELSE 5 END THEN 'too_few_parts'
              WHEN prefix = 'SC' AND label IS NULL THEN 'no_cadence'
              WHEN prefix = 'DXG' AND d4 IS NULL THEN 'bad_date'
              WHEN prefix = 'SC' AND (d4 IS NULL OR d5 IS NULL) THEN 'bad_date' END AS reject_reason
  FROM dated
)"""

#: Lines with their container (``lwc``) via a fill-forward window.
LINES_WITH_CONTAINER_CTE = rf"""{LINES_CTE},
hdr AS (
  SELECT source_file, seq, line,
         CASE WHEN contains(line, 'Container:') THEN
           CASE WHEN regexp_matches(line, '{_HEADER}') THEN
             struct_pack(container_id := regexp_extract(line, '{_HEADER}', 1),
                         container_host := regexp_extract(line, '{_HEADER}', 2),
                         container_port := TRY_CAST(regexp_extract(line, '{_HEADER}', 3) AS INTEGER))
           ELSE struct_pack(container_id := NULL::VARCHAR, container_host := NULL::VARCHAR,
                            container_port := NULL::INTEGER) END
         END AS h
  FROM lines
),
lwc AS (
  SELECT source_file, seq, line,
         last_value(h IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM hdr
)"""

NUMBERED_LOG_LINES = f"WITH {LINES_CTE} SELECT source_file, CAST(seq AS BIGINT) AS seq, line FROM lines"

_MARKER = ("CASE WHEN contains(line, 'Container:') THEN 'Container:' "
           "WHEN contains(line, 'memory.MemoryStore:') THEN 'memory.MemoryStore:' "
           "WHEN contains(line, 'storage.BlockManagerInfo:') THEN 'storage.BlockManagerInfo:' END")

CANDIDATE_LINES = f"""WITH {LINES_CTE}
SELECT source_file, CAST(seq AS BIGINT) AS seq, line, {_MARKER} AS marker
FROM lines WHERE {_MARKER} IS NOT NULL"""

CONTAINER_HEADERS = f"""WITH {LINES_CTE}
SELECT source_file, CAST(seq AS BIGINT) AS seq,
       CASE WHEN regexp_matches(line, '{_HEADER}') THEN regexp_extract(line, '{_HEADER}', 1) END AS container_id,
       CASE WHEN regexp_matches(line, '{_HEADER}') THEN regexp_extract(line, '{_HEADER}', 2) END AS container_host,
       CASE WHEN regexp_matches(line, '{_HEADER}') THEN TRY_CAST(regexp_extract(line, '{_HEADER}', 3) AS INTEGER) END
         AS container_port,
       regexp_matches(line, '{_HEADER}') AS valid
FROM lines WHERE contains(line, 'Container:')"""

LINES_WITH_CONTAINER = f"""WITH {LINES_WITH_CONTAINER_CTE}
SELECT source_file, CAST(seq AS BIGINT) AS seq, line, c.container_id AS container_id,
       c.container_host AS container_host, c.container_port AS container_port
FROM lwc"""

LOG_JOB_METADATA = f"""WITH {IDENTITY_CTE}
SELECT path AS source_file, load_date, family, job_type, job_id, dma_code, sscm, job_date,
       cluster_id, app_id
FROM ident WHERE reject_reason IS NULL"""

REJECTED_LOG_FILES = f"""WITH {IDENTITY_CTE}
SELECT path AS source_file, reject_reason AS reason FROM ident WHERE reject_reason IS NOT NULL"""


def _events_select(pattern: str, kind: str) -> str:
    n = 8 if kind == "estimate" else 10
    names = ", ".join(f"'g{i}'" for i in range(1, n + 1))

    def g(i: int) -> str:
        return f"regexp_extract(line, '{pattern}', [{names}]).g{i}"

    if kind == "estimate":
        cols = (f"'estimate' AS kind, {g(1)} AS log_date, {g(2)} AS log_clock, 'Block' AS action, "
                f"{g(3)} AS block_id, NULL::VARCHAR AS node, NULL::INTEGER AS port, {g(4)} AS stored_as, "
                f"{g(5)} AS size, {g(6)} AS size_unit, {g(7)} AS free, {g(8)} AS free_unit")
        marker = "memory.MemoryStore:"
    else:
        cols = (f"'storage' AS kind, {g(1)} AS log_date, {g(2)} AS log_clock, {g(3)} AS action, "
                f"{g(4)} AS block_id, {g(5)} AS node, TRY_CAST({g(6)} AS INTEGER) AS port, "
                f"NULL::VARCHAR AS stored_as, {g(7)} AS size, {g(8)} AS size_unit, {g(9)} AS free, "
                f"{g(10)} AS free_unit")
        marker = "storage.BlockManagerInfo:"
    return (f"SELECT source_file, seq, c, {cols} FROM lwc "
            f"WHERE contains(line, '{marker}') AND regexp_matches(line, '{pattern}')")


BLOCK_EVENTS_CTE = f"""{LINES_WITH_CONTAINER_CTE},
{IDENTITY_CTE.strip()},
ev AS (
  {_events_select(_ESTIMATE, 'estimate')}
  UNION ALL {_events_select(_ADDED, 'storage')}
  UNION ALL {_events_select(_REMOVED, 'storage')}
),
be AS (
  SELECT e.source_file, i.load_date, i.family, e.kind, i.job_type, i.job_id, i.dma_code, i.sscm,
         i.job_date, i.cluster_id, i.app_id, e.c.container_id AS container_id,
         e.c.container_port AS container_port, e.c.container_host AS container_host,
         e.log_date, e.log_clock, e.action, e.block_id, e.node, e.port, e.stored_as, e.size,
         e.size_unit, e.free, e.free_unit, CAST(e.seq AS BIGINT) AS seq
  FROM ev e JOIN ident i ON i.path = e.source_file
  WHERE i.reject_reason IS NULL
)"""

BLOCK_EVENTS = f"WITH {BLOCK_EVENTS_CTE} SELECT * FROM be"

UNPARSED_CANDIDATE_LINES = f"""WITH {LINES_CTE},
{IDENTITY_CTE.strip()}
SELECT l.source_file, CAST(l.seq AS BIGINT) AS seq, l.line,
       {_MARKER.replace('line', 'l.line')} AS marker
FROM lines l JOIN ident i ON i.path = l.source_file
WHERE i.reject_reason IS NULL
  AND {_MARKER.replace('line', 'l.line')} IN ('memory.MemoryStore:', 'storage.BlockManagerInfo:')
  AND NOT (contains(l.line, 'memory.MemoryStore:') AND regexp_matches(l.line, '{_ESTIMATE}'))
  AND NOT (contains(l.line, 'storage.BlockManagerInfo:') AND regexp_matches(l.line, '{_ADDED}'))
  AND NOT (contains(l.line, 'storage.BlockManagerInfo:') AND regexp_matches(l.line, '{_REMOVED}'))"""

LOG_LEVEL_COUNTS = f"""WITH {LINES_CTE},
{IDENTITY_CTE.strip()}
SELECT l.source_file, regexp_extract(l.line, '{_q(_LEVEL)}', 1) AS level, count(*) AS lines
FROM lines l JOIN ident i ON i.path = l.source_file
WHERE i.reject_reason IS NULL AND regexp_extract(l.line, '{_q(_LEVEL)}', 1) <> ''
GROUP BY 1, 2"""

LOG_FILE_INVENTORY = f"""WITH {IDENTITY_CTE},
sized AS (
  SELECT f.path, i.load_date, i.family, i.reject_reason, f.content,
         CAST(octet_length(encode(f.content)) AS BIGINT) AS bytes,
         CAST(CASE WHEN f.content = '' THEN 0
                   ELSE len(string_split(regexp_replace(f.content, '\\n$', ''), chr(10))) END AS BIGINT) AS lines
  FROM log_files f JOIN ident i ON i.path = f.path
  WHERE i.load_date IS NOT NULL
),
first_seen AS (SELECT content, min(load_date) AS first_date FROM sized GROUP BY content)
SELECT s.load_date, s.family, count(*) AS files, sum(s.bytes) AS bytes, sum(s.lines) AS lines,
       count(*) FILTER (WHERE s.reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE s.reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE fs.first_date < s.load_date) AS duplicates
FROM sized s JOIN first_seen fs ON fs.content = s.content
GROUP BY s.load_date, s.family"""

DAILY_LOG_EXTRACT = f"""WITH {BLOCK_EVENTS_CTE}
SELECT * FROM be
WHERE regexp_matches(source_file, '/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/(dxg|sc/86|sc/87)/[^/]+$')"""

LOG_GAPS = f"""WITH {LINES_WITH_CONTAINER_CTE},
{IDENTITY_CTE.strip()},
t_ AS (
  SELECT l.source_file, l.c.container_id AS container_id, l.seq,
         try_strptime('20' || regexp_extract(l.line, '^([0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1),
                      '%Y/%m/%d %H:%M:%S') AS ts
  FROM lwc l JOIN ident i ON i.path = l.source_file
  WHERE i.reject_reason IS NULL
    AND regexp_matches(l.line, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
g_ AS (
  SELECT *, CAST(epoch(lead(ts) OVER w) - epoch(ts) AS BIGINT) AS gap
  FROM t_ WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY source_file, container_id ORDER BY seq)
),
r_ AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, container_id
                               ORDER BY gap DESC NULLS LAST, seq) AS rn,
         count(*) OVER (PARTITION BY source_file, container_id) AS timed_lines,
         max(gap) OVER (PARTITION BY source_file, container_id) AS longest_gap_s
  FROM g_
)
SELECT source_file, container_id, timed_lines, longest_gap_s,
       CASE WHEN longest_gap_s IS NOT NULL THEN seq END AS gap_after_seq,
       CASE WHEN longest_gap_s IS NOT NULL THEN ts END AS gap_after_ts
FROM r_ WHERE rn = 1"""


def _from_log_ranking() -> str:
    power = ("CASE {u} WHEN 'B' THEN 0 WHEN 'KB' THEN 1 WHEN 'MB' THEN 2 WHEN 'GB' THEN 3 "
             "WHEN 'TB' THEN 4 END")
    size = ("CASE WHEN isfinite(TRY_CAST(size AS DOUBLE)) THEN TRY_CAST(size AS DOUBLE) END"
            f" * pow(1024.0, {power.format(u='size_unit')})")
    free = ("CASE WHEN isfinite(TRY_CAST(free AS DOUBLE)) THEN TRY_CAST(free AS DOUBLE) END"
            f" * pow(1024.0, {power.format(u='free_unit')} - 1)")
    return f"""WITH {BLOCK_EVENTS_CTE},
totals AS (
  SELECT job_type, dma_code, node, port, log_clock,
         sum({size}) / 1048576.0 AS total_size_mb, sum({free}) / 1048576.0 AS total_free_gb
  FROM be WHERE kind = 'storage' GROUP BY job_type, dma_code, node, port, log_clock
)
SELECT CAST(row_number() OVER (ORDER BY total_size_mb DESC NULLS LAST, job_type ASC NULLS FIRST,
         dma_code ASC NULLS FIRST, node ASC NULLS FIRST, port ASC NULLS FIRST,
         log_clock ASC NULLS FIRST) AS BIGINT) AS rank,
       job_type, dma_code, node, port, log_clock, total_size_mb, total_free_gb
FROM totals ORDER BY rank"""


LOG_MEMORY_RANKING = _from_log_ranking()
