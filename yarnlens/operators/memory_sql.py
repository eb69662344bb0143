"""The block-event reports restated as DuckDB SQL over the raw record tables.

Each constant is a complete query over a view named ``event_lines`` (the
record lines ``path, line_no, line``).  It states what the Spark report in
:mod:`yarnlens.operators.memory` returns, in another engine, so tests can
compare the two.  The shared prefix :data:`ENRICHED_EVENTS_CTE` parses and
enriches records exactly as :func:`yarnlens.sources.block_events.read_block_events`
and :func:`yarnlens.operators.memory.enrich_events` do.
"""

_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/(dxg|sc/[0-9]+)/(estimate|storage)2/[^/]*$"


def _field(i: int) -> str:
    """Field ``i`` (0-based) of a record, shifted for 20-field records past the container."""
    if i < 7:
        return f"f[{i + 1}]"
    if i < 10:
        return f"CASE WHEN n = 22 THEN f[{i + 1}] END"
    return f"CASE WHEN n = 22 THEN f[{i + 1}] ELSE f[{i - 1}] END"


def _int(expr: str, typ: str = "INTEGER") -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST(trim({expr}) AS {typ}) END")


_NAMES = ["job_type", "job_id", "dma_code", "sscm", "job_date", "cluster_id", "app_id",
          "container_id", "container_port", "container_host", "log_date", "log_clock",
          "action", "block_id", "node", "port", "stored_as", "size", "size_unit", "free",
          "free_unit", "seq"]


def _typed(i: int, name: str) -> str:
    raw = f"nullif({_field(i)}, '')"
    if name == "job_date":
        m = rf"regexp_extract({raw}, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', ['y', 'm', 'd'])"
        return (f"TRY_CAST(CASE WHEN regexp_matches({raw}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
                f"THEN printf('%s-%02d-%02d', {m}.y, CAST({m}.m AS INTEGER), CAST({m}.d AS INTEGER)) END AS DATE) AS {name}")
    if name == "log_date":
        return (f"CASE WHEN regexp_matches({raw}, '^[0-9]/[0-9]{{2}}/[0-9]{{2}}$') THEN '1' || {raw} "
                f"ELSE {raw} END AS {name}")
    if name in ("container_port", "port"):
        return f"{_int(raw)} AS {name}"
    if name == "seq":
        return f"{_int(raw, 'BIGINT')} AS {name}"
    return f"{raw} AS {name}"


#: Typed block events (``rbe``) from the record lines.
BLOCK_EVENTS_CTE = f"""
el AS (
  SELECT path, line_no, line,
         string_split(regexp_replace(line, '\\r$', ''), '|') AS f,
         len(string_split(regexp_replace(line, '\\r$', ''), '|')) AS n
  FROM event_lines
),
rbe AS (
  SELECT path, line_no,
         TRY_CAST(nullif(regexp_extract(path, '{_PATH}', 1), '') AS DATE) AS load_date,
         nullif(replace(regexp_extract(path, '{_PATH}', 2), '/', ''), '') AS family,
         nullif(regexp_extract(path, '{_PATH}', 3), '') AS kind,
         {', '.join(_typed(i, n) for i, n in enumerate(_NAMES))}
  FROM el WHERE n IN (20, 22)
)"""


def _unit_power(unit: str) -> str:
    return (f"CASE {unit} WHEN 'B' THEN 0 WHEN 'KB' THEN 1 WHEN 'MB' THEN 2 "
            f"WHEN 'GB' THEN 3 WHEN 'TB' THEN 4 END")


def _enriched_cte(legacy: bool) -> str:
    if legacy:
        size = ("CASE size_unit WHEN 'KB' THEN size_value * 1024 WHEN 'MB' THEN size_value * 1048576 "
                "ELSE size_value END")
        free = ("CASE free_unit WHEN 'MB' THEN free_value * 1024 WHEN 'GB' THEN free_value * 1048576 "
                "ELSE free_value END")
    else:
        size = f"size_value * pow(1024.0, {_unit_power('size_unit')})"
        free = f"free_value * pow(1024.0, {_unit_power('free_unit')} - 1)"
    return f"""{BLOCK_EVENTS_CTE},
num AS (
  SELECT *,
         CASE WHEN regexp_matches(log_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}$')
               AND regexp_matches(log_clock, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN try_strptime('20' || log_date || ' ' || log_clock, '%Y/%m/%d %H:%M:%S') END AS log_ts,
         size || ' ' || size_unit AS allocated_size,
         free || ' ' || free_unit AS free_size,
         CASE WHEN isfinite(TRY_CAST(size AS DOUBLE)) THEN TRY_CAST(size AS DOUBLE) END AS size_value,
         CASE WHEN isfinite(TRY_CAST(free AS DOUBLE)) THEN TRY_CAST(free AS DOUBLE) END AS free_value
  FROM rbe
),
enr AS (
  SELECT path, line_no, load_date, family, kind, job_type, job_id, dma_code, sscm, job_date,
         cluster_id, app_id, container_id, container_port, container_host, log_date, log_clock,
         action, block_id, node, port, stored_as, size, size_unit, free, free_unit, seq,
         log_ts, CAST(epoch(log_ts) AS BIGINT) AS log_epoch_s,
         allocated_size, free_size, size_value, free_value,
         {size} AS size_in_bytes,
         {free} AS free_in_kb
  FROM num
)"""


ENRICHED_EVENTS_CTE = _enriched_cte(False)
LEGACY_ENRICHED_EVENTS_CTE = _enriched_cte(True)

_ENRICHED_COLUMNS = ("path, line_no, load_date, family, kind, job_type, job_id, dma_code, sscm, "
                     "job_date, cluster_id, app_id, container_id, container_port, container_host, "
                     "log_date, log_clock, action, block_id, node, port, stored_as, size, size_unit, "
                     "free, free_unit, seq, log_ts, log_epoch_s, allocated_size, free_size, "
                     "size_value, free_value, size_in_bytes, free_in_kb")

READ_BLOCK_EVENTS = f"WITH {BLOCK_EVENTS_CTE} SELECT * FROM rbe"

ENRICHED_BLOCK_EVENTS = f"WITH {ENRICHED_EVENTS_CTE} SELECT {_ENRICHED_COLUMNS} FROM enr"

ENRICHED_BLOCK_EVENTS_LEGACY_UNITS = (
    f"WITH {LEGACY_ENRICHED_EVENTS_CTE} SELECT {_ENRICHED_COLUMNS} FROM enr")

EVENT_KEYS = f"""WITH {BLOCK_EVENTS_CTE}
SELECT path, line_no, app_id, seq, job_type, sscm, dma_code FROM rbe WHERE kind = 'storage'"""

CONTAINER_MEMORY = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT container_id, node, port, job_type, app_id, log_ts,
       sum(size_in_bytes) AS total_size_bytes, sum(free_in_kb) AS total_free_kb,
       count(*) AS events
FROM enr WHERE kind = 'storage'
GROUP BY container_id, node, port, job_type, app_id, log_ts"""

_PAIRS = "count(DISTINCT (node, port)) FILTER (WHERE node IS NOT NULL AND port IS NOT NULL)"

ENDPOINTS_PER_CONTAINER = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT job_type, container_id, {_PAIRS} AS endpoints
FROM enr WHERE kind = 'storage' GROUP BY job_type, container_id"""

CONTAINERS_PER_JOB = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT job_type, sscm, dma_code, count(DISTINCT container_id) AS containers
FROM enr WHERE kind = 'storage' GROUP BY job_type, sscm, dma_code"""

_PER_JOB_CTE = f"""{ENRICHED_EVENTS_CTE},
per_job AS (
  SELECT job_type, sscm, dma_code, {_PAIRS} AS endpoints
  FROM enr WHERE kind = 'storage' GROUP BY job_type, sscm, dma_code
)"""

ENDPOINTS_PER_JOB = f"WITH {_PER_JOB_CTE} SELECT job_type, sscm, dma_code, endpoints FROM per_job"

PEAK_ENDPOINTS = f"""WITH {_PER_JOB_CTE}
SELECT job_type, max(endpoints) AS peak_endpoints FROM per_job GROUP BY job_type"""


def jobs_with_endpoint_count(n: int = 45) -> str:
    return f"""WITH {_PER_JOB_CTE}
SELECT job_type, dma_code, sscm FROM per_job WHERE endpoints = {int(n)}"""


JOBS_WITH_ENDPOINT_COUNT = jobs_with_endpoint_count()

CLUSTER_IDS = f"""WITH {BLOCK_EVENTS_CTE}
SELECT cluster_id, count(*) AS events FROM rbe
WHERE kind = 'storage' AND cluster_id IS NOT NULL GROUP BY cluster_id"""

_RANK_ORDER = ("total_size_mb DESC NULLS LAST, job_type ASC NULLS FIRST, dma_code ASC NULLS FIRST, "
               "node ASC NULLS FIRST, port ASC NULLS FIRST, log_clock ASC NULLS FIRST")

_RANKING_CTE = f"""{ENRICHED_EVENTS_CTE},
totals AS (
  SELECT job_type, dma_code, node, port, log_clock,
         sum(size_in_bytes) / 1048576.0 AS total_size_mb,
         sum(free_in_kb) / 1048576.0 AS total_free_gb
  FROM enr WHERE kind = 'storage' GROUP BY job_type, dma_code, node, port, log_clock
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY {_RANK_ORDER}) AS BIGINT) AS rank, *
  FROM totals
)"""

MEMORY_RANKING = f"""WITH {_RANKING_CTE}
SELECT rank, job_type, dma_code, node, port, log_clock, total_size_mb, total_free_gb
FROM ranked ORDER BY rank"""


def memory_ranking_top(k: int = 20) -> str:
    return f"""WITH {_RANKING_CTE}
SELECT rank, job_type, dma_code, node, port, log_clock, total_size_mb, total_free_gb
FROM ranked WHERE rank <= {int(k)} ORDER BY rank"""


MEMORY_RANKING_TOP = memory_ranking_top()

ALLOCATION_TIMELINE = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY app_id ASC NULLS FIRST, node ASC NULLS FIRST,
         port ASC NULLS FIRST, seq ASC NULLS FIRST, path ASC NULLS FIRST, line_no ASC NULLS FIRST)
         AS BIGINT) AS position,
       path, line_no, app_id, seq, job_type, sscm, dma_code, log_ts, node, port, block_id,
       allocated_size, free_size
FROM enr WHERE kind = 'storage' AND action = 'Added' ORDER BY position"""

CONTAINER_EVENT_SUMMARY = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT cluster_id, app_id, container_id,
       count(*) FILTER (WHERE kind = 'estimate') AS estimates,
       count(*) FILTER (WHERE kind = 'storage') AS storage,
       sum(size_in_bytes) FILTER (WHERE action = 'Added') AS added_bytes,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM enr GROUP BY cluster_id, app_id, container_id"""

DAILY_MEMORY_BY_FAMILY = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT load_date, family, job_type, count(*) AS events,
       sum(size_in_bytes) FILTER (WHERE action = 'Added') AS added_bytes,
       sum(size_in_bytes) FILTER (WHERE action = 'Removed') AS removed_bytes,
       count(DISTINCT (cluster_id, app_id)) FILTER (WHERE cluster_id IS NOT NULL AND app_id IS NOT NULL)
         AS applications,
       count(DISTINCT container_id) AS containers,
       {_PAIRS} AS endpoints
FROM enr WHERE kind = 'storage' GROUP BY load_date, family, job_type"""

HOURLY_STORAGE_ACTIVITY = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT date_trunc('hour', log_ts) AS hour, job_type, count(*) AS events,
       sum(size_in_bytes) FILTER (WHERE action = 'Added') AS added_bytes,
       sum(size_in_bytes) FILTER (WHERE action = 'Removed') AS removed_bytes
FROM enr WHERE kind = 'storage' AND log_ts IS NOT NULL GROUP BY 1, 2"""

ESTIMATE_VS_STORAGE = f"""WITH {ENRICHED_EVENTS_CTE},
per_app AS (
  SELECT cluster_id, app_id,
         sum(size_in_bytes) FILTER (WHERE kind = 'estimate') AS estimated_bytes,
         sum(size_in_bytes) FILTER (WHERE kind = 'storage' AND action = 'Added') AS added_bytes
  FROM enr GROUP BY cluster_id, app_id
)
SELECT cluster_id, app_id, estimated_bytes, added_bytes,
       CASE WHEN added_bytes <> 0 THEN estimated_bytes / added_bytes END AS ratio
FROM per_app"""

ENDPOINT_LOW_FREE = f"""WITH {ENRICHED_EVENTS_CTE},
rows_ AS (SELECT * FROM enr WHERE kind = 'storage' AND free_in_kb IS NOT NULL),
low AS (
  SELECT cluster_id, app_id, node, port, min(free_in_kb) AS min_free_kb, count(*) AS reports
  FROM rows_ GROUP BY cluster_id, app_id, node, port
)
SELECT l.cluster_id, l.app_id, l.node, l.port, l.min_free_kb,
       (SELECT min(r.log_ts) FROM rows_ r
        WHERE r.cluster_id IS NOT DISTINCT FROM l.cluster_id AND r.app_id IS NOT DISTINCT FROM l.app_id
          AND r.node IS NOT DISTINCT FROM l.node AND r.port IS NOT DISTINCT FROM l.port
          AND r.free_in_kb = l.min_free_kb) AS at_ts,
       l.reports
FROM low l"""


def top_blocks_per_app(k: int = 5) -> str:
    return f"""WITH {ENRICHED_EVENTS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster_id, app_id ORDER BY size_in_bytes DESC,
         block_id ASC NULLS FIRST, path ASC NULLS FIRST, line_no ASC NULLS FIRST) AS BIGINT) AS position
  FROM enr WHERE action = 'Added' AND size_in_bytes IS NOT NULL
)
SELECT cluster_id, app_id, position, block_id, node, port, size_in_bytes, path, line_no
FROM ranked WHERE position <= {int(k)}"""


TOP_BLOCKS_PER_APP = top_blocks_per_app()


def late_event_records(max_lag_days: int = 2) -> str:
    return f"""WITH {ENRICHED_EVENTS_CTE}
SELECT path, line_no, load_date, family, app_id, log_ts,
       CAST(date_diff('day', CAST(log_ts AS DATE), load_date) AS INTEGER) AS lag_days
FROM enr
WHERE log_ts IS NOT NULL AND date_diff('day', CAST(log_ts AS DATE), load_date) > {int(max_lag_days)}"""


LATE_EVENT_RECORDS = late_event_records()

_RECORD_KEYS = ("load_date, family, kind, job_type, job_id, dma_code, sscm, job_date, cluster_id, "
                "app_id, container_id, container_port, container_host, log_date, log_clock, action, "
                "block_id, node, port, stored_as, size, size_unit, free, free_unit, seq")

DEDUPLICATED_BLOCK_EVENTS = f"""WITH {BLOCK_EVENTS_CTE}
SELECT min(struct_pack(path := path, line_no := line_no)).path AS path, min(struct_pack(path := path, line_no := line_no)).line_no AS line_no,
       {_RECORD_KEYS}, count(*) AS copies
FROM rbe GROUP BY ALL"""

DUPLICATE_EVENT_RECORDS = """WITH l AS (
  SELECT regexp_replace(line, '\\r$', '') AS line, path, line_no FROM event_lines
)
SELECT line, count(*) AS copies, list_sort(list_distinct(list(path))) AS paths,
       min(struct_pack(path := path, line_no := line_no)).path AS first_path, min(struct_pack(path := path, line_no := line_no)).line_no AS first_line_no
FROM l WHERE line <> '' GROUP BY line HAVING count(*) > 1"""


def memory_report_job(family: str = "dxg") -> str:
    return f"""WITH {ENRICHED_EVENTS_CTE},
per_job AS (
  SELECT job_type, sscm, dma_code, {_PAIRS} AS endpoints
  FROM enr WHERE kind = 'storage' AND family = '{family}' GROUP BY job_type, sscm, dma_code
)
SELECT job_type, max(endpoints) AS peak_endpoints FROM per_job GROUP BY job_type"""


MEMORY_REPORT_JOB = memory_report_job()

STREAMING_STORAGE_EVENT_WINDOWS = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, log_ts) AS window_start, job_type, count(*) AS events,
       sum(size_in_bytes) AS size_bytes
FROM enr WHERE kind = 'storage' AND log_ts IS NOT NULL GROUP BY 1, 2"""

EVENT_LINE_QUARANTINE = """WITH el AS (
  SELECT path, line_no, line, regexp_replace(line, '\\r$', '') AS t,
         len(string_split(regexp_replace(line, '\\r$', ''), '|')) AS n
  FROM event_lines
)
SELECT path, line_no, line,
       CASE WHEN t = '' THEN 'empty' ELSE 'field_count:' || CAST(n AS VARCHAR) END AS reason
FROM el WHERE t = '' OR n NOT IN (20, 22)"""

ENDPOINT_SKEW = f"""WITH {ENRICHED_EVENTS_CTE},
pe AS (
  SELECT cluster_id, app_id, node, port, sum(size_in_bytes) AS b
  FROM enr WHERE kind = 'storage' AND node IS NOT NULL AND port IS NOT NULL
  GROUP BY cluster_id, app_id, node, port
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, app_id
           ORDER BY coalesce(b, '-inf'::DOUBLE) DESC, node DESC, port DESC) AS rn,
         count(*) OVER (PARTITION BY cluster_id, app_id) AS endpoints,
         sum(b) OVER (PARTITION BY cluster_id, app_id) AS total_bytes,
         max(b) OVER (PARTITION BY cluster_id, app_id) AS top_bytes
  FROM pe
)
SELECT cluster_id, app_id, endpoints, total_bytes, node AS top_node, port AS top_port, top_bytes,
       CASE WHEN total_bytes > 0 THEN top_bytes / total_bytes END AS top_share
FROM ranked WHERE rn = 1"""


def endpoint_pressure_hours(fraction: float = 0.1) -> str:
    return f"""WITH {ENRICHED_EVENTS_CTE},
r AS (
  SELECT * FROM enr WHERE kind = 'storage' AND free_in_kb IS NOT NULL AND log_ts IS NOT NULL
    AND node IS NOT NULL AND port IS NOT NULL
),
c AS (
  SELECT cluster_id, app_id, node, port, max(free_in_kb) AS ceiling FROM r
  GROUP BY cluster_id, app_id, node, port
)
SELECT r.cluster_id, r.app_id, r.node, r.port, date_trunc('hour', r.log_ts) AS hour,
       count(*) AS reports, count(*) FILTER (WHERE r.free_in_kb < {float(fraction)} * c.ceiling) AS low_reports,
       CAST(count(*) FILTER (WHERE r.free_in_kb < {float(fraction)} * c.ceiling) AS DOUBLE) / count(*) AS low_share
FROM r JOIN c ON r.cluster_id IS NOT DISTINCT FROM c.cluster_id AND r.app_id IS NOT DISTINCT FROM c.app_id
  AND r.node = c.node AND r.port = c.port
GROUP BY r.cluster_id, r.app_id, r.node, r.port, date_trunc('hour', r.log_ts)"""


ENDPOINT_PRESSURE_HOURS = endpoint_pressure_hours()
