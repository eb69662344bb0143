"""The application reports restated as DuckDB SQL over the raw ``app_stats`` table.

DuckDB's JSON functions report each field's JSON type, which plays the part
of Spark's ``VARIANT`` in :mod:`yarnlens.sources.app_stats`.
"""

from yarnlens.operators.extract_sql import IDENTITY_CTE
from yarnlens.operators.memory_sql import ENRICHED_EVENTS_CTE

_TEXT = {"id": "id", "name": "name", "user": "user", "queue": "queue", "state": "state",
         "finalStatus": "final_status"}
_NUMBERS = {"startedTime": "started_time", "finishedTime": "finished_time",
            "memorySeconds": "memory_seconds", "vcoreSeconds": "vcore_seconds"}


def _text(field: str, col: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{field}') END AS {col}")


def _number(field: str, col: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS BIGINT) END AS {col}")


#: Typed reports (``ras``).
APP_STATS_CTE = f"""
rs AS (SELECT path, CASE WHEN json_valid(record) THEN record END AS j FROM app_stats),
ras AS (
  SELECT TRY_CAST(nullif(regexp_extract(path, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE)
           AS stats_date,
         {', '.join(_text(f, c) for f, c in _TEXT.items())},
         {', '.join(_number(f, c) for f, c in _NUMBERS.items())}
  FROM rs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
)"""

#: Current state per application (``latest``).
LATEST_CTE = f"""{APP_STATS_CTE},
ranked_ AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY stats_date DESC NULLS LAST,
           finished_time DESC NULLS LAST, memory_seconds DESC NULLS LAST,
           vcore_seconds DESC NULLS LAST, name DESC NULLS LAST, state DESC NULLS LAST,
           final_status DESC NULLS LAST, started_time DESC NULLS LAST) AS rn_,
         count(*) OVER (PARTITION BY id) AS reports
  FROM ras
),
latest AS (
  SELECT id, stats_date, name, state, final_status, started_time, finished_time, memory_seconds,
         vcore_seconds, reports
  FROM ranked_ WHERE rn_ = 1
)"""

READ_APP_STATS = f"WITH {APP_STATS_CTE} SELECT * FROM ras"

_DURATIONS_CTE = f"""{APP_STATS_CTE},
dur AS (
  SELECT stats_date, id, name, final_status, started_time, finished_time,
         make_timestamp(started_time * 1000) AS start_ts,
         make_timestamp(finished_time * 1000) AS finish_ts,
         finished_time - started_time AS elapsed_ms,
         CAST(trunc((finished_time - started_time) / 60000) AS INTEGER) AS minutes,
         CAST(trunc(((finished_time - started_time) % 60000) / 1000) AS INTEGER) AS seconds,
         memory_seconds, vcore_seconds
  FROM ras
)"""

APP_DURATIONS = f"WITH {_DURATIONS_CTE} SELECT * FROM dur"

APP_SUMMARY = f"""WITH {_DURATIONS_CTE}
SELECT stats_date, name, id, CAST(minutes AS VARCHAR) || ' mins ' || CAST(seconds AS VARCHAR) || ' sec'
         AS duration,
       start_ts, finish_ts, memory_seconds, vcore_seconds
FROM dur"""

LATEST_APP_STATE = f"WITH {LATEST_CTE} SELECT * FROM latest"

APP_STATUS_DAILY = f"""WITH {LATEST_CTE}
SELECT CAST(make_timestamp(finished_time * 1000) AS DATE) AS day, final_status, count(*) AS apps,
       CAST(sum(finished_time - started_time) AS BIGINT) AS elapsed_ms,
       CAST(sum(memory_seconds) AS BIGINT) AS memory_seconds,
       CAST(sum(vcore_seconds) AS BIGINT) AS vcore_seconds
FROM latest WHERE finished_time > 0 GROUP BY 1, 2"""

RUNTIME_OUTLIERS = f"""WITH {LATEST_CTE},
runs AS (
  SELECT id, split_part(name, '_', 1) AS family, finished_time - started_time AS elapsed_ms
  FROM latest WHERE finished_time > 0
),
stats AS (
  SELECT family, avg(elapsed_ms) AS mean_ms, stddev_pop(elapsed_ms) AS sd FROM runs GROUP BY family
)
SELECT r.id, r.family, r.elapsed_ms, s.mean_ms, (r.elapsed_ms - s.mean_ms) / s.sd AS z
FROM runs r JOIN stats s ON r.family IS NOT DISTINCT FROM s.family
WHERE s.sd > 0 AND r.elapsed_ms > s.mean_ms + 3 * s.sd"""

MARKET_RESOURCE_USE = f"""WITH {LATEST_CTE},
named_ AS (
  SELECT *, string_split(name, '_') AS p FROM latest WHERE finished_time > 0
)
SELECT CAST(make_timestamp(started_time * 1000) AS DATE) AS day, p[1] AS family,
       CASE WHEN p[1] IN ('DXG', 'SC') THEN p[3] END AS market, count(*) AS apps,
       CAST(sum(memory_seconds) AS BIGINT) AS memory_seconds,
       CAST(sum(vcore_seconds) AS BIGINT) AS vcore_seconds,
       CAST(sum(finished_time - started_time) AS BIGINT) AS elapsed_ms
FROM named_ GROUP BY 1, 2, 3"""

LOG_STATS_COVERAGE = f"""WITH {LATEST_CTE},
{IDENTITY_CTE.strip()},
logs_ AS (
  SELECT 'application_' || cluster_id || '_' || app_id AS id, min(load_date) AS first_load_date
  FROM ident WHERE reject_reason IS NULL AND cluster_id IS NOT NULL AND app_id IS NOT NULL
  GROUP BY 1
)
SELECT coalesce(l.id, r.id) AS id, l.id IS NOT NULL AS has_log, r.id IS NOT NULL AS has_report,
       l.first_load_date, r.final_status
FROM logs_ l FULL OUTER JOIN latest r ON l.id = r.id"""

APP_MEMORY_VS_RUNTIME = f"""WITH {LATEST_CTE},
{ENRICHED_EVENTS_CTE.strip()},
act AS (
  SELECT 'application_' || cluster_id || '_' || app_id AS id, count(*) AS events,
         sum(size_in_bytes) AS total_size_bytes,
         count(DISTINCT (node, port)) FILTER (WHERE node IS NOT NULL AND port IS NOT NULL) AS endpoints
  FROM enr WHERE kind = 'storage' AND cluster_id IS NOT NULL AND app_id IS NOT NULL GROUP BY 1
)
SELECT a.id, a.events, a.total_size_bytes, a.endpoints, l.final_status,
       CASE WHEN l.finished_time > 0 THEN l.finished_time - l.started_time END AS elapsed_ms,
       l.memory_seconds, l.vcore_seconds
FROM act a JOIN latest l ON a.id = l.id"""

APP_REPORT_QUARANTINE = """SELECT path, record,
       CASE WHEN NOT json_valid(record) THEN 'invalid_json'
            WHEN json_type(record) <> 'OBJECT' THEN 'not_an_object'
            ELSE 'no_text_id' END AS reason
FROM app_stats
WHERE NOT json_valid(record) OR json_type(record) <> 'OBJECT'
   OR coalesce(json_type(record, '$.id'), '') <> 'VARCHAR'"""
