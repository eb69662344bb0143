"""The stage-timing reports restated as DuckDB SQL over the raw timing tables."""

from yarnlens.sources.timings import CSV_FIELD, MARKET_FIELDS, STATION_FIELDS


def _reader_cte(name: str, table: str, fields: list[str]) -> str:
    cols = ", ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(fields[:-1]))
    last = f"f[{len(fields)}]"
    return f"""
{name}_l AS (SELECT path, regexp_replace(line, '\\r$', '') AS t FROM {table}),
{name}_f AS (
  SELECT path, t,
         list_transform(regexp_extract_all(',' || t, '{CSV_FIELD}', 1),
           lambda x: CASE WHEN regexp_matches(x, '^".*"$') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM {name}_l
),
{name} AS (
  SELECT TRY_CAST(nullif(regexp_extract(path, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE)
           AS run_date,
         {cols},
         CASE WHEN regexp_matches(trim({last}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({last}) AS INTEGER) END
           AS time_taken
  FROM {name}_f WHERE t <> '' AND f[1] <> 'coll' AND len(f) = {len(fields)}
)"""


EXTRACTION_CTE = _reader_cte("ext", "extraction_times", MARKET_FIELDS)
MARKET_CTE = _reader_cte("mkt", "market_times", MARKET_FIELDS)
STATION_CTE = _reader_cte("sta", "station_times", STATION_FIELDS)

READ_EXTRACTION_TIMES = f"WITH {EXTRACTION_CTE} SELECT * FROM ext"
READ_MARKET_TIMES = f"WITH {MARKET_CTE} SELECT * FROM mkt"
READ_STATION_TIMES = f"WITH {STATION_CTE} SELECT * FROM sta"

_TOTALS = """tot AS (
  SELECT run_date, market_code, CAST(sum(time_taken) AS BIGINT) AS station_time,
         count(*) AS stations
  FROM sta GROUP BY run_date, market_code
)"""

STATION_TOTALS = f"WITH {STATION_CTE}, {_TOTALS} SELECT * FROM tot"

STAGE_TIMINGS = f"""WITH {EXTRACTION_CTE}, {MARKET_CTE.strip()}, {STATION_CTE.strip()}, {_TOTALS}
SELECT e.run_date, e.market_code, e.time_taken AS extraction_time, m.time_taken AS market_time,
       s.stations, s.station_time
FROM ext e JOIN mkt m ON e.run_date = m.run_date AND e.market_code = m.market_code
JOIN tot s ON e.run_date = s.run_date AND e.market_code = s.market_code
ORDER BY e.market_code"""

STATION_TIME_SHARE = f"""WITH {STATION_CTE},
per_ AS (
  SELECT run_date, market_code, station, CAST(sum(time_taken) AS BIGINT) AS station_time
  FROM sta WHERE market_code IS NOT NULL AND station IS NOT NULL AND time_taken IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT run_date, market_code, station, station_time,
       CASE WHEN sum(station_time) OVER (PARTITION BY run_date, market_code) <> 0
            THEN station_time / sum(station_time) OVER (PARTITION BY run_date, market_code) END AS share
FROM per_"""

STATION_COVERAGE_GAPS = f"""WITH {EXTRACTION_CTE}, {MARKET_CTE.strip()}, {STATION_CTE.strip()},
u AS (
  SELECT run_date, market_code, true AS e, false AS m, false AS s FROM ext WHERE market_code IS NOT NULL
  UNION ALL SELECT run_date, market_code, false, true, false FROM mkt WHERE market_code IS NOT NULL
  UNION ALL SELECT run_date, market_code, false, false, true FROM sta WHERE market_code IS NOT NULL
),
p AS (
  SELECT run_date, market_code, bool_or(e) AS in_extraction, bool_or(m) AS in_market,
         bool_or(s) AS in_station
  FROM u GROUP BY 1, 2
)
SELECT * FROM p WHERE NOT (in_extraction AND in_market AND in_station)"""

MARKET_STAGE_TREND = f"""WITH {EXTRACTION_CTE},
d AS (
  SELECT market_code, run_date, avg(time_taken) AS daily FROM ext
  WHERE market_code IS NOT NULL AND time_taken IS NOT NULL GROUP BY 1, 2
),
t AS (
  SELECT market_code, run_date, daily,
         avg(daily) OVER (PARTITION BY market_code ORDER BY run_date
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d
  FROM d
)
SELECT market_code, run_date, daily, avg_7d,
       CASE WHEN avg_7d <> 0 THEN daily / avg_7d END AS ratio
FROM t"""


def _quarantine(name: str, table: str, fields: list[str]) -> str:
    return f"""SELECT '{table}' AS source, path, t AS line, 'field_count:' || CAST(len(f) AS VARCHAR) AS reason
FROM {name}_f WHERE t <> '' AND f[1] <> 'coll' AND len(f) <> {len(fields)}"""


TIMING_LINE_QUARANTINE = (
    f"WITH {EXTRACTION_CTE}, {MARKET_CTE.strip()}, {STATION_CTE.strip()}\n"
    + "\nUNION ALL\n".join([_quarantine("ext", "extraction_times", MARKET_FIELDS),
                             _quarantine("mkt", "market_times", MARKET_FIELDS),
                             _quarantine("sta", "station_times", STATION_FIELDS)]))
