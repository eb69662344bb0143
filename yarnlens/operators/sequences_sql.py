"""Sequence, lifecycle and host-pool reports restated as DuckDB SQL over ``event_lines``.

Where the Spark operators avoid ordered windows (first failures joined back,
chunked string building, session windows, label propagation), these use the
direct windowed or recursive form.
"""

from yarnlens.operators.memory_sql import BLOCK_EVENTS_CTE, ENRICHED_EVENTS_CTE

_KEY = "cluster_id, app_id"
_ORDER = "seq ASC NULLS FIRST, path ASC NULLS FIRST, line_no ASC NULLS FIRST"
_STORAGE_CTE = f"{BLOCK_EVENTS_CTE},\nsto AS (SELECT * FROM rbe WHERE kind = 'storage')"

SPLIT_ROWS = f"""WITH {BLOCK_EVENTS_CTE}
SELECT path, line_no, CASE WHEN action = 'Added' THEN 'match' ELSE 'rest' END AS side FROM rbe"""

LEADING_SPAN = f"""WITH {_STORAGE_CTE}
SELECT path, line_no,
       bool_and(coalesce(action = 'Added', false)) OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_span
FROM sto"""

_RUNS_CTE = f"""{_STORAGE_CTE},
starts AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN lag(action) OVER w IS NOT DISTINCT FROM action THEN 0 ELSE 1 END AS s_
  FROM sto WINDOW w AS (PARTITION BY {_KEY} ORDER BY {_ORDER})
),
runs AS (
  SELECT *, CAST(sum(s_) OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_id
  FROM starts
)"""

LABEL_RUNS = f"WITH {_RUNS_CTE} SELECT path, line_no, cluster_id, app_id, run_id FROM runs"

RUN_LENGTHS = f"""WITH {_RUNS_CTE}
SELECT cluster_id, app_id, run_id, first(action ORDER BY {_ORDER}) AS action, count(*) AS length,
       first(seq ORDER BY {_ORDER}) AS first_seq, last(seq ORDER BY {_ORDER}) AS last_seq
FROM runs GROUP BY cluster_id, app_id, run_id"""


def fold_by_key(probe: int = -1) -> str:
    return f"""WITH {_STORAGE_CTE},
v_ AS (SELECT *, CASE action WHEN 'Added' THEN 1 WHEN 'Removed' THEN -1 ELSE 0 END AS v FROM sto)
SELECT cluster_id, app_id, CAST(sum(v) AS BIGINT) AS total, CAST(product(v) AS DOUBLE) AS product,
       coalesce(bool_or(v = {int(probe)}), false) AS has_probe
FROM v_ GROUP BY cluster_id, app_id"""


FOLD_BY_KEY = fold_by_key()

ORDERED_CONCAT = f"""WITH {_STORAGE_CTE},
c_ AS (
  SELECT cluster_id, app_id,
         string_agg(CASE WHEN length(action) > 0 THEN substr(action, 1, 1) ELSE '?' END, ''
                    ORDER BY {_ORDER}) AS forward
  FROM sto GROUP BY cluster_id, app_id
)
SELECT cluster_id, app_id, forward, reverse(forward) AS backward FROM c_"""

DOT_SCORES = """WITH ref AS (
  SELECT CAST(embedding AS DOUBLE[]) AS b FROM embeddings ORDER BY vec_id LIMIT 1
), v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS a, (SELECT b FROM ref) AS b FROM embeddings
)
SELECT vec_id,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            ELSE list_reduce(list_transform(range(1, least(len(a), len(b)) + 1),
                                            lambda i: a[i] * b[i]),
                             lambda acc, x: acc + x, 0.0) END AS score
FROM v"""

_ENRICHED_STORAGE = f"{ENRICHED_EVENTS_CTE},\nest AS (SELECT * FROM enr WHERE kind = 'storage')"
_TIME_ORDER = ("log_ts ASC NULLS FIRST, seq ASC NULLS FIRST, path ASC NULLS FIRST, "
               "line_no ASC NULLS FIRST")

BLOCK_LIFETIMES = f"""WITH {_ENRICHED_STORAGE},
n_ AS (
  SELECT *, lead(action) OVER w AS next_action, lead(log_ts) OVER w AS next_ts
  FROM est WINDOW w AS (PARTITION BY cluster_id, app_id, node, port, block_id ORDER BY {_TIME_ORDER})
)
SELECT path, line_no, cluster_id, app_id, node, port, block_id, log_ts AS added_ts,
       CASE WHEN next_action = 'Removed' THEN next_ts END AS removed_ts,
       CASE WHEN next_action = 'Removed' THEN CAST(epoch(next_ts) - epoch(log_ts) AS BIGINT) END
         AS held_seconds,
       size_in_bytes
FROM n_ WHERE action = 'Added'"""

ENDPOINT_MEMORY_BALANCE = f"""WITH {_ENRICHED_STORAGE}
SELECT path, line_no, cluster_id, app_id, node, port, log_ts,
       sum(coalesce(CASE action WHEN 'Added' THEN size_in_bytes WHEN 'Removed' THEN -size_in_bytes END, 0.0))
         OVER (PARTITION BY cluster_id, app_id, node, port ORDER BY {_TIME_ORDER}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_bytes
FROM est"""


def container_activity_sessions(gap_seconds: int = 300) -> str:
    return f"""WITH {ENRICHED_EVENTS_CTE},
t_ AS (SELECT * FROM enr WHERE log_ts IS NOT NULL AND container_id IS NOT NULL),
g_ AS (
  SELECT *, CASE WHEN lag(log_ts) OVER w IS NULL
                   OR epoch(log_ts) - epoch(lag(log_ts) OVER w) > {int(gap_seconds)} THEN 1 ELSE 0 END AS s_
  FROM t_ WINDOW w AS (PARTITION BY cluster_id, app_id, container_id ORDER BY log_ts)
),
s AS (
  SELECT *, CAST(sum(s_) OVER (PARTITION BY cluster_id, app_id, container_id ORDER BY log_ts, s_ DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_no
  FROM g_
)
SELECT cluster_id, app_id, container_id, session_no, min(log_ts) AS start_ts, max(log_ts) AS end_ts,
       count(*) AS events
FROM s GROUP BY cluster_id, app_id, container_id, session_no"""


CONTAINER_ACTIVITY_SESSIONS = container_activity_sessions()

ENDPOINT_HOST_GROUPS = f"""WITH RECURSIVE {BLOCK_EVENTS_CTE.strip()},
inc AS (
  SELECT DISTINCT node, cluster_id, app_id FROM rbe
  WHERE kind = 'storage' AND node IS NOT NULL AND cluster_id IS NOT NULL AND app_id IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.node AS src, b.node AS dst FROM inc a
  JOIN inc b ON a.cluster_id = b.cluster_id AND a.app_id = b.app_id
),
reach(node, grp) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.grp = e.src
)
SELECT node, min(grp) AS group_id FROM reach GROUP BY node"""
