"""DuckDB reference queries for the key-value plans."""

from wattloom.plans.common_sql import to_utc

_REQUESTS = f"""
requests AS (
    SELECT * REPLACE ({to_utc("ts")} AS ts, coalesce(payload, ''::BLOB) AS payload),
           {to_utc("ts")} < '2024-12-02 10:00:00' AS early
    FROM storage_requests
)"""

_REQUESTS_WITH_STATUS = f"""{_REQUESTS},
preceded AS (
    SELECT *, max(seq) FILTER (method IN ('PUT', 'DELETE')) OVER (
        PARTITION BY bucket_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_change
    FROM requests
),
answered AS (
    SELECT r.*, put.payload AS held,
           CASE WHEN r.bucket_id IS NULL THEN NULL WHEN r.method = 'PUT' THEN 200
                WHEN r.method = 'GET' THEN if(held IS NULL, 404, 200)
                WHEN r.method = 'DELETE' THEN if(held IS NULL, 400, 500) END AS status
    FROM preceded r LEFT JOIN requests put ON put.seq = r.last_change AND put.method = 'PUT'
)"""


def _snapshot_cte(condition: str = "true") -> str:
    return f"""{_REQUESTS},
snapshot AS (
    SELECT bucket_id, seq, payload FROM requests
    WHERE bucket_id IS NOT NULL AND method IN ('PUT', 'DELETE') AND {condition}
    QUALIFY seq = max(seq) OVER (PARTITION BY bucket_id) AND method = 'PUT'
)"""


def _duration_metrics_sql(step_seconds: int) -> str:
    return f"""
WITH {_REQUESTS_WITH_STATUS}
SELECT time_bucket(INTERVAL {step_seconds} SECONDS, ts) AS window_start, path, method, status, count(*) AS requests,
       sum(duration_s) FILTER (isfinite(duration_s)) AS duration_sum_s,
       avg(duration_s) FILTER (isfinite(duration_s)) AS duration_mean_s
FROM answered GROUP BY ALL
"""


BUCKET_REQUEST_REPLAY = f"""
WITH {_REQUESTS_WITH_STATUS}
SELECT seq, bucket_id, status,
       CASE status WHEN 404 THEN 'not found' WHEN 400 THEN 'bad request' WHEN 500 THEN 'deleted'
            ELSE if(method = 'PUT', 'stored', 'found') END AS outcome,
       if(outcome = 'found', held, NULL) AS body
FROM answered WHERE status IS NOT NULL
"""

BUCKET_BULK_UPSERT = f"""
WITH {_REQUESTS}
SELECT bucket_id, max(seq) AS seq, arg_max(payload, seq) AS payload,
       CASE WHEN arg_max(early, seq) THEN 'kept' WHEN bool_or(early) THEN 'replaced' ELSE 'inserted' END AS action
FROM requests WHERE method = 'PUT' AND bucket_id IS NOT NULL GROUP BY bucket_id
"""

BUCKET_BULK_LOOKUP = f"""
WITH {_snapshot_cte()}
SELECT bucket_id, if(seq IS NULL, 404, 200) AS status, payload, if(seq IS NULL, 'not found', NULL) AS error
FROM (SELECT DISTINCT bucket_id FROM requests WHERE method = 'GET' AND bucket_id IS NOT NULL)
LEFT JOIN snapshot USING (bucket_id)
"""

BUCKET_BULK_DELETE = f"""
WITH {_snapshot_cte("early")},
batch AS (
    SELECT DISTINCT bucket_id, true AS asked
    FROM requests WHERE method = 'DELETE' AND bucket_id IS NOT NULL AND NOT early
)
SELECT bucket_id, CASE WHEN seq IS NULL THEN 'bad request' WHEN asked THEN 'deleted' ELSE 'kept' END AS outcome,
       CASE WHEN seq IS NULL THEN 400 WHEN asked THEN 500 END AS status, if(asked, NULL, payload) AS payload
FROM snapshot FULL JOIN batch USING (bucket_id)
"""

BUCKET_STATE_STREAM = f"WITH {_snapshot_cte()} SELECT * FROM snapshot"

REQUEST_METRICS_STREAM = _duration_metrics_sql(10)

REQUEST_DURATION = _duration_metrics_sql(60)

REQUEST_STATUS_SHARES = f"""
WITH {_REQUESTS_WITH_STATUS}
SELECT *, requests / sum(requests) OVER (PARTITION BY minute_start, path, method) AS share
FROM (
    SELECT date_trunc('minute', ts) AS minute_start, path, method, status, count(*) AS requests
    FROM answered GROUP BY ALL
)
"""

REQUEST_ERROR_CAUSES = f"""
WITH {_REQUESTS_WITH_STATUS}
SELECT path, method, status,
       CASE WHEN status = 500 THEN 'delete succeeded' WHEN last_change IS NULL THEN 'id never changed before'
            ELSE 'id already deleted' END AS cause,
       count(*) AS requests, count(DISTINCT bucket_id) AS ids, min(ts) AS first_seen, max(ts) AS last_seen
FROM answered WHERE status >= 400 GROUP BY ALL
"""

REQUEST_DURATION_HISTOGRAM = f"""
WITH {_REQUESTS_WITH_STATUS},
bounded AS (
    SELECT *, date_trunc('minute', ts) AS minute_start,
           unnest(['0.005', '0.025', '0.1', '0.5', '2.5', '10', '+Inf']) AS upper_bound
    FROM answered WHERE isfinite(duration_s)
)
SELECT DISTINCT minute_start, path, method, status, upper_bound,
       count(*) FILTER (duration_s <= upper_bound::DOUBLE)
           OVER (PARTITION BY path, method, status, upper_bound ORDER BY minute_start) AS requests
FROM bounded
"""

SORTED_DURATIONS = f"""
WITH {_REQUESTS}
SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, path, method, list_sort(list(duration_s)) AS durations
FROM requests WHERE isfinite(duration_s) GROUP BY ALL
"""
