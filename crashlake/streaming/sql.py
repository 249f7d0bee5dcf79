"""Batch DuckDB reference queries that compute each stream's expected final output from the raw tables."""

from crashlake.plans.traffic.sql import CITY_ACCIDENTS_WITH_READINGS

_DEDUPLICATED_CALLS = "SELECT DISTINCT * FROM http_calls"

CALLS_IN_WINDOWS = f"""
SELECT *, date_trunc('minute', called_at) + to_minutes(ahead) AS window_end FROM ({_DEDUPLICATED_CALLS}), range(1, 6) steps(ahead)
"""

REQUEST_RATE = f"""
SELECT date_trunc('minute', called_at) AS minute_start, coalesce(endpoint, 'none') AS endpoint, count(*) AS calls,
       calls / 60 AS per_second
FROM ({_DEDUPLICATED_CALLS}) GROUP BY 1, 2
"""

REQUEST_TOTALS = f"""
SELECT coalesce(endpoint, 'none') AS endpoint, status, count(*) AS calls, max(called_at) AS last_called_at
FROM ({_DEDUPLICATED_CALLS}) GROUP BY 1, 2
"""

ERROR_RATIO = f"""
SELECT window_end, count(*) AS calls, count(*) FILTER (status NOT BETWEEN 200 AND 299) AS errors,
       errors / calls AS error_ratio
FROM ({CALLS_IN_WINDOWS}) GROUP BY window_end
"""

ALERT_STATES = f"""
WITH checks AS (
    SELECT 'error_rate' AS alert, window_end, calls, errors AS bad_calls, errors * 100 > calls AS breached
    FROM ({ERROR_RATIO})
    UNION ALL
    SELECT 'latency_p95', window_end, count(*) AS calls, count(*) FILTER (duration_ms > 300) AS slow, slow * 20 > calls
    FROM ({CALLS_IN_WINDOWS}) WHERE endpoint = '/v1/predict-severity' AND isfinite(duration_ms) GROUP BY window_end)
SELECT alert, window_end, calls, bad_calls,
       CASE WHEN NOT breached THEN 'Normal' WHEN count(*) FILTER (breached) OVER held = 6 THEN 'Firing'
            ELSE 'Pending' END AS state
FROM checks WINDOW held AS (PARTITION BY alert ORDER BY window_end RANGE INTERVAL 5 MINUTE PRECEDING)
"""

SILENCES = """
SELECT silent_from, silent_from + INTERVAL 60 SECOND AS fired_at, resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT lag(called_at) OVER (ORDER BY called_at) AS silent_from, called_at AS resumed_at FROM http_calls)
WHERE silent_seconds > 60
"""

ACCIDENT_READINGS = f"""
SELECT millesime, num_acc, acc_hour, iu_ac, debit, taux_occupation, week_file
FROM ({CITY_ACCIDENTS_WITH_READINGS}) WHERE copies IS NOT NULL
"""

ONGOING_SILENCE = """
SELECT as_of, called_at AS last_called_at, (epoch_us(as_of) - epoch_us(called_at)) / 1e6 AS silent_seconds,
       CASE WHEN called_at IS NULL THEN 'NoData' WHEN silent_seconds > 60 THEN 'Silent' ELSE 'Normal' END AS state,
       state <> 'Normal' AS firing
FROM generate_series(TIMESTAMP '2026-05-25', TIMESTAMP '2026-06-08', INTERVAL 1 MINUTE) AS grid (as_of)
ASOF LEFT JOIN http_calls ON as_of >= called_at
"""
