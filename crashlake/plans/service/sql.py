"""DuckDB SQL reference queries for the service jobs, run against the raw tables."""

from crashlake.functions.sql import safe_divide
from crashlake.plans.evaluation.sql import build_psi_sql
from crashlake.plans.lake.sql import (
    BOOLEAN_FEATURES,
    CATEGORICAL_FEATURES,
    collision_label,
)

_ISO_DATETIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
)
_ISO_OFFSET_PATTERN = "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"
_COUNT_FIELDS = ("nb_voies", "vitesse_max", "nb_vehicules")


def _json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _json_string(name: str) -> str:
    return f"CASE WHEN json_type(doc, '{name}') = 'VARCHAR' THEN (doc ->> '{name}') END"


def _json_number(name: str) -> str:
    value = f"try_cast((doc ->> '{name}') AS DOUBLE)"
    is_number = f"json_type(doc, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


def _json_matching(name: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match((doc ->> '{name}'), '{pattern}') THEN (doc ->> '{name}') END"


def _json_integer(name: str) -> str:
    return f"try_cast({_json_matching(name, '-?[0-9]+')} AS INTEGER)"


_FIELDS = {
    **{name: _json_integer(name) for name in CATEGORICAL_FEATURES},
    **{
        name: f"CASE WHEN {_json_integer(name)} >= 0 THEN {_json_integer(name)} END"
        for name in _COUNT_FIELDS
    },
    **{
        name: f"{_json_matching(name, 'true|false')}::BOOLEAN"
        for name in BOOLEAN_FEATURES
    },
    "departement": _json_string("departement"),
    "moment": f"try_cast(left({_json_matching('moment', f'{_ISO_DATETIME_PATTERN}{_ISO_OFFSET_PATTERN}?')}, 19) AS TIMESTAMP)",
}
_INVALID_FIELD_EXPRS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in sorted(_FIELDS)
)

_REQUESTS = f"""
SELECT *, if(doc IS NULL, 'body', concat_ws(',', {_INVALID_FIELD_EXPRS})) AS bad_fields
FROM (SELECT request_id, doc, {", ".join(f"{value} AS {name}" for name, value in _FIELDS.items())}
      FROM (SELECT DISTINCT request_id, {_json_object("body")} AS doc FROM score_requests))
"""

REQUEST_VALIDATION = (
    f"SELECT request_id, bad_fields = '' AS accepted, bad_fields FROM ({_REQUESTS})"
)

REQUEST_FEATURES = f"""
SELECT request_id, {", ".join(f"{name}::VARCHAR AS {name}" for name in CATEGORICAL_FEATURES)},
       nb_voies::DOUBLE AS nb_voies, vitesse_max::DOUBLE AS vitesse_max, hour(moment)::DOUBLE AS heure,
       nb_vehicules::DOUBLE AS nb_vehicules, month(moment)::DOUBLE AS mois, {", ".join(BOOLEAN_FEATURES)}
FROM (SELECT * REPLACE ({collision_label("type_collision")} AS type_collision) FROM ({_REQUESTS}))
WHERE bad_fields = ''
"""

# The anonymised payload of an expired request has no fixed format, so this query covers everything else.
ARCHIVED_REQUESTS_WITHOUT_ANONYMISED_PAYLOAD = """
SELECT request_id, expired, if(expired, NULL, received_at) AS received_at, if(expired, NULL, body) AS body
FROM (SELECT DISTINCT *, received_at < TIMESTAMP '2026-06-01' AS expired FROM score_requests)
"""

LOGGED_PREDICTIONS = f"""
SELECT line_no,
       make_timestamp(epoch_us(try_cast({_json_matching("timestamp", _ISO_DATETIME_PATTERN + _ISO_OFFSET_PATTERN)} AS TIMESTAMPTZ)))
           AS logged_at,
       {_json_string("departement")} AS departement, {_json_string("gravite_predite")} AS gravite_predite,
       {_json_number("probabilite")} AS probabilite, {_json_number("seuil_decision")} AS seuil_decision,
       {_json_string("modele_version")} AS modele_version
FROM (SELECT min(line_no) AS line_no, {_json_object("raw_line")} AS doc FROM prediction_log GROUP BY raw_line)
WHERE (doc ->> 'event') = 'prediction' AND logged_at IS NOT NULL
"""

PREDICTION_LOG_AUDIT = f"""
SELECT strftime(logged_at, '%Y-%m') AS log_month, coalesce(modele_version, 'Inconnu') AS modele_version,
       coalesce(departement, 'Inconnu') AS departement, count(*) AS predictions,
       count(*) FILTER (gravite_predite = 'grave') AS predicted_severe, predicted_severe / predictions AS severe_share,
       avg(probabilite) AS mean_probability
FROM ({LOGGED_PREDICTIONS}) GROUP BY 1, 2, 3
"""

_MONTH_PAIRS = f"""
SELECT strftime(logged_at + to_months(shift), '%Y-%m') AS grp, '' AS level, probabilite AS x, shift = 0 AS is_current
FROM ({LOGGED_PREDICTIONS}), unnest([0, 1]) shifts(shift) WHERE probabilite BETWEEN 0 AND 1
"""

PREDICTION_LOG_DRIFT = (
    f"SELECT grp AS log_month, * EXCLUDE (grp) FROM ({build_psi_sql(_MONTH_PAIRS)})"
)

PREDICTION_LOG_RETENTION = f"""
SELECT logged_at::DATE AS log_day, count(*) AS rows_before,
       count(*) FILTER (logged_at >= TIMESTAMP '2025-07-01') AS rows_after
FROM ({LOGGED_PREDICTIONS}) GROUP BY 1
"""

MONTHLY_AVAILABILITY = """
WITH up AS (SELECT DISTINCT date_trunc('minute', called_at) AS up_minute FROM http_calls),
observed AS (SELECT unnest(generate_series(min(up_minute), max(up_minute), INTERVAL 1 MINUTE)) AS clock FROM up)
SELECT strftime(clock, '%Y-%m') AS call_month, count(*) AS observed_minutes, count(up_minute) AS up_minutes,
       up_minutes / observed_minutes AS availability, up_minutes * 1000 >= observed_minutes * 995 AS meets_target
FROM observed LEFT JOIN up ON up_minute = clock GROUP BY 1 HAVING up_minutes > 0
"""

LATENCY_SUMMARY = f"""
SELECT endpoint, requests, errors, {safe_divide("requests", "micros / 1e6")} AS throughput_rps,
       sorted[len(sorted) * 50 // 100 + 1] AS p50_ms, sorted[len(sorted) * 95 // 100 + 1] AS p95_ms,
       sorted[len(sorted) * 99 // 100 + 1] AS p99_ms, list_max(sorted) AS max_ms, list_avg(sorted) AS mean_ms,
       p95_ms < 300 AS meets_target
FROM (SELECT coalesce(endpoint, 'none') AS endpoint, count(*) AS requests, count(*) FILTER (status <> 200) AS errors,
             epoch_us(max(called_at)) - epoch_us(min(called_at)) AS micros,
             list(duration_ms ORDER BY duration_ms) FILTER (status = 200 AND isfinite(duration_ms)) AS sorted
      FROM (SELECT DISTINCT * FROM http_calls) GROUP BY 1)
"""
