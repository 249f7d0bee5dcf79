"""DuckDB SQL equivalents of the descriptive statistics, computed from the raw tables."""

from crashlake.functions.sql import decimal, integer, integers, safe_divide, trimmed
from crashlake.plans.lake.sql import (
    ACCIDENT_FRAME,
    FEATURE_MATRIX,
    PERSONS_PER_ACCIDENT,
    VEHICLES_PER_ACCIDENT,
)

_ROAD_COLUMNS = "catr circ nbv vosp prof plan surf infra situ vma".split()
_SEVERITY_AGGREGATES = (
    "count(*) AS n, count(*) FILTER (is_grave) AS severe, severe / n AS taux_grave"
)

RAW_BASELINE_DATASET = f"""
SELECT c.line_no, millesime, num_acc, lum, dep, agg, inter, atm, col, {", ".join(_ROAD_COLUMNS)}, nb_vehicules,
       {integer("c.mois", "TINYINT")}::INTEGER AS mois, {integer("substr(hrmn, 1, 2)")} AS heure,
       isodow(try(make_date(millesime, {integer("c.mois", "TINYINT")}, {integer("jour", "TINYINT")})))::INTEGER
           AS jour_semaine,
       is_grave
FROM caracteristiques c
JOIN ({PERSONS_PER_ACCIDENT}) USING (millesime, num_acc)
LEFT JOIN (SELECT DISTINCT ON (millesime, num_acc) * FROM lieux ORDER BY line_no) USING (millesime, num_acc)
LEFT JOIN ({VEHICLES_PER_ACCIDENT}) USING (millesime, num_acc)
WHERE is_grave IS NOT NULL
"""

RAW_NULL_RATES = f"WITH dataset AS ({RAW_BASELINE_DATASET}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n, count(*) - count({name}) AS null_count, "
    f"{safe_divide('null_count', 'n')} AS null_rate FROM dataset"
    for name in [
        "lum",
        "dep",
        "agg",
        "inter",
        "atm",
        "col",
        *_ROAD_COLUMNS,
        "nb_vehicules",
    ]
)

RAW_SENTINEL_RATES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n, "
    f"count(*) FILTER ({trimmed(name)} = '-1') AS sentinel_count, {safe_divide('sentinel_count', 'n')} AS sentinel_rate "
    f"FROM {table}"
    for table, names in {
        "caracteristiques": "jour mois an lum agg inter atm col".split(),
        "lieux": _ROAD_COLUMNS,
    }.items()
    for name in names
)

RAW_SEVERITY_PIVOT = f"""
SELECT millesime, count(*) FILTER (code = '1') AS grav_1, count(*) FILTER (code = '2') AS grav_2,
       count(*) FILTER (code = '3') AS grav_3, count(*) FILTER (code = '4') AS grav_4,
       count(*) FILTER (code = '-1') AS grav_not_given, count(*) FILTER (code IS NULL OR code = '') AS grav_missing,
       count(other) AS grav_other, coalesce(string_agg(DISTINCT other, '|' ORDER BY other), '') AS unexpected_codes
FROM (SELECT millesime, {trimmed("grav")} AS code,
             CASE WHEN code NOT IN ('1', '2', '3', '4', '-1', '') THEN code END AS other
      FROM usagers WHERE num_acc IS NOT NULL)
GROUP BY millesime
"""

FEATURE_SENTINEL_RATES = f"WITH accidents AS ({ACCIDENT_FRAME}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, count(*) AS n, count(*) FILTER ({name} = -1) AS sentinel_count, "
    f"{safe_divide('sentinel_count', 'n')} AS sentinel_rate FROM accidents"
    for name in (
        "luminosite intersection meteo categorie_route regime_circulation voie_reservee profil_route trace_plan "
        "etat_surface infrastructure situation"
    ).split()
)

SEVERITY_BY_YEAR_AND_ZONE = f"""
WITH accidents AS ({ACCIDENT_FRAME})
SELECT 'millesime' AS breakdown, millesime::VARCHAR AS groupe, {_SEVERITY_AGGREGATES} FROM accidents GROUP BY 2
UNION ALL SELECT 'agglomeration', agglomeration::VARCHAR, {_SEVERITY_AGGREGATES} FROM accidents GROUP BY 2
UNION ALL SELECT 'departement', departement, {_SEVERITY_AGGREGATES} FROM accidents WHERE departement = '75' GROUP BY 2
"""

TOP_DEPARTMENTS = f"""
SELECT *, row_number() OVER (ORDER BY taux_grave, departement)::INTEGER AS rate_rank
FROM (SELECT departement, {_SEVERITY_AGGREGATES} FROM ({ACCIDENT_FRAME}) GROUP BY departement ORDER BY n DESC, departement LIMIT 20)
"""

SEVERITY_BY_FEATURE_VALUE = f"WITH accidents AS ({ACCIDENT_FRAME}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::VARCHAR AS feature_value, {_SEVERITY_AGGREGATES} FROM accidents "
    "WHERE feature_value NOT IN ('-1', 'Non renseigné') GROUP BY 2 HAVING count(*) >= 500"
    for name in ("luminosite", "type_collision", "categorie_route")
)

FLAG_EFFECT = f"WITH accidents AS ({ACCIDENT_FRAME}) " + " UNION ALL ".join(
    f"SELECT '{flag}' AS flag, {flag} AS present, {_SEVERITY_AGGREGATES} FROM accidents GROUP BY 2"
    for flag in ("flag_2roues_motorise", "flag_pieton", "flag_poids_lourd")
)

SPLIT_SUMMARY = f"""
SELECT split, {_SEVERITY_AGGREGATES}, {safe_divide("n", "2 * severe")} AS weight_severe, {safe_divide("n", "2 * (n - severe)")} AS weight_other,
       {safe_divide("n - severe", "severe")} AS positive_ratio
FROM ({FEATURE_MATRIX}) GROUP BY split
"""

REIDENTIFICATION_AUDIT = f"""
WITH accidents AS (
    SELECT millesime, {decimal("lat")} AS lat, {decimal("lon")} AS lon, com, dep, {integers("INTEGER", "an")},
           {integers("TINYINT", "mois jour")}, {integer("substr(hrmn, 1, 2)")} AS heure
    FROM caracteristiques WHERE num_acc IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY millesime, num_acc)),
cells (millesime, granularity, n) AS (
    SELECT millesime, 'point_day', count(*) FROM accidents GROUP BY millesime, lat, lon, com, dep, an, mois, jour
    UNION ALL SELECT millesime, 'commune_day', count(*) FROM accidents GROUP BY millesime, com, dep, an, mois, jour
    UNION ALL SELECT millesime, 'department_day', count(*) FROM accidents GROUP BY millesime, dep, an, mois, jour
    UNION ALL
    SELECT millesime, 'department_month_hour', count(*) FROM accidents GROUP BY millesime, dep, an, mois, heure)
SELECT millesime, granularity, sum(n)::BIGINT AS accidents, count(*) AS cells, count(*) FILTER (n = 1) AS alone,
       alone / sum(n) AS alone_share
FROM cells GROUP BY millesime, granularity
"""
