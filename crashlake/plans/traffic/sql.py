"""DuckDB SQL reference queries for the traffic jobs, run against the raw tables. Distances use a cross join."""

from crashlake.functions.sql import decimal, integer, safe_divide, trimmed
from crashlake.plans.exploration.sql import RAW_BASELINE_DATASET
from crashlake.plans.lake.sql import PERSONS_PER_ACCIDENT

SENSOR_POINTS = f"""
SELECT DISTINCT ON (iu_ac) iu_ac, {decimal("parts[1]")} AS sensor_lat, {decimal("parts[2]")} AS sensor_lon
FROM (SELECT *, string_split(geo_point_2d, ', ') AS parts FROM sensors)
WHERE iu_ac IS NOT NULL AND len(parts) = 2 AND abs(sensor_lat) <= 90 AND abs(sensor_lon) <= 180
ORDER BY line_no
"""

BEST_READINGS = f"""
SELECT iu_ac, moment AS t_1h, debit, taux_occupation, etat_trafic, week_file,
       count(*) OVER (PARTITION BY iu_ac, moment) AS copies
FROM (SELECT *, try_cast(t_1h AS TIMESTAMP) AS moment, {decimal("q")} AS debit, {decimal("k")} AS taux_occupation
      FROM sensor_hours WHERE iu_ac IS NOT NULL AND length(t_1h) = 19 AND moment::VARCHAR = t_1h)
QUALIFY row_number() OVER (PARTITION BY iu_ac, moment ORDER BY debit IS NULL, taux_occupation IS NULL, week_file,
                           debit, taux_occupation, etat_trafic NULLS LAST) = 1
"""

_DEDUPLICATED_ACCIDENTS = f"""
SELECT millesime, num_acc, dep, {decimal("lat")} AS y, {decimal("lon")} AS x,
       coalesce(abs(y) <= 90 AND abs(x) <= 180, false) AS located,
       CASE WHEN regexp_full_match(hrmn, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN
           try(make_timestamp(millesime, {integer("mois")}, {integer("jour")},
                              try_cast(split_part(hrmn, ':', 1) AS INTEGER), 0, 0)) END AS acc_hour,
       coalesce(dep = '75' AND located AND acc_hour IS NOT NULL, false) AS is_eligible
FROM caracteristiques
WHERE line_no IN (SELECT min(line_no) FROM caracteristiques WHERE num_acc IS NOT NULL GROUP BY millesime, num_acc)
"""

NEAREST_SENSOR = f"""
SELECT millesime, num_acc, iu_ac,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(sensor_lat - y) / 2), 2)
           + cos(radians(y)) * cos(radians(sensor_lat)) * pow(sin(radians(sensor_lon - x) / 2), 2)))) AS dist_m
FROM ({_DEDUPLICATED_ACCIDENTS}), ({SENSOR_POINTS}) WHERE located AND dist_m <= 300
QUALIFY row_number() OVER (PARTITION BY millesime, num_acc ORDER BY dist_m, iu_ac) = 1
"""

CITY_ACCIDENTS_WITH_READINGS = f"""
SELECT millesime, num_acc, is_eligible, acc_hour, near.iu_ac, dist_m, debit, taux_occupation, etat_trafic, week_file,
       copies
FROM ({_DEDUPLICATED_ACCIDENTS}) lines
LEFT JOIN (SELECT *, true AS is_eligible FROM ({NEAREST_SENSOR})) near USING (millesime, num_acc, is_eligible)
LEFT JOIN ({BEST_READINGS}) readings ON readings.iu_ac = near.iu_ac AND t_1h = acc_hour
WHERE dep = '75'
"""

ACCIDENT_TRAFFIC_MATCH = f"""
SELECT millesime, num_acc, acc_hour, is_grave, iu_ac, dist_m, debit, taux_occupation, etat_trafic
FROM ({CITY_ACCIDENTS_WITH_READINGS}) LEFT JOIN ({PERSONS_PER_ACCIDENT}) USING (millesime, num_acc)
WHERE copies IS NOT NULL
"""

TRAFFIC_MATCH_FUNNEL = f"""
SELECT millesime, count(*) AS accidents, count(*) FILTER (is_eligible) AS eligible, count(iu_ac) AS near_sensor,
       count(copies) AS with_reading, count(debit) AS with_debit, {safe_divide("near_sensor", "eligible")} AS near_share,
       {safe_divide("with_reading", "eligible")} AS reading_share, {safe_divide("with_debit", "eligible")} AS debit_share
FROM ({CITY_ACCIDENTS_WITH_READINGS}) GROUP BY millesime
"""

TRAFFIC_BY_SEVERITY = f"""
SELECT millesime, is_grave, count(*) AS n, avg(dist_m) AS mean_dist_m, avg(debit) AS debit_mean,
       median(debit) AS debit_median, avg(taux_occupation) AS occupation_mean,
       median(taux_occupation) AS occupation_median
FROM ({ACCIDENT_TRAFFIC_MATCH}) WHERE is_grave IS NOT NULL GROUP BY millesime, is_grave
"""

SPARSE_TRAFFIC_FEATURES = f"""
SELECT line_no, millesime, num_acc, dep, lines.is_grave, debit, taux_occupation
FROM ({RAW_BASELINE_DATASET}) lines LEFT JOIN ({ACCIDENT_TRAFFIC_MATCH}) USING (millesime, num_acc)
"""

_ROAD_LINES = rf"""
SELECT line_no, millesime, num_acc, category, voie_num, marker AS pr,
       CASE WHEN category IN (1, 2) AND marker >= 0
            THEN if(category = 1, 'A', 'N') || lpad(voie_num, 4, '0') END AS route
FROM (SELECT *, {integer("catr")} AS category, {integer("pr")} AS marker,
             nullif(regexp_extract({trimmed("voie")}, '^[AN]?[\t-\r\x85\pZ]*([0-9]{{1,4}})[A-Za-z]{{0,2}}$', 1), '')
                 AS voie_num
      FROM lieux WHERE num_acc IS NOT NULL)
"""

ROUTE_CODES = f"SELECT * EXCLUDE (category) FROM ({_ROAD_LINES})"

ROAD_CATEGORY_COUNTS = f"SELECT category AS catr, count(*) AS road_lines FROM ({_ROAD_LINES}) GROUP BY category"

ROAD_SECTION_MATCH = f"""
SELECT r.line_no AS lieux_line_no, s.line_no AS section_line_no, r.millesime, num_acc, r.route, dep, pr,
       {decimal("s.tmja")} AS tmja, {decimal("s.ratio_pl")} AS ratio_pl
FROM ({_ROAD_LINES}) r JOIN ({_DEDUPLICATED_ACCIDENTS}) USING (millesime, num_acc)
JOIN road_sections s ON s.millesime = r.millesime AND s.route = r.route
    AND if(length(depprd) < 2, lpad(depprd, 2, '0'), depprd) = dep AND pr BETWEEN {integer("prd")} AND {integer("prf")}
"""

ROAD_SECTION_FUNNEL = f"""
SELECT millesime, road_lines, major_lines, eligible_lines, coalesce(matched, 0) AS matched_accidents,
       eligible_lines / road_lines AS eligible_share, matched_accidents / road_lines AS matched_share,
       {safe_divide("matched_accidents", "eligible_lines")} AS matched_of_eligible
FROM (SELECT millesime, count(*) AS road_lines, count(*) FILTER (category IN (1, 2)) AS major_lines,
             count(route) AS eligible_lines FROM ({_ROAD_LINES}) GROUP BY millesime)
LEFT JOIN (SELECT millesime, count(DISTINCT num_acc) AS matched FROM ({ROAD_SECTION_MATCH}) GROUP BY millesime)
USING (millesime)
"""

SITE_LIST = f"""
SELECT DISTINCT ON (f[1]) f[1] AS site_id, nullif(f[2], '') AS gestionnaire, nullif(f[4], '') AS axe,
       {decimal("f[15]")} AS x_l93, {decimal("f[16]")} AS y_l93
FROM (SELECT line_no, string_split(raw_line, ';') AS f FROM site_lines ORDER BY line_no OFFSET 1)
WHERE len(f) = 19 AND f[1] <> '' ORDER BY line_no
"""
