"""DuckDB SQL equivalents of the evaluation reports, over the raw tables. Scores are compared as exact fractions."""

from crashlake.functions.sql import safe_divide
from crashlake.plans.lake.sql import (
    ACCIDENT_FRAME,
    BOOLEAN_FEATURES,
    CATEGORICAL_FEATURES,
    FEATURE_MATRIX,
    NUMERIC_FEATURES,
    SILVER_USAGERS,
)

_MEETS_THRESHOLD = "numerator * 100 >= step * denominator"


def _calibrated_step_sql(group_col: str) -> str:
    return f"""
    SELECT grp, max(severe) AS severe, coalesce(max(step) FILTER (severe > 0 AND detected * 5 >= severe * 4), 1) AS step
    FROM (SELECT {group_col} AS grp, step, count(*) FILTER (is_grave) AS severe,
                 count(*) FILTER (is_grave AND {_MEETS_THRESHOLD}) AS detected
          FROM valid, range(1, 100) steps(step) GROUP BY ALL)
    GROUP BY grp"""


_SCORED_CTE = f"""
WITH scored AS (
    SELECT millesime, accident_id, departement, agglomeration, is_grave,
           1 + count(*) FILTER (millesime < 2022 AND is_grave) OVER segment AS numerator,
           2 + count(*) FILTER (millesime < 2022) OVER segment AS denominator, numerator / denominator AS p
    FROM ({ACCIDENT_FRAME}) WINDOW segment AS (PARTITION BY departement, agglomeration, type_collision)),
valid AS (SELECT * FROM scored WHERE millesime = 2022),
test AS (SELECT * FROM scored WHERE millesime = 2023),
country AS (SELECT coalesce(max(step), 1) AS step FROM ({_calibrated_step_sql("millesime")})),
zones AS ({_calibrated_step_sql("agglomeration")}),
departments AS (
    SELECT departement, coalesce(own.severe, 0) AS valid_severe, main_agglomeration,
           CASE WHEN valid_severe >= 30 THEN 'department' WHEN zones.step IS NOT NULL THEN 'zone'
                ELSE 'global' END AS basis,
           CASE basis WHEN 'department' THEN own.step WHEN 'zone' THEN zones.step
                ELSE (SELECT step FROM country) END AS department_step
    FROM (SELECT departement,
                 count(*) FILTER (agglomeration) > count(*) FILTER (NOT agglomeration) AS main_agglomeration
          FROM test GROUP BY departement)
    LEFT JOIN ({_calibrated_step_sql("departement")}) own ON own.grp = departement
    LEFT JOIN zones ON zones.grp = main_agglomeration)
"""

_OUTCOMES = f"""
count(*) FILTER (is_grave AND {_MEETS_THRESHOLD}) AS tp, count(*) FILTER (NOT is_grave AND {_MEETS_THRESHOLD}) AS fp,
count(*) FILTER (is_grave AND NOT {_MEETS_THRESHOLD}) AS fn, count(*) FILTER (NOT is_grave AND NOT {_MEETS_THRESHOLD}) AS tn
"""
_RECALL_AND_F1 = f"""
{safe_divide("tp", "tp + fn", "0")} AS recall,
({safe_divide("2 * tp", "2 * tp + fp + fn", "0")} + {safe_divide("2 * tn", "2 * tn + fp + fn", "0")}) / 2 AS f1_macro
"""

THRESHOLD_CALIBRATION = f"""{_SCORED_CTE}
SELECT step::INTEGER AS step, step / 100 AS threshold, count(is_grave) AS severe,
       count(*) FILTER ({_MEETS_THRESHOLD}) AS detected, {safe_divide("detected", "severe", "0")} AS recall,
       step = (SELECT country.step FROM country) AS chosen
FROM range(1, 100) steps(step) LEFT JOIN valid ON is_grave GROUP BY step
"""

THRESHOLD_BY_DEPARTMENT = f"""{_SCORED_CTE}
SELECT * EXCLUDE (department_step), department_step / 100 AS threshold FROM departments
"""

THRESHOLD_POLICY_COMPARISON = f"""{_SCORED_CTE},
cases AS (SELECT * FROM unnest(['global', 'zone', 'department_zone', 'department_global']) a(policy),
                        unnest(['national', 'city']) b(scope)),
decided AS (
    SELECT policy, scope, test.*,
           coalesce(CASE WHEN policy = 'zone' THEN zones.step
                         WHEN policy = 'department_zone' OR (policy = 'department_global' AND basis = 'department')
                             THEN department_step END, (SELECT country.step FROM country)) AS step
    FROM test JOIN departments USING (departement) LEFT JOIN zones ON zones.grp = agglomeration
    JOIN cases ON scope = 'national' OR departement = '75')
SELECT policy, scope, {_OUTCOMES}, {_RECALL_AND_F1}
FROM cases LEFT JOIN decided USING (policy, scope) GROUP BY policy, scope
"""

CLASSIFICATION_REPORT = f"""{_SCORED_CTE},
outcomes AS (
    SELECT policy, {_OUTCOMES}, {safe_divide("tp + tn", "tp + fp + fn + tn", "0")} AS accuracy
    FROM (SELECT 'default' AS policy, 50 AS step UNION ALL SELECT 'calibrated', step FROM country)
    LEFT JOIN test ON true GROUP BY policy),
classes AS (
    SELECT policy, label, {safe_divide("correct", "predicted", "0")} AS "precision",
           {safe_divide("correct", "support", "0")} AS recall,
           {safe_divide('2 * "precision" * recall', '"precision" + recall', "0")} AS f1, support, accuracy
    FROM (SELECT *, 'grave' AS label, tp AS correct, tp + fp AS predicted, tp + fn AS support FROM outcomes
          UNION ALL SELECT *, 'non_grave', tn, tn + fn, tn + fp FROM outcomes))
SELECT * FROM classes
UNION ALL
SELECT policy, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY policy
UNION ALL
SELECT policy, 'weighted_avg', {safe_divide('sum("precision" * support)', "sum(support)", "0")},
       {safe_divide("sum(recall * support)", "sum(support)", "0")}, {safe_divide("sum(f1 * support)", "sum(support)", "0")},
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY policy
"""

METRICS_BY_DEPARTMENT = f"""{_SCORED_CTE}
SELECT departement, {_OUTCOMES}, {_RECALL_AND_F1}, min(p) AS p_min, median(p) AS p_median, max(p) AS p_max,
       tp * 5 < (tp + fn) * 4 AS below_target
FROM test, country GROUP BY departement
"""

AVERAGE_PRECISION = f"""{_SCORED_CTE}
SELECT millesime, count(*) AS n, count(*) FILTER (is_grave) AS severe, count(DISTINCT p) AS distinct_scores,
       coalesce(avg(precision_from_here) FILTER (is_grave), 0) AS avg_precision
FROM (SELECT *, avg(is_grave::INTEGER) OVER (PARTITION BY millesime ORDER BY p DESC) AS precision_from_here FROM scored)
GROUP BY millesime
"""


def build_psi_sql(observations_sql: str) -> str:
    """Build SQL for both sample sizes, bin count, PSI and drift flag per ``grp`` of rows (grp, level, x, is_current)."""
    return f"""
    WITH observations AS ({observations_sql}),
    layout AS (
        SELECT grp, count(*) FILTER (NOT is_current) AS n_reference, count(*) FILTER (is_current) AS n_current,
               min(x) AS low, max(x) AS high,
               CASE WHEN count(DISTINCT x) FILTER (NOT is_current) > 20 THEN ceil(log2(count(*))) + 1 END AS k
        FROM observations GROUP BY grp),
    shares AS (
        SELECT grp, n_reference, n_current, k, level,
               CASE WHEN k IS NULL THEN x ELSE least(floor((x - low) * k / (high - low)), k - 1) END AS bin,
               coalesce(nullif(count(*) FILTER (NOT is_current), 0) / n_reference, 0.0001) AS earlier,
               coalesce(nullif(count(*) FILTER (is_current), 0) / n_current, 0.0001) AS later
        FROM observations JOIN layout USING (grp) WHERE n_reference > 0 AND n_current > 0 GROUP BY 1, 2, 3, 4, 5, 6)
    SELECT grp, n_reference, n_current, coalesce(k, count(*))::INTEGER AS bins,
           sum((later - earlier) * ln(later / earlier)) AS psi, psi >= 0.2 AS drifted
    FROM shares GROUP BY grp, n_reference, n_current, k"""


_FEATURES = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *BOOLEAN_FEATURES]
_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS grp, {'NULL' if name in NUMERIC_FEATURES else name}::VARCHAR AS level, "
    f"{name if name in NUMERIC_FEATURES else 'NULL'}::DOUBLE AS x, split = 'test' AS is_current FROM matrix"
    for name in _FEATURES
)

FEATURE_DRIFT_PSI = f"""
WITH matrix AS (SELECT * FROM ({FEATURE_MATRIX}) WHERE split IN ('train', 'test'))
SELECT feature, bins, psi, drifted
FROM unnest({_FEATURES}) features(feature) LEFT JOIN ({build_psi_sql(_FEATURE_VALUES)}) ON grp = feature
"""

SINGLE_DRIVER_ACCIDENTS = f"""
SELECT millesime, num_acc AS accident_id, sexe, tranche_age FROM ({SILVER_USAGERS}) WHERE catu = 1
QUALIFY count(*) OVER (PARTITION BY millesime, num_acc) = 1
"""

FAIRNESS_GROUP_METRICS = f"""{_SCORED_CTE},
audited AS (
    SELECT *, ({_MEETS_THRESHOLD})::INTEGER AS predicted
    FROM test JOIN ({SINGLE_DRIVER_ACCIDENTS}) USING (millesime, accident_id), country),
rates AS (
    SELECT attribute, groupe, count(*) AS n, avg(is_grave::INTEGER) AS taux_grave_reel,
           avg(predicted) AS taux_predit_grave, avg(predicted) FILTER (is_grave) AS recall,
           avg(predicted) FILTER (NOT is_grave) AS fpr
    FROM (SELECT *, 'sexe' AS attribute, if(sexe = 1, 'Homme', 'Femme') AS groupe FROM audited WHERE sexe IN (1, 2)
          UNION ALL SELECT *, 'tranche_age', tranche_age FROM audited WHERE tranche_age <> 'Inconnu')
    GROUP BY attribute, groupe)
SELECT *, CASE WHEN count(recall) OVER w > 1 THEN max(recall) OVER w - min(recall) OVER w END AS recall_gap,
       CASE WHEN count(fpr) OVER w > 1 THEN max(fpr) OVER w - min(fpr) OVER w END AS fpr_gap
FROM rates WINDOW w AS (PARTITION BY attribute)
"""
