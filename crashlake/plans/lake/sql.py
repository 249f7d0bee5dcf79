"""DuckDB SQL equivalents of the lake jobs, defined over the raw tables."""

from crashlake.functions.sql import decimal, integer, integers, trimmed

SILVER_CARACTERISTIQUES = f"""
SELECT line_no, millesime, num_acc, {integers("TINYINT", "jour mois")}, {integers("INTEGER", "an")}, hrmn,
       {integers("TINYINT", "lum")}, dep, {integers("TINYINT", "agg inter atm col")}
FROM caracteristiques WHERE num_acc IS NOT NULL
"""

SILVER_LIEUX = f"""
SELECT millesime, num_acc, line_no, {integers("TINYINT", "catr circ")},
       CASE WHEN {trimmed("nbv")} IN ('#ERREUR', '#VALEURMULTI') THEN -1
            ELSE {integer("nbv", "SMALLINT")} END::SMALLINT AS nbv,
       {integers("TINYINT", "vosp prof plan")}, {decimal("lartpc")} AS lartpc, {decimal("larrout")} AS larrout,
       {integers("TINYINT", "surf infra situ")}, {integers("SMALLINT", "vma")}
FROM lieux WHERE line_no IN (SELECT min(line_no) FROM lieux WHERE num_acc IS NOT NULL GROUP BY millesime, num_acc)
"""

SILVER_VEHICULES = f"""
SELECT line_no, millesime, num_acc, id_vehicule, num_veh,
       {integers("TINYINT", "senc catv obs obsm choc manv motor")}, {integers("SMALLINT", "occutc")}
FROM vehicules WHERE num_acc IS NOT NULL
"""

SILVER_USAGERS = f"""
SELECT line_no, millesime, num_acc, id_usager, id_vehicule, num_veh,
       {integers("TINYINT", "place catu grav sexe trajet secu1 secu2 secu3 locp")}, actp,
       {integers("TINYINT", "etatp")},
       CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 24 THEN '18-24'
            WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 49 THEN '35-49'
            WHEN age BETWEEN 50 AND 64 THEN '50-64' WHEN age BETWEEN 65 AND 110 THEN '65+'
            ELSE 'Inconnu' END AS tranche_age
FROM (SELECT *, millesime::BIGINT - {integer("an_nais")} AS age FROM usagers) WHERE num_acc IS NOT NULL
"""

_RULE_PREDICATES = {
    "caracteristiques": {
        "num_acc": "IS NOT NULL AND copies = 1",
        "dep": "IS NOT NULL",
        "jour": "BETWEEN 1 AND 31",
        "mois": "BETWEEN 1 AND 12",
        "an": "BETWEEN 2005 AND 2030",
        "lum": "IN (-1, 1, 2, 3, 4, 5)",
        "agg": "IN (1, 2)",
        "inter atm": "BETWEEN -1 AND 9",
        "col": "BETWEEN -1 AND 7",
    },
    "lieux": {
        "num_acc": "IS NOT NULL AND copies = 1",
        "catr": "IN (1, 2, 3, 4, 5, 6, 7, 9)",
        "circ prof plan": "IN (-1, 1, 2, 3, 4)",
        "vosp": "BETWEEN -1 AND 3",
        "surf infra": "BETWEEN -1 AND 9",
        "situ": "IN (-1, 1, 2, 3, 4, 5, 6, 8)",
        "nbv": "BETWEEN -1 AND 20",
        "vma": "BETWEEN -1 AND 200",
    },
    "vehicules": {
        "num_acc id_vehicule": "IS NOT NULL",
        "senc": "BETWEEN -1 AND 3",
        "catv": "BETWEEN -1 AND 99",
        "obs": "BETWEEN -1 AND 17",
        "obsm": "IN (-1, 0, 1, 2, 4, 5, 6, 9)",
        "choc": "BETWEEN -1 AND 9",
        "manv": "BETWEEN -1 AND 26",
        "motor": "BETWEEN -1 AND 6",
    },
    "usagers": {
        "num_acc id_usager": "IS NOT NULL",
        "place": "BETWEEN -1 AND 10",
        "catu": "BETWEEN 1 AND 3",
        "grav": "IN (-1, 1, 2, 3, 4)",
        "sexe": "IN (-1, 1, 2)",
        "trajet": "IN (-1, 0, 1, 2, 3, 4, 5, 9)",
        "etatp": "IN (-1, 1, 2, 3)",
        "tranche_age": "IN ('0-17', '18-24', '25-34', '35-49', '50-64', '65+', 'Inconnu')",
    },
}

_CHECKS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, millesime, '{column}' AS column_name, {column} {predicate} AS ok FROM s_{table}"
    for table, predicates in _RULE_PREDICATES.items()
    for columns, predicate in predicates.items()
    for column in columns.split()
)

QUALITY_RULE_REPORT = f"""
WITH s_caracteristiques AS (
    SELECT *, count(*) OVER (PARTITION BY millesime, num_acc) AS copies FROM ({SILVER_CARACTERISTIQUES})),
s_lieux AS (SELECT *, count(*) OVER (PARTITION BY millesime, num_acc) AS copies FROM ({SILVER_LIEUX})),
s_vehicules AS ({SILVER_VEHICULES}),
s_usagers AS ({SILVER_USAGERS})
SELECT table_name, millesime, column_name, count(ok) AS checked, count(*) FILTER (NOT ok) AS unexpected,
       unexpected = 0 OR (column_name IN ('nbv', 'vma') AND unexpected * 1000 <= checked) AS success
FROM ({_CHECKS})
WHERE column_name <> 'id_usager' OR millesime >= 2021
GROUP BY table_name, millesime, column_name
"""

QUALITY_GATE = f"""
SELECT *, bool_or(NOT success) OVER (PARTITION BY millesime) AS year_blocked
FROM (SELECT table_name, millesime, count(*)::INTEGER AS rules,
             (count(*) FILTER (NOT success))::INTEGER AS failed_rules,
             coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT success), '') AS failed_columns,
             bool_and(success) AS success
      FROM ({QUALITY_RULE_REPORT}) GROUP BY table_name, millesime)
"""

SILVER_ROW_RECONCILIATION = """
SELECT table_name, millesime, count(*) AS rows_in, count(*) - count(num_acc) AS blank_dropped,
       CASE WHEN table_name = 'lieux' THEN count(num_acc) - count(DISTINCT num_acc) ELSE 0 END AS repeats_dropped,
       rows_in - blank_dropped - repeats_dropped AS rows_out
FROM (SELECT 'caracteristiques' AS table_name, millesime, num_acc FROM caracteristiques
      UNION ALL SELECT 'lieux', millesime, num_acc FROM lieux
      UNION ALL SELECT 'vehicules', millesime, num_acc FROM vehicules
      UNION ALL SELECT 'usagers', millesime, num_acc FROM usagers)
GROUP BY table_name, millesime
"""

VEHICLES_PER_ACCIDENT = f"""
SELECT millesime, num_acc, (count(DISTINCT num_veh) + max((num_veh IS NULL)::INTEGER))::INTEGER AS nb_vehicules,
       count(*) FILTER (catv = 2 OR catv BETWEEN 30 AND 36 OR catv BETWEEN 41 AND 43) > 0 AS flag_2roues_motorise,
       count(*) FILTER (catv BETWEEN 13 AND 17 OR catv IN (37, 38)) > 0 AS flag_poids_lourd,
       count(*) FILTER (catv IN (1, 50, 60, 80)) > 0 AS flag_velo_edp
FROM ({SILVER_VEHICULES}) GROUP BY millesime, num_acc
"""

PERSONS_PER_ACCIDENT = f"""
SELECT millesime, num_acc, count(*)::INTEGER AS nb_usagers,
       CASE WHEN count(grav) > 0 THEN count(*) FILTER (grav IN (2, 3)) > 0 END AS is_grave,
       count(*) FILTER (catu = 3) > 0 AS flag_pieton
FROM ({SILVER_USAGERS}) GROUP BY millesime, num_acc
"""


def collision_label(code: str) -> str:
    """Return a SQL expression that maps a collision code to its label."""
    return f"""CASE {code} WHEN 1 THEN 'Deux véhicules - frontale' WHEN 2 THEN 'Deux véhicules - par l''arrière'
        WHEN 3 THEN 'Deux véhicules - par le côté' WHEN 4 THEN 'Trois véhicules et plus - en chaîne'
        WHEN 5 THEN 'Trois véhicules et plus - collisions multiples' WHEN 6 THEN 'Autre collision'
        WHEN 7 THEN 'Sans collision' ELSE 'Non renseigné' END"""


_CANDIDATES = f"""
WITH lines AS (
    SELECT c.*, p.* EXCLUDE (millesime, num_acc), {integer("substr(hrmn, 1, 2)")} AS heure,
           CASE WHEN p.nb_usagers IS NULL THEN 'no_persons'
                WHEN p.is_grave IS NULL THEN 'no_label'
                WHEN NOT coalesce(an BETWEEN 1 AND 9999 AND try(make_date(an, mois, jour)) IS NOT NULL, false)
                    THEN 'bad_date'
                WHEN heure IS NULL THEN 'no_hour'
                WHEN dep IS NULL THEN 'no_department' END AS defect
    FROM ({SILVER_CARACTERISTIQUES}) c LEFT JOIN ({PERSONS_PER_ACCIDENT}) p USING (millesime, num_acc))
SELECT millesime, num_acc AS accident_id, an AS annee, mois::INTEGER AS mois, heure, dep AS departement,
       coalesce(agg = 2, false) AS agglomeration, coalesce(inter::INTEGER, -1) AS intersection,
       coalesce(catr::INTEGER, -1) AS categorie_route, coalesce(circ::INTEGER, -1) AS regime_circulation,
       coalesce(nbv::INTEGER, -1) AS nb_voies, coalesce(vosp::INTEGER, -1) AS voie_reservee,
       coalesce(prof::INTEGER, -1) AS profil_route, coalesce(plan::INTEGER, -1) AS trace_plan,
       coalesce(vma::INTEGER, -1) AS vitesse_max, coalesce(infra::INTEGER, -1) AS infrastructure,
       coalesce(situ::INTEGER, -1) AS situation, coalesce(lum::INTEGER, -1) AS luminosite,
       coalesce(atm::INTEGER, -1) AS meteo, coalesce(surf::INTEGER, -1) AS etat_surface,
       {collision_label("col")} AS type_collision, coalesce(nb_vehicules, 0) AS nb_vehicules, nb_usagers,
       coalesce(flag_2roues_motorise, false) AS flag_2roues_motorise,
       coalesce(flag_poids_lourd, false) AS flag_poids_lourd, coalesce(flag_velo_edp, false) AS flag_velo_edp,
       flag_pieton, is_grave, lines.line_no,
       coalesce(defect, CASE WHEN row_number() OVER (PARTITION BY millesime, num_acc, defect ORDER BY lines.line_no) > 1
                             THEN 'repeated_id' END) AS reason
FROM lines LEFT JOIN ({SILVER_LIEUX}) l USING (millesime, num_acc)
           LEFT JOIN ({VEHICLES_PER_ACCIDENT}) v USING (millesime, num_acc)
"""

ACCIDENT_REJECTS = f"""
SELECT line_no, millesime, accident_id AS num_acc, reason FROM ({_CANDIDATES}) WHERE reason IS NOT NULL
"""

ACCIDENT_FRAME = (
    f"SELECT * EXCLUDE (line_no, reason) FROM ({_CANDIDATES}) WHERE reason IS NULL"
)

CATEGORICAL_FEATURES = (
    "luminosite departement intersection meteo type_collision categorie_route regime_circulation voie_reservee "
    "profil_route trace_plan etat_surface infrastructure situation"
).split()
NUMERIC_FEATURES = "nb_voies vitesse_max heure nb_vehicules mois".split()
BOOLEAN_FEATURES = "agglomeration flag_2roues_motorise flag_poids_lourd flag_velo_edp flag_pieton".split()

FEATURE_MATRIX = f"""
SELECT millesime, accident_id,
       CASE WHEN millesime < 2022 THEN 'train' WHEN millesime = 2022 THEN 'valid'
            WHEN millesime = 2023 THEN 'test' ELSE 'unused' END AS split,
       {", ".join(f"{name}::VARCHAR AS {name}" for name in CATEGORICAL_FEATURES)},
       {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)}, nb_usagers::DOUBLE AS nb_usagers,
       {", ".join(BOOLEAN_FEATURES)}, is_grave
FROM ({ACCIDENT_FRAME})
"""

PLACE_COLUMNS = (
    "departement, agglomeration, intersection, categorie_route, regime_circulation, nb_voies, voie_reservee, "
    "profil_route, trace_plan, vitesse_max, infrastructure, situation"
)

# Surrogate key values are arbitrary, so the next two queries omit them.
FACTS_WITHOUT_KEYS = f"""
SELECT millesime, accident_id, nb_vehicules, nb_usagers, flag_2roues_motorise, flag_poids_lourd, flag_velo_edp,
       flag_pieton, is_grave
FROM ({ACCIDENT_FRAME}) WHERE millesime NOT IN (SELECT millesime FROM ({ACCIDENT_REJECTS}) WHERE reason <> 'bad_date')
"""

PLACES_WITHOUT_KEYS = f"""
SELECT {PLACE_COLUMNS}, min(millesime) AS first_millesime, count(*) AS accidents
FROM ({ACCIDENT_FRAME}) GROUP BY {PLACE_COLUMNS}
"""


def _not_in_history(columns: str) -> str:
    join_condition = " AND ".join(
        f"h.{name} = c.{name}" for name in columns.split(", ")
    )
    return f"NOT EXISTS (SELECT 1 FROM history h WHERE {join_condition})"


_VIOLATIONS = {
    "primary_key": "count(*) OVER (PARTITION BY accident_id) > 1",
    "not_null_heure": "heure IS NULL",
    "not_null_departement": "departement IS NULL",
    "not_null_is_grave": "is_grave IS NULL",
    "foreign_date": _not_in_history("annee, mois, heure"),
    "foreign_lieu": _not_in_history(PLACE_COLUMNS),
    "foreign_conditions": _not_in_history("luminosite, meteo, etat_surface"),
    "foreign_collision": _not_in_history("type_collision"),
}
_CONSTRAINT_CHECKS = " UNION ALL ".join(
    f"SELECT millesime, '{name}' AS constraint_name, {predicate} AS broken FROM candidates c"
    for name, predicate in _VIOLATIONS.items()
)

STAR_CONSTRAINT_AUDIT = f"""
WITH candidates AS ({_CANDIDATES}),
history AS (SELECT * FROM candidates WHERE reason IS NULL AND millesime < 2023)
SELECT millesime, constraint_name, count(*) AS facts, count(*) FILTER (broken) AS violations, violations = 0 AS holds
FROM ({_CONSTRAINT_CHECKS}) GROUP BY millesime, constraint_name
"""
