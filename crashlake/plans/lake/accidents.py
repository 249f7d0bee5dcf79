"""Build one labelled row per accident from the four Silver tables.

Each table is first reduced to one row per accident, with partial aggregation before the shuffle. The joins
are then one-to-one and reuse the existing partitioning, so a hot accident key cannot cause skew.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.text import decode, to_integer
from crashlake.functions.times import calendar_hour
from crashlake.operators.dedup import first_per_key
from crashlake.operators.joins import lookup_join
from crashlake.plans.lake.layout import ACCIDENT_KEY, Tables
from crashlake.plans.lake.silver import NOT_SPECIFIED_CODE

CITY_DEPARTMENT = "75"

# The vehicle categories (catv) of each class.
VEHICLE_CLASSES = {
    "flag_2roues_motorise": (2, 30, 31, 32, 33, 34, 35, 36, 41, 42, 43),
    "flag_poids_lourd": (13, 14, 15, 16, 17, 37, 38),
    "flag_velo_edp": (1, 50, 60, 80),
}
FLAGS = (*VEHICLE_CLASSES, "flag_pieton")

# Data dictionary codes for injury severity (grav), road user category (catu) and zone (agg).
KILLED, HOSPITALISED = 2, 3
DRIVING, WALKING = 1, 3
BUILT_UP = 2

# Data dictionary labels for the collision types (col).
COLLISION_LABELS = {
    1: "Deux véhicules - frontale",
    2: "Deux véhicules - par l'arrière",
    3: "Deux véhicules - par le côté",
    4: "Trois véhicules et plus - en chaîne",
    5: "Trois véhicules et plus - collisions multiples",
    6: "Autre collision",
    7: "Sans collision",
}
UNKNOWN_COLLISION = "Non renseigné"

# Maps each coded Gold column to its Silver source column.
CODED_COLUMNS = {
    "intersection": "inter",
    "categorie_route": "catr",
    "regime_circulation": "circ",
    "nb_voies": "nbv",
    "voie_reservee": "vosp",
    "profil_route": "prof",
    "trace_plan": "plan",
    "vitesse_max": "vma",
    "infrastructure": "infra",
    "situation": "situ",
    "luminosite": "lum",
    "meteo": "atm",
    "etat_surface": "surf",
}

BAD_DATE = "bad_date"


def collision_label(code: Column | str) -> Column:
    """Map a collision type code to its label."""
    return decode(code, COLLISION_LABELS, UNKNOWN_COLLISION)


def parse_hour() -> Column:
    """Parse the first two characters of ``hrmn`` as an integer hour."""
    return to_integer(F.substring("hrmn", 1, 2))


def aggregate_vehicles_per_accident(vehicules: DataFrame) -> DataFrame:
    """Count distinct ``num_veh`` values per accident (null counts as one) and flag the vehicle classes involved."""
    flags = (
        F.bool_or(F.coalesce(F.col("catv").isin(*codes), F.lit(False))).alias(flag)
        for flag, codes in VEHICLE_CLASSES.items()
    )
    vehicles = vehicules.groupBy(*ACCIDENT_KEY, "num_veh").agg(*flags)
    return vehicles.groupBy(*ACCIDENT_KEY).agg(
        F.count("*").cast("int").alias("nb_vehicules"),
        *(F.bool_or(flag).alias(flag) for flag in VEHICLE_CLASSES),
    )


def aggregate_persons_per_accident(usagers: DataFrame) -> DataFrame:
    """Compute each accident's person count, pedestrian flag and label (severe if anyone was killed or hospitalised).

    The label is null when all injury codes are null, because "unknown" must not be learned as "not severe".
    """
    return usagers.groupBy(*ACCIDENT_KEY).agg(
        F.count("*").cast("int").alias("nb_usagers"),
        F.bool_or(F.col("grav").isin(KILLED, HOSPITALISED)).alias("is_grave"),
        F.bool_or(F.col("catu").eqNullSafe(WALKING)).alias("flag_pieton"),
    )


def build_accident_facts(silver: Tables) -> DataFrame:
    """Return one row per accident that has a label and a valid record. The result contains no nulls."""
    # Sort invalid records last instead of filtering them first, to avoid parsing their dates twice.
    records = silver["caracteristiques"].withColumn(
        "defective", _validation_error().isNotNull()
    )
    valid_records = first_per_key(
        records, ACCIDENT_KEY, ["defective", "line_no"]
    ).filter("NOT defective")
    labelled = aggregate_persons_per_accident(silver["usagers"]).filter(
        F.col("is_grave").isNotNull()
    )
    return _join_road_and_vehicles(
        valid_records.join(labelled, ACCIDENT_KEY), silver
    ).select(*_gold_columns())


def get_rejected_records(caracteristiques: DataFrame, usagers: DataFrame) -> DataFrame:
    """Return the records that ``build_accident_facts`` rejects, each with the first reason that applies."""
    records = lookup_join(
        caracteristiques,
        _join_person_aggregates(caracteristiques, usagers),
        ACCIDENT_KEY,
    )
    return records.select("line_no", *ACCIDENT_KEY, _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def build_candidate_facts(silver: Tables) -> DataFrame:
    """Return all accident records in the ``build_accident_facts`` schema, plus a nullable rejection ``reason``."""
    records = silver["caracteristiques"]
    details = _join_road_and_vehicles(
        _join_person_aggregates(records, silver["usagers"]), silver
    )
    return lookup_join(records, details, ACCIDENT_KEY).select(
        *_gold_columns(), _rejection_reason()
    )


def _join_road_and_vehicles(accidents: DataFrame, silver: Tables) -> DataFrame:
    with_road = accidents.join(silver["lieux"].drop("line_no"), ACCIDENT_KEY, "left")
    return with_road.join(
        aggregate_vehicles_per_accident(silver["vehicules"]), ACCIDENT_KEY, "left"
    )


def _join_person_aggregates(
    caracteristiques: DataFrame, usagers: DataFrame
) -> DataFrame:
    first_valid_line = F.min(
        F.when(_validation_error().isNull(), F.col("line_no"))
    ).alias("kept_line")
    accidents = caracteristiques.groupBy(*ACCIDENT_KEY).agg(first_valid_line)
    return accidents.join(aggregate_persons_per_accident(usagers), ACCIDENT_KEY, "left")


@cache
def _validation_error() -> Column:
    return (
        F.when(
            calendar_hour(F.col("an"), F.col("mois"), F.col("jour")).isNull(), BAD_DATE
        )
        .when(parse_hour().isNull(), "no_hour")
        .when(F.col("dep").isNull(), "no_department")
    )


def _rejection_reason() -> Column:
    label_error = F.when(F.col("nb_usagers").isNull(), "no_persons").when(
        F.col("is_grave").isNull(), "no_label"
    )
    duplicate_error = F.when(F.col("line_no") > F.col("kept_line"), "repeated_id")
    return F.coalesce(label_error, _validation_error(), duplicate_error).alias("reason")


@cache
def _gold_columns() -> list[Column | str]:
    return [
        "millesime",
        F.col("num_acc").alias("accident_id"),
        F.col("an").alias("annee"),
        F.col("mois").cast("int"),
        parse_hour().alias("heure"),
        F.col("dep").alias("departement"),
        F.col("agg").eqNullSafe(BUILT_UP).alias("agglomeration"),
        *(
            F.coalesce(source, F.lit(NOT_SPECIFIED_CODE)).alias(name)
            for name, source in CODED_COLUMNS.items()
        ),
        collision_label("col").alias("type_collision"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("nb_vehicules", "nb_usagers")
        ),
        *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in FLAGS),
        "is_grave",
    ]
