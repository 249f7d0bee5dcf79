"""Re-identification risk audit.

Counts the accidents uniquely identified by location and date, the reason Gold keeps both only at coarse granularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.text import to_decimal, to_integer
from crashlake.operators.dedup import first_per_key
from crashlake.operators.reshape import explode_records
from crashlake.plans.lake.accidents import parse_hour
from crashlake.plans.lake.layout import ACCIDENT_KEY

GRANULARITIES = {
    "point_day": ("lat", "lon", "com", "dep", "an", "mois", "jour"),
    "commune_day": ("com", "dep", "an", "mois", "jour"),
    "department_day": ("dep", "an", "mois", "jour"),
    "department_month_hour": ("dep", "an", "mois", "heure"),
}


def audit_reidentification_risk(caracteristiques: DataFrame) -> DataFrame:
    """Count equivalence classes (``cells``) and uniquely identifiable accidents (``alone``) per year and granularity.

    Accidents are deduplicated to their first raw row. Nulls are grouped like any other value. The table is
    scanned once.
    """
    quasi_identifiers = {
        **{name: to_decimal(name) for name in ("lat", "lon")},
        **{name: F.col(name) for name in ("com", "dep")},
        "an": to_integer("an"),
        **{name: to_integer(name, "tinyint") for name in ("mois", "jour")},
        "heure": parse_hour(),
    }
    accidents = first_per_key(
        caracteristiques.dropna(subset="num_acc"), ACCIDENT_KEY, ["line_no"]
    ).withColumns(quasi_identifiers)
    projections = (
        {
            "granularity": granularity,
            **{
                name: F.when(F.lit(name in columns), F.col(name))
                for name in quasi_identifiers
            },
        }
        for granularity, columns in GRANULARITIES.items()
    )
    class_sizes = (
        accidents.select("millesime", explode_records(projections))
        .groupBy("millesime", "granularity", *quasi_identifiers)
        .count()
    )
    totals = class_sizes.groupBy("millesime", "granularity").agg(
        F.sum("count").alias("accidents"),
        F.count("*").alias("cells"),
        F.count_if(F.col("count") == 1).alias("alone"),
    )
    return totals.withColumn("alone_share", F.col("alone") / F.col("accidents"))
