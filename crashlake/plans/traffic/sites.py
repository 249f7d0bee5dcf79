"""National measurement sites. The site list's header has a column the data lacks, so fields are read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.geo import lambert93_to_degrees
from crashlake.functions.text import null_if_empty, to_decimal
from crashlake.operators.dedup import first_per_key
from crashlake.plans.lake.layout import ACCIDENT_KEY
from crashlake.plans.traffic.located import first_lines, nearest

FIELDS_PER_LINE = 19
# 1-based positions of the fields to extract.
FIELD_POSITIONS = {"site_id": 1, "gestionnaire": 2, "axe": 4, "x_l93": 15, "y_l93": 16}


def parse_site_lines(site_lines: DataFrame) -> DataFrame:
    """Skip the header, split each line into ``fields`` and flag valid lines as ``usable``."""
    header_line_no = site_lines.select(F.min("line_no")).scalar()
    parsed_df = site_lines.filter(F.col("line_no") > header_line_no).select(
        "line_no", F.split("raw_line", ";").alias("fields")
    )
    return parsed_df.withColumn(
        "usable", (F.size("fields") == FIELDS_PER_LINE) & (F.get("fields", 0) != "")
    )


def build_site_reference(site_lines: DataFrame) -> DataFrame:
    """Build the site reference table, deduplicated to the first valid line per site."""
    field_cols = {
        name: F.get("fields", position - 1)
        for name, position in FIELD_POSITIONS.items()
    }
    sites_df = (
        parse_site_lines(site_lines)
        .filter("usable")
        .select(
            "line_no",
            *(
                null_if_empty(field_cols[name]).alias(name)
                for name in ("site_id", "gestionnaire", "axe")
            ),
            *(to_decimal(field_cols[name]).alias(name) for name in ("x_l93", "y_l93")),
        )
    )
    return first_per_key(sites_df, ["site_id"], ["line_no"]).drop("line_no")


def find_nearest_site(caracteristiques: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return the nearest site and its coordinates in degrees for each accident with a site in the search radius."""
    lat, lon = lambert93_to_degrees("x_l93", "y_l93")
    site_coords_df = sites_df.dropna(subset=["x_l93", "y_l93"]).select(
        "site_id", lat.alias("site_lat"), lon.alias("site_lon")
    )
    matches_df = nearest(
        first_lines(caracteristiques),
        site_coords_df,
        "site_id",
        ("site_lat", "site_lon"),
    )
    return matches_df.select(*ACCIDENT_KEY, *site_coords_df.columns, "dist_m")
