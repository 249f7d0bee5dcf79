"""Join accidents on motorways and national roads to annual average traffic by road, department and marker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.text import (
    SPACE_PATTERN,
    decode,
    extract_full_match,
    allow_surrounding_whitespace,
    to_decimal,
    to_integer,
    zero_pad,
)
from crashlake.operators.joins import interval_join, lookup_join
from crashlake.plans.lake.layout import ACCIDENT_KEY
from crashlake.plans.traffic.located import first_lines

# Route code prefix for each road category (catr) that has traffic sections.
ROUTE_LETTERS = {1: "A", 2: "N"}

# The road field is free text. Only a standalone road number, such as "7", "A 63" or "N104bi", is accepted.
ROAD_NUMBER_PATTERN = rf"[AN]?{SPACE_PATTERN}*+([0-9]{{1,4}})[A-Za-z]{{0,2}}"


def extract_route_codes(lieux: DataFrame) -> DataFrame:
    """Parse each record's road number and marker. Major roads get a ``route`` like ``A0007`` if both are valid."""
    roads_df = lieux.filter(F.col("num_acc").isNotNull()).select(
        "line_no",
        *ACCIDENT_KEY,
        to_integer("catr").alias("catr"),
        extract_full_match(
            "voie", allow_surrounding_whitespace(ROAD_NUMBER_PATTERN)
        ).alias("voie_num"),
        to_integer("pr").alias("pr"),
    )
    route = F.concat(decode("catr", ROUTE_LETTERS), F.lpad("voie_num", 4, "0"))
    return roads_df.withColumn("route", F.when(F.col("pr") >= 0, route))


def normalize_sections(road_sections: DataFrame) -> DataFrame:
    """Cast the numeric section columns and zero-pad department codes to match the accident files."""
    return road_sections.select(
        F.col("line_no").alias("section_line_no"),
        "millesime",
        "route",
        zero_pad("depprd", 2).alias("dep"),
        *(to_integer(marker).alias(marker) for marker in ("prd", "prf")),
        *(to_decimal(measure).alias(measure) for measure in ("tmja", "ratio_pl")),
    )


def match_sections(
    caracteristiques: DataFrame, lieux: DataFrame, road_sections: DataFrame
) -> DataFrame:
    """Join each road record to every section of the same year, route and department whose range contains its marker."""
    eligible_df = extract_route_codes(lieux).filter(
        F.col("catr").isin(*ROUTE_LETTERS) & F.col("route").isNotNull()
    )
    points_df = lookup_join(
        eligible_df,
        first_lines(caracteristiques).select(*ACCIDENT_KEY, "dep"),
        ACCIDENT_KEY,
        "inner",
    )
    matches_df = interval_join(
        points_df,
        normalize_sections(road_sections),
        ["millesime", "route", "dep"],
        "pr",
        "prd",
        "prf",
    )
    lieux_line_no = F.col("line_no").alias("lieux_line_no")
    return matches_df.select(
        lieux_line_no,
        "section_line_no",
        *ACCIDENT_KEY,
        "route",
        "dep",
        "pr",
        "tmja",
        "ratio_pl",
    )


def match_funnel(lieux: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Compute the yearly funnel: all road records, major roads, valid routes and accidents matched to a section."""
    road_counts_df = (
        extract_route_codes(lieux)
        .groupBy("millesime")
        .agg(
            F.count("*").alias("road_lines"),
            F.count_if(F.col("catr").isin(*ROUTE_LETTERS)).alias("major_lines"),
            F.count("route").alias("eligible_lines"),
        )
    )
    match_counts_df = matches_df.groupBy("millesime").agg(
        F.count_distinct("num_acc").alias("matched_accidents")
    )
    shares = {
        "eligible_share": F.try_divide("eligible_lines", "road_lines"),
        "matched_share": F.try_divide("matched_accidents", "road_lines"),
        "matched_of_eligible": F.try_divide("matched_accidents", "eligible_lines"),
    }
    return (
        road_counts_df.join(match_counts_df, "millesime", "left")
        .fillna(0, ["matched_accidents"])
        .withColumns(shares)
    )


def count_by_road_category(lieux: DataFrame) -> DataFrame:
    """Count road records per category, most frequent first, to show how few roads the sections can cover."""
    counts_df = (
        extract_route_codes(lieux).groupBy("catr").agg(F.count("*").alias("road_lines"))
    )
    return counts_df.orderBy(F.desc("road_lines"), "catr")
