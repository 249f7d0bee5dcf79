"""Schemas and readers for the raw tables, each stored as ``<folder>/<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _string_columns_ddl(column_names: str) -> str:
    return ", ".join(f"`{name}` string" for name in column_names.split())


_YEARLY_SCHEMA_PREFIX = "line_no bigint, millesime int, "

SCHEMAS = {
    "caracteristiques": _YEARLY_SCHEMA_PREFIX
    + _string_columns_ddl(
        "num_acc jour mois an hrmn lum dep com agg inter atm col adr lat lon"
    ),
    "lieux": _YEARLY_SCHEMA_PREFIX
    + _string_columns_ddl(
        "num_acc catr voie v1 v2 circ nbv vosp prof pr pr1 plan lartpc larrout surf infra situ vma"
    ),
    "vehicules": _YEARLY_SCHEMA_PREFIX
    + _string_columns_ddl(
        "num_acc id_vehicule num_veh senc catv obs obsm choc manv motor occutc"
    ),
    "usagers": _YEARLY_SCHEMA_PREFIX
    + _string_columns_ddl(
        "num_acc id_usager id_vehicule num_veh place catu grav sexe an_nais trajet secu1 secu2 secu3 locp actp etatp"
    ),
    "sensors": "line_no bigint, " + _string_columns_ddl("iu_ac libelle geo_point_2d"),
    "sensor_hours": _string_columns_ddl("iu_ac t_1h q k etat_trafic week_file"),
    "road_sections": _YEARLY_SCHEMA_PREFIX
    + _string_columns_ddl("route prd prf depprd tmja ratio_pl"),
    "site_lines": "line_no bigint, raw_line string",
    "site_snapshots": "snapshot_id bigint, fetched_at timestamp_ntz, payload string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "http_calls": "call_id bigint, called_at timestamp_ntz, endpoint string, status int, duration_ms double",
    "prediction_log": "line_no bigint, raw_line string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Read a raw table as a file stream. Any backlog is processed in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # The file source skips files much older than the newest one it has seen. Raise maxFileAge so none are skipped.
    reader = reader.option("maxFileAge", "36500d")
    # The file source also requires a directory unless the path is a glob, so wrap the name in braces.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
