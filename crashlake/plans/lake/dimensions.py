"""The star schema's four append-only dimensions. Each natural key is assigned a surrogate key that never changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.sources import files


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``natural_schema`` declares the natural key columns."""

    name: str
    natural_schema: str

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.natural_schema.split(", ")]


# The day of the month is omitted: combined with a department, it often identifies a single accident.
DATE = Dimension("date", "annee int, mois int, heure int")
PLACE = Dimension(
    "lieu",
    "departement string, agglomeration boolean, intersection int, categorie_route int, regime_circulation int, "
    "nb_voies int, voie_reservee int, profil_route int, trace_plan int, vitesse_max int, infrastructure int, "
    "situation int",
)
CONDITIONS = Dimension("conditions", "luminosite int, meteo int, etat_surface int")
COLLISION = Dimension("collision", "type_collision string")
DIMENSIONS = (DATE, PLACE, CONDITIONS, COLLISION)


class DimensionTable:
    """A Parquet dimension table, created empty if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, dimension: Dimension):
        self.spark = spark
        self.path = path
        self.dimension = dimension
        files.make_folder(spark, path)

    def read(self) -> DataFrame:
        """Read the surrogate key, natural key columns and ``first_millesime``, the year whose load added the row."""
        schema = f"{self.dimension.key} bigint, {self.dimension.natural_schema}, first_millesime int"
        return self.spark.read.schema(schema).parquet(self.path)

    def add_new(self, accidents: DataFrame) -> None:
        """Append rows for new natural keys, assigning surrogate keys above the current maximum.

        Each task assigns keys from its own range, so keys have gaps but need no global sort. Keys are only
        authoritative once read back from storage. After an interrupted write, the next call adds the missing rows.
        """
        key = self.dimension.key
        columns = self.dimension.columns
        new_rows = accidents.groupBy(*columns).agg(
            F.min("millesime").alias("first_millesime")
        )
        max_key = 0
        if files.list_names(self.spark, self.path):
            existing_rows = self.read()
            max_key = existing_rows.agg(F.max(key)).first()[0] or 0
            new_rows = new_rows.join(existing_rows, columns, "left_anti")
        with_keys = new_rows.select(
            (F.monotonically_increasing_id() + (max_key + 1)).alias(key), "*"
        )
        with_keys.write.mode("append").parquet(self.path)

    def with_key(self, accidents: DataFrame) -> DataFrame:
        """Add the surrogate key, which is null where the natural key has no match.

        There is no broadcast hint, because the place dimension grows with the data. Spark broadcasts a
        dimension while its files are small, and otherwise uses a shuffle join and splits skewed partitions.
        """
        return accidents.join(
            self.read().drop("first_millesime"), self.dimension.columns, "left"
        )

    def require_unique(self) -> None:
        """Raise ``ValueError`` if a surrogate or natural key is duplicated."""
        key = self.dimension.key
        columns = self.dimension.columns
        counts = (
            F.count("*"),
            F.count_distinct(key),
            F.count_distinct(F.struct(*columns)),
        )
        row_count, key_count, natural_key_count = self.read().agg(*counts).first()
        if not row_count == key_count == natural_key_count:
            raise ValueError(
                f"{self.path} has {row_count} rows but {key_count} keys and {natural_key_count} combinations"
            )
