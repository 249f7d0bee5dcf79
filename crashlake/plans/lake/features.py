"""Typed model features, split by year. Features use only information available when an accident is reported."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.plans.lake.accidents import FLAGS

LABEL = "is_grave"
TEST_YEAR = 2023


@dataclass(frozen=True)
class FeatureSet:
    """Feature names grouped by kind. ``sparse`` features are nullable numeric features."""

    name: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...] = ()
    boolean: tuple[str, ...] = ()
    sparse: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.categorical, *self.numeric, *self.boolean, *self.sparse]

    def typed(self) -> list[Column]:
        """Cast the features to their model input types. Codes become strings, so -1 is a category, not a number."""
        columns_by_type = {
            "string": self.categorical,
            "double": (*self.numeric, *self.sparse),
            "boolean": self.boolean,
        }
        type_by_column = {
            name: data_type
            for data_type, names in columns_by_type.items()
            for name in names
        }
        return [F.col(name).cast(type_by_column[name]) for name in self.columns]

    def without(self, name: str, excluded: tuple[str, ...]) -> FeatureSet:
        """Return a new feature set called ``name`` without the ``excluded`` features."""
        kinds = ("categorical", "numeric", "boolean", "sparse")
        remaining = {
            kind: tuple(
                column for column in getattr(self, kind) if column not in excluded
            )
            for kind in kinds
        }
        return FeatureSet(name, **remaining)


BASELINE = FeatureSet(
    "baseline",
    categorical=(
        "luminosite",
        "departement",
        "intersection",
        "meteo",
        "type_collision",
        "categorie_route",
        "regime_circulation",
        "voie_reservee",
        "profil_route",
        "trace_plan",
        "etat_surface",
        "infrastructure",
        "situation",
    ),
    numeric=("nb_voies", "vitesse_max", "heure", "nb_vehicules", "mois"),
    boolean=("agglomeration",),
)
ENRICHED = replace(BASELINE, name="enriched", boolean=(*BASELINE.boolean, *FLAGS))
FEATURE_SETS = {features.name: features for features in (BASELINE, ENRICHED)}


def feature_set(name: str) -> FeatureSet:
    """Look up a feature set by name."""
    if name not in FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {name!r}; expected one of {', '.join(FEATURE_SETS)}"
        )
    return FEATURE_SETS[name]


def assign_split_by_year(test_year: int = TEST_YEAR) -> Column:
    """Assign ``split`` by source file year: validate on the year before ``test_year`` and train on earlier years."""
    year = F.col("millesime")
    split = (
        F.when(year < test_year - 1, "train")
        .when(year < test_year, "valid")
        .when(year == test_year, "test")
    )
    return split.otherwise("unused").alias("split")


def in_split(*splits: str) -> Column:
    """Return a predicate matching rows in the given splits."""
    return F.col("split").isin(*splits)


def build_feature_matrix(accidents: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Select the key, split, typed features, person count and label from accidents or the denormalized star schema."""
    feature_set = replace(ENRICHED, numeric=(*ENRICHED.numeric, "nb_usagers"))
    return accidents.select(
        "millesime",
        "accident_id",
        assign_split_by_year(test_year),
        *feature_set.typed(),
        LABEL,
    )
