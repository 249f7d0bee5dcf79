"""Append-only model registry of training runs, numbered versions and aliases."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans.models.model import SeverityModel
from crashlake.plans.models.training import TrainingResult
from crashlake.sources import files
from crashlake.sources.journal import Journal

STAGING = "staging"

LEDGER_SCHEMA = (
    "run_id string, recorded_at timestamp, family string, feature_set string, features int, settings string, "
    "train_rows bigint, test_rows bigint, test_severe bigint, threshold double, tp bigint, fp bigint, fn bigint, "
    "tn bigint, recall double, f1_macro double, meets_gates boolean"
)


class NoStagedModelError(LookupError):
    """Raised when no model version has the requested alias."""


@dataclass(frozen=True)
class ModelVersion:
    """A promoted model with its version number and source run ID."""

    version: int
    run_id: str
    model: SeverityModel


class Registry:
    """Model registry backed by a directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        files.make_folder(spark, f"{root}/runs")

    def record(self, result: TrainingResult) -> str:
        """Save the model, log its hyperparameters, threshold and test metrics to the ledger, and return the run ID."""
        run_id, model = uuid4().hex, result.model
        model.save(self.spark, f"{self.root}/models/{run_id}")
        entry = {
            "run_id": run_id,
            "recorded_at": datetime.now(UTC).isoformat(),
            "family": model.recipe.family,
            "feature_set": model.features.name,
            "features": len(model.features.columns),
            "settings": json.dumps(asdict(model.recipe)),
            **result.test_metrics().first().asDict(),
        }
        files.publish_text(
            self.spark, f"{self.root}/runs", f"{run_id}.json", json.dumps(entry)
        )
        return run_id

    def runs(self) -> DataFrame:
        """Read the run ledger, one row per run."""
        return self.spark.read.schema(LEDGER_SCHEMA).json(f"{self.root}/runs")

    def load_run(self, run_id: str) -> SeverityModel:
        """Load the model from a recorded run."""
        return SeverityModel.load(self.spark, f"{self.root}/models/{run_id}")

    def promote(self, run_id: str, alias: str = STAGING) -> int:
        """Register the run's model as the next version, point the alias at it and return the version number."""
        if not files.exists(self.spark, f"{self.root}/runs/{run_id}.json"):
            raise LookupError(f"{self.root} has no run {run_id}")
        version = self.journal("versions").append({"run_id": run_id})
        self.move_alias(version, alias)
        return version

    def move_alias(self, version: int, alias: str = STAGING) -> None:
        """Point the alias at an existing version, e.g. to roll back a promotion. No version is added or deleted."""
        self.journal(f"aliases/{alias}").append(
            {"version": version, "run_id": self._run_of(version)}
        )

    def has_alias(self, alias: str = STAGING) -> bool:
        """Return whether the alias is assigned to a version."""
        return self.journal(f"aliases/{alias}").size() > 0

    def load_alias(self, alias: str = STAGING) -> ModelVersion:
        """Load the version that the alias points at, including its model and threshold."""
        alias_entry = self.journal(f"aliases/{alias}").latest()
        if alias_entry is None:
            raise NoStagedModelError(
                f"no model in {self.root} has the alias {alias!r}; run the benchmark first"
            )
        return self.load_version(alias_entry["version"])

    def load_version(self, version: int) -> ModelVersion:
        """Load a version by number, whether or not it is currently staged."""
        run_id = self._run_of(version)
        return ModelVersion(version, run_id, self.load_run(run_id))

    def journal(self, name: str) -> Journal:
        """Return the registry journal with the given name."""
        return Journal(self.spark, f"{self.root}/{name}")

    def _run_of(self, version: int) -> str:
        entry = self.journal("versions").entry(version)
        if entry is None:
            raise LookupError(f"{self.root} has no version {version}")
        return entry["run_id"]
