"""Versioned Parquet tables with atomic partition overwrites.

Spark's built-in partition overwrite deletes the old folder before moving the new one in, so a failure in between
loses the partition. These tables write new rows to a new folder, then commit by publishing a small manifest that
maps each partition to its folder. Readers therefore always see a consistent snapshot, and a job can safely
overwrite a partition with rows derived from that same partition. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlake.sources import files
from crashlake.sources.literal import create_empty_df

SINGLE_PARTITION_KEY = "all"


@dataclass(frozen=True)
class Manifest:
    """A table version: the partition-to-folder mapping and the metadata (``notes``) committed with the data."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.version:012d}.json"


class VersionedTable:
    """A Parquet table partitioned by ``partition_by``, a year or date SQL expression (one partition if omitted)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._written_here: set[str] = set()

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been committed."""
        file_names = files.list_names(self.spark, f"{self.path}/manifests")
        if not file_names:
            return Manifest()
        return Manifest(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/manifests/{file_names[-1]}")
            )
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (all by default) from the latest version."""
        folders = self.manifest().folders
        selected_partitions = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        if not selected_partitions:
            return create_empty_df(self.spark, self.schema)
        paths = [
            f"{self.path}/{folders[partition]}"
            for partition in sorted(selected_partitions)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (SINGLE_PARTITION_KEY,),
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with their rows in ``df``, clearing any that have no rows."""
        target_partitions = sorted(set(map(str, partitions)))
        old_manifest = self.manifest()
        batch_dir = f"data/{old_manifest.version + 1}-{uuid4().hex}"
        partition_col = (
            F.expr(self.partition_by).cast("string")
            if self.partition_by
            else F.lit(SINGLE_PARTITION_KEY)
        )
        columns = (F.col(column.name).cast(column.dataType) for column in self.schema)
        output_df = df.select(*columns, partition_col.alias("part")).filter(
            F.col("part").isin(target_partitions)
        )
        output_df.write.partitionBy("part").parquet(f"{self.path}/{batch_dir}")

        folder_names = files.list_names(self.spark, f"{self.path}/{batch_dir}")
        new_folders = {
            name.removeprefix("part="): f"{batch_dir}/{name}" for name in folder_names
        }
        unchanged_folders = {
            key: folder
            for key, folder in old_manifest.folders.items()
            if key not in target_partitions
        }
        new_manifest = Manifest(
            old_manifest.version + 1,
            unchanged_folders | new_folders,
            {**old_manifest.notes, **(notes or {})},
        )
        files.publish_text(
            self.spark,
            f"{self.path}/manifests",
            new_manifest.file_name,
            json.dumps(asdict(new_manifest)),
        )

        self._written_here.update(
            new_folders.values(), [batch_dir, f"manifests/{new_manifest.file_name}"]
        )
        self._drop_own_history(old_manifest, new_manifest)

    def _drop_own_history(self, *retained_manifests: Manifest) -> None:
        """Vacuum files this instance wrote that no retained manifest references, so streams do not accumulate files.

        The previous version is retained for in-flight readers. Files written by other runs are never deleted.
        """
        live_paths = {
            path
            for manifest in retained_manifests
            for path in (*manifest.folders.values(), f"manifests/{manifest.file_name}")
        }
        live_paths |= {path.rpartition("/")[0] for path in live_paths}
        for path in self._written_here - live_paths:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/{path}"
            )
            fs.delete(hadoop_path, True)
        self._written_here &= live_paths
