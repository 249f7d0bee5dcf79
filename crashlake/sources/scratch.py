"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crashlake.session import configured
from crashlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``checkpoint()`` as well.

    Only a single-process session may leave the setting unset; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crashlake-")
        fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/crashlake-{label}-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so later joins broadcast the
    table only when it is actually small. Later scans also benefit from column pruning.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in the block finishes, instead of waiting for garbage collection."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def settle(df: DataFrame, label: str) -> DataFrame:
    """Run ``materialize`` with eager shuffle cleanup, so chained steps need only the largest step's shuffle space."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitions and their row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
