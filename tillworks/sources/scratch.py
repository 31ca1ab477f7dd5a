"""Intermediate tables in the cluster's shared checkpoint directory.

Materialized tables survive executor loss, so jobs use them to truncate lineage and reuse results.
"""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import StoragePath, OwnedDirectory


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


@cache
def _require_shared_storage(spark: SparkSession, path: str) -> None:
    """Verify that a `file:` path is a shared mount, not node-local disk, by writing rows and reading them back."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    probe_dir = OwnedDirectory(StoragePath(spark, path), "tillworks-trial")
    try:
        if probe_dir.hold(spark.range(0, num_tasks, 1, num_tasks)).count() != num_tasks:
            raise RuntimeError(
                f"spark.checkpoint.dir is {path}, which the executors do not share"
            )
    finally:
        probe_dir.discard()


class ScratchDirectory(OwnedDirectory):
    """A temporary directory that is deleted when the application exits, unless discarded earlier."""

    def __init__(self, spark: SparkSession, label: str):
        parent = StoragePath(spark, get_checkpoint_dir(spark))
        if not spark.sparkContext.master.startswith("local") and parent.uri.startswith(
            "file:"
        ):
            _require_shared_storage(spark, parent.path)
        super().__init__(parent, f"tillworks-{label}")
        self._files.deleteOnExit(self._path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, for results that are reused or need a stable snapshot."""
    return ScratchDirectory(df.sparkSession, "snapshot").hold(df)


def get_target_or_scratch(spark: SparkSession, target: str | None, label: str) -> str:
    """Return `target` if set, otherwise the path of a new scratch directory that is deleted on application exit."""
    return str(target) if target else ScratchDirectory(spark, label).path
