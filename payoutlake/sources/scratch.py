"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from payoutlake.sources.folder import Folder

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory shared by all executors and return its path. It is deleted on application exit."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/payoutlake-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create(temporary=True)
    _scoped_folders.get([]).append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created within the block on exit. Required for jobs that run indefinitely."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.release()


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back to avoid recomputation.

    This truncates the lineage and gives the optimiser accurate size statistics: a join broadcasts the result only if
    it is below the session's broadcast threshold, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `rows` and collect aggregate `metrics` in the same pass."""
    observation = Observation()
    materialised = materialise(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialised, observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
