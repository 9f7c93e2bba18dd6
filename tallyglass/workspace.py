"""Scratch storage that is shared by all executors and survives executor loss."""

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyglass.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"tallyglass-{uuid.uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by `spark.checkpoint.dir`.

    The setting is optional in local mode. A cluster requires a checkpoint directory, because
    executors cannot access each other's temporary directories.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory.

    It is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    return f"{_scope.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Results must be saved elsewhere."""
    path = scratch_path(spark, "scope")
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        Folder(spark, path).remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, so partition-dependent values stay stable if an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _run_folder(spark: SparkSession) -> str:
    path = f"{shared_folder(spark)}/{_RUN_NAME}"
    folder = Folder(spark, path)
    if not folder.exists():
        folder.create()
        folder.remove_at_exit()
    return path
