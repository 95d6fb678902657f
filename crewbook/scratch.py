"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crewbook.folders import ManagedSubfolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session falls back on a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="crewbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return f"{_scratch_scope.get() or get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread allocated inside the block."""
    folder = ManagedSubfolders(spark, get_shared_dir(spark))
    token = _scratch_scope.set(f"{folder.path}/{folder.new_name('scope-')}")
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard_all_but(set())


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to avoid recomputation and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def save_step(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet table and read it back.

    A checkpoint inherits its plan's size estimate, which compounds with each iteration.
    A table reports its actual size, so Spark can also tell when it is small enough to broadcast.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Run `save_step` with zstd compression and immediate shuffle cleanup to reduce disk usage.

    Spark otherwise retains shuffle files until the application's next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return save_step(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` with `save_step` and clean up on exit, so long-running streams leak no files."""
    folder = ManagedSubfolders(df.sparkSession, get_shared_dir(df.sparkSession))
    try:
        yield save_step(df, f"{folder.path}/{folder.new_name('staged-')}")
    finally:
        folder.discard_all_but(set())
