"""Read and publish the raw tables in a data directory.

Each table is a `<name>.parquet` file or folder, unless a job has published a newer version.
Published versions are plain Parquet under `releases/`, and the latest file under `commits/` lists
the current ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from crewbook.folders import ManagedSubfolders
from crewbook.session import run_concurrently
from crewbook.sources.commits import Commit, CommitLog


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its stored schema; an explicit schema would mask missing columns."""
    return spark.read.parquet(*table_paths(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Return several raw tables in the order given, listing their files concurrently."""
    paths = table_paths(spark, data_dir, *names)
    return run_concurrently(
        spark, *(partial(spark.read.parquet, path) for path in paths)
    )


def table_paths(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Resolve the paths of the given tables from a single consistent snapshot."""
    published = _folders_by_table(_log(spark, data_dir).latest())
    return [f"{data_dir}/{published.get(name, f'{name}.parquet')}" for name in names]


def publish_tables(data_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Atomically replace one or more tables in `data_dir`. On failure, none are replaced."""
    spark = next(iter(tables.values())).sparkSession
    log = _log(spark, data_dir)
    releases = ManagedSubfolders(spark, f"{data_dir}/releases")
    base = log.latest()
    release = releases.new_name(f"{base.number + 1:012}-")
    new_folders = {name: f"releases/{release}/{name}.parquet" for name in tables}
    writes = (
        partial(tables[name].write.parquet, f"{data_dir}/{new_folders[name]}")
        for name in tables
    )
    try:
        run_concurrently(spark, *writes)
    except Exception:
        releases.discard_all_but(set())
        raise
    log.add(
        Commit(
            base.number + 1,
            folders=list((_folders_by_table(base) | new_folders).values()),
        )
    )


def _log(spark: SparkSession, data_dir: str) -> CommitLog:
    return CommitLog(spark, f"{data_dir}/commits")


def _folders_by_table(commit: Commit) -> dict[str, str]:
    return {PurePosixPath(folder).stem: folder for folder in commit.folders}
