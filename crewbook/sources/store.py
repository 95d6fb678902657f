"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before writing, so an interrupted write leaves no data
and a job cannot merge into the table it reads. Here every write goes to a new folder under `data/`,
and a small manifest under `commits/` then lists the folders that make up the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewbook.folders import ManagedSubfolders
from crewbook.operators.columns import select_columns
from crewbook.operators.joins import filter_by_batch_keys
from crewbook.operators.sieve import build_duplicate_key_bitmap, split_by_bitmap
from crewbook.scratch import staged
from crewbook.sources.commits import Commit, CommitLog

# Partition values as strings; None means the whole table.
Partitions = Collection[str] | None
CombineFn = Callable[[DataFrame], DataFrame]

_WRITE = "write"
_DERIVED_PARTITION = "part"
# Each task may write to this many partitions; above that, rows are shuffled by partition first.
_MAX_OPEN_PARTITIONS = 16
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class RowCountError(RuntimeError):
    """Raised when a write has an unexpected row count. The write is not committed."""


def unchanged(rows: DataFrame) -> DataFrame:
    """Return `rows` as is: the identity `CombineFn`, for batches that need no merging."""
    return rows


def key_range_partition(key: str) -> Column:
    """Build a range partition expression for an increasing integer key (at most 625 partitions).

    Each range is about 4% as wide as its lower bound, and spans at least 700,000 keys. A batch of
    recent keys therefore touches only the last few partitions, regardless of table size.
    """
    return F.expr(f"floor(16 * log2(1 + abs({key} / {2**24})))")


def date_range_partition(date_col: str, days: int = 64) -> Column:
    """Build a partition expression that maps dates to consecutively numbered `days`-day ranges."""
    return F.expr(f"floor(unix_date({date_col}) / {days})")


class Table:
    """A Parquet-backed table that supports one writer at a time.

    `partition_by` is a column name, or an expression that is hidden from readers. Its values must
    be non-null numbers or plain words, and low-cardinality enough to list. A write may include a
    `batch` id, which is committed with the rows. Ids must increase; `has_applied` detects replays.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | Column | None = None
    ):
        self.spark = spark
        self.path = path
        self._data = ManagedSubfolders(spark, f"{path}/data")
        self._log = CommitLog(spark, f"{path}/commits")
        self._derived = partition_by if isinstance(partition_by, Column) else None
        self._partition = partition_by if self._derived is None else _DERIVED_PARTITION

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.latest().number > 0

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, if any."""
        return self._log.latest().batch

    def has_applied(self, batch: int) -> bool:
        """Return whether this batch has already been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch <= last_batch_id

    def folders(self) -> list[str]:
        """Return the table's current Parquet folders, for use by external tools."""
        return [f"{self._data.path}/{folder}" for folder in self._published().folders]

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {
            _parse_partition_value(folder) for folder in self._log.latest().folders
        } - {None}

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the distinct partition values of `rows`, or None if the table is unpartitioned."""
        if self._partition is None:
            return None
        values = self._with_partition(rows).select(self._partition).distinct()
        return {str(value) for (value,) in values.collect()}

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        commit = self._published()
        schema = StructType.fromJson(commit.schema)
        rows = self._load(
            [f for f in commit.folders if _is_in_partitions(f, partitions)], schema
        )
        return select_columns(rows, schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Partitions = None,
        batch: int | None = None,
        expect_rows: int | None = None,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `rows`."""
        base = self._log.latest()
        new_folders = self._save(rows, partitions)
        if expect_rows is not None:
            row_count = self._load(new_folders, rows.schema).count()
            if row_count != expect_rows:
                raise RowCountError(
                    f"{self.path}: wrote {row_count} rows, expected {expect_rows}"
                )
        retained_folders = [
            folder
            for folder in base.folders
            if not _is_in_partitions(folder, partitions)
        ]
        self._commit(base, retained_folders + new_folders, rows.schema, batch)

    def append(
        self,
        rows: DataFrame,
        partitions: Partitions = None,
        batch: int | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Append `rows`, which must fall within `partitions` if given.

        Set `is_arranged` to skip rebalancing rows that were already prepared by `arranged`.
        """
        base = self._log.latest()
        new_folders = self._save(rows, partitions, is_arranged)
        self._commit(base, base.folders + new_folders, rows.schema, batch)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` for writing, but only if the average task spans too many partitions.

        The check costs an extra scan of `rows`.
        """
        if self._partition is None:
            return rows
        task_partitions = self._with_partition(rows).select(
            F.spark_partition_id(), self._partition
        )
        file_counts = Counter(task for task, _ in task_partitions.distinct().collect())
        return (
            rows
            if file_counts.total() <= _MAX_OPEN_PARTITIONS * len(file_counts)
            else self._gathered(rows)
        )

    def append_new(
        self,
        rows: DataFrame,
        key: str,
        partitions: Partitions,
        batch: int | None = None,
    ) -> None:
        """Deduplicate `rows` and append those not already stored. Scans `rows` several times.

        A row whose `key` is unique within `rows` and absent from the stored `partitions` is
        guaranteed to be new and is written directly. Only the other rows are shuffled and compared.
        """
        keys = rows.select(key)
        if self.exists():
            keys = keys.union(
                filter_by_batch_keys(self.read(partitions).select(key), rows, key)
            )
        with staged(build_duplicate_key_bitmap(keys, key)) as bitmap:
            unique_rows, candidates = split_by_bitmap(rows, bitmap, key)
            deduplicated = candidates.distinct()
            if self.exists():
                _, stored_candidates = split_by_bitmap(
                    self.read(partitions), bitmap, key
                )
                deduplicated = candidates.subtract(
                    filter_by_batch_keys(stored_candidates, candidates, key)
                )
            if not _within_open_partition_limit(partitions):
                unique_rows, deduplicated = self.arranged(unique_rows), self._gathered(
                    deduplicated
                )
            with _concurrent_writers(rows.sparkSession):
                self.append(
                    unique_rows.union(deduplicated), partitions, batch, is_arranged=True
                )

    def compact(self, combine: CombineFn = unchanged, max_folders: int = 50) -> None:
        """Compact partitions that appends have fragmented across more than `max_folders` folders.

        Pass `combine` to merge partial aggregates or drop superseded rows during the rewrite.
        """
        folder_counts = Counter(map(_parse_partition_value, self._log.latest().folders))
        if fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]:
            self.replace(combine(self.read(fragmented)), fragmented)

    def _published(self) -> Commit:
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._log.latest()

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._derived is None
            else rows.withColumn(self._partition, self._derived)
        )

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        schema = StructType(list(schema)).add(_WRITE, "string")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.option("basePath", self._data.path).schema(schema)
        return reader.parquet(*(f"{self._data.path}/{folder}" for folder in folders))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        if self._partition is None:
            return rows
        # Rebalancing produces one file per small partition and splits large ones across tasks.
        rebalanced = self._with_partition(rows).hint("rebalance", self._partition)
        return select_columns(rebalanced, rows.columns)

    def _save(
        self, rows: DataFrame, partitions: Partitions, is_arranged: bool = False
    ) -> list[str]:
        # Use a Hive-style partition name so Spark reads folders from many writes as one table.
        write_dir = self._data.new_name(
            f"{_WRITE}=w{self._log.latest().number + 1:012}-"
        )
        target_path = f"{self._data.path}/{write_dir}"
        if self._partition is None:
            rows.write.parquet(target_path)
            return [write_dir]
        rows = (
            rows
            if is_arranged or _within_open_partition_limit(partitions)
            else self._gathered(rows)
        )
        self._with_partition(rows).write.parquet(
            target_path, partitionBy=self._partition
        )
        folders = [
            f"{write_dir}/{partition}" for partition in self._data.names(write_dir)
        ]
        if unexpected := [
            _parse_partition_value(f)
            for f in folders
            if not _is_in_partitions(f, partitions)
        ]:
            raise ValueError(
                f"{self.path}: rows lie outside the given partitions: {unexpected}"
            )
        return folders

    def _commit(
        self, base: Commit, folders: list[str], schema: StructType, batch: int | None
    ) -> None:
        batch = base.batch if batch is None else batch
        self._log.add(Commit(base.number + 1, schema.jsonValue(), folders, batch))
        # Retain the previous snapshot for readers that are still using it.
        self._data.discard_all_but(
            {folder.partition("/")[0] for folder in folders + base.folders}
        )


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a file open per partition, instead of sorting all its rows by partition.

    Spark falls back to sorting a task's remaining rows once it exceeds `_MAX_OPEN_PARTITIONS`.
    """
    previous_value = spark.conf.get(_CONCURRENT_WRITERS_SETTING)
    spark.conf.set(_CONCURRENT_WRITERS_SETTING, _MAX_OPEN_PARTITIONS + 1)
    try:
        yield
    finally:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, previous_value)


def _within_open_partition_limit(partitions: Partitions) -> bool:
    return partitions is not None and len(partitions) <= _MAX_OPEN_PARTITIONS


def _parse_partition_value(folder: str) -> str | None:
    return folder.rpartition("=")[2] if "/" in folder else None


def _is_in_partitions(folder: str, partitions: Partitions) -> bool:
    return partitions is None or _parse_partition_value(folder) in partitions
