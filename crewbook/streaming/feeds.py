"""Helpers for reading streaming feeds and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewbook.folders import Folder
from crewbook.sources.schemas import SCHEMAS
from crewbook.sources.store import CombineFn, Table, unchanged

FILES_PER_BATCH = 1000
BATCH_COL = "batch"

# By default, Spark skips files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(input_dir)


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> None:
    """Process all available data, or run until stopped if `every` is set (e.g. `5 minutes`)."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_table(
    table: Table,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
    combine: CombineFn = unchanged,
) -> DataFrame:
    """Apply each micro-batch to `table` idempotently and return its rows with `combine` applied.

    `apply_batch(batch_df, batch_id)` must end with a single write to `table` under that batch ID.
    Spark replays an interrupted batch on restart, and the committed ID shows whether it was
    already applied. Spark does no column pruning for `apply_batch`, so `stream_df` should
    contain only the required columns.
    """
    if table.has_applied(0) and not Folder(table.spark, table.path).exists(
        "checkpoint"
    ):
        # Batch IDs would restart from zero, so new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"{table.path} has lost its checkpoint; use a new output folder"
        )

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Spark only commits a batch's state when its rows are consumed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, batch_id)
            table.compact(combine)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        apply_batch_once
    )
    run_stream(writer, f"{table.path}/checkpoint", every)
    if not table.exists():
        apply_batch(table.spark.createDataFrame([], stream_df.schema).limit(0), -1)
    return combine(table.read())


def append_versions(table: Table, rows: DataFrame, batch: int) -> None:
    """Append new row versions to `table`, tagged with their batch ID."""
    table.append(rows.withColumn(BATCH_COL, F.lit(batch).cast("long")), batch=batch)


def get_latest_versions(versions_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per key, by batch ID, from rows written by `append_versions`."""
    value_cols = versions_df.drop(*keys).columns
    return versions_df.groupBy(*keys).agg(
        *(F.max_by(name, BATCH_COL).alias(name) for name in value_cols)
    )
