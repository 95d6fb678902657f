"""Partition a corpus into shards of bounded size, for jobs that make multiple passes over it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.llm.arrays import RaggedArray, split_batches, whole
from crewbook.operators.joins import exclude_flagged, keep_known_keys
from crewbook.scratch import save_step

SHARD_BYTES = 8 << 20
_BYTES_PER_ROW = 32


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls as empty strings, and any `extra_columns`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_columns,
    )


def _row_bytes() -> Column:
    return F.octet_length("text") + _BYTES_PER_ROW


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def estimate_total_bytes(texts: DataFrame) -> int:
    """Estimate the total size in bytes: the text plus a fixed overhead per row."""
    return texts.agg(F.sum(_row_bytes())).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, total_bytes: int, partition_bytes: int
) -> int:
    """Return enough partitions to use all cores and average at most `partition_bytes` each."""
    return max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // partition_bytes)
    )


class Shards:
    """Documents hash-partitioned by id and text, so that a rerun task sees the same shard.

    Results from one pass can therefore refer to a shard's contents by position. Within one query,
    all passes reuse the same shuffle, which stores the texts compressed. A row with too many
    duplicates to fit in one shard is counted first, and its copies are spread across shards.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        extra_columns: Sequence[Column] = (),
    ):
        texts = select_texts(docs, *extra_columns)
        grouped_rows = texts.groupBy(_row_hash().alias("row_hash"))
        sizes = grouped_rows.agg(
            F.sum(_row_bytes()).alias("room"), F.count("*").alias("copies")
        )
        is_skewed = (F.col("room") > shard_bytes) & (F.col("copies") > 1)
        total_bytes, has_skew = sizes.agg(F.sum("room"), F.bool_or(is_skewed)).first()
        self.count = choose_partition_count(
            docs.sparkSession, total_bytes or 0, shard_bytes
        )
        self.capacity = self.count * shard_bytes

        sharded = texts.withColumns({"shard": self.shard(), "copies": F.lit(1)})
        if has_skew:
            sharded = self._spread(
                sharded, save_step(sizes.where(is_skewed)), shard_bytes
            )
        sharded = sharded.withColumn("text", F.col("text").cast("binary"))
        self._rows = sharded.mapInArrow(_compress, sharded.schema).repartition("shard")

    def shard(self) -> Column:
        """Return the shard holding a row of `select_texts(docs)`, or at least one of its copies."""
        return F.pmod(_row_hash(), F.lit(self.count))

    def _spread(
        self, sharded: DataFrame, skewed_keys: DataFrame, shard_bytes: int
    ) -> DataFrame:
        """Spread each skewed row's `copies` in chunks over consecutive shards, from its own on."""
        hashed = sharded.withColumn("row_hash", _row_hash())
        grouped_rows = keep_known_keys(hashed, skewed_keys, "row_hash").groupBy(
            sharded.drop("copies").columns
        )
        chunk_size = F.ceil(shard_bytes / _row_bytes())
        chunk_index = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col("count") / chunk_size) - 1)
        )
        chunk_columns = {
            "shard": (F.col("shard") + F.col("bundle")) % self.count,
            "copies": F.least(
                chunk_size, F.col("count") - F.col("bundle") * chunk_size
            ),
        }
        chunks = (
            grouped_rows.count()
            .withColumn("bundle", chunk_index)
            .withColumns(chunk_columns)
        )
        unskewed_rows = exclude_flagged(hashed, skewed_keys, "row_hash")
        return unskewed_rows.select(sharded.columns).union(
            chunks.select(sharded.columns)
        )

    def visit(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        *side_inputs: DataFrame,
        constant: Column | None = None,
    ) -> DataFrame:
        """Call `func(shard, docs, *side_inputs)` with Arrow tables for each non-empty shard.

        `docs` are sorted deterministically by id, nulls first. Each side input must have a `shard`
        column; `func` receives the shard's rows without that column. If every shard has side input
        rows, a `constant` such as a scalar subquery can be passed to `func` as its last argument.
        """
        names = [f"extra_{index}" for index in range(len(side_inputs))]

        def process_group(key: tuple, rows: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _decompress(rows))

        def process_cogroup(
            key: tuple, rows: pa.Table, side_rows: pa.Table
        ) -> pa.Table:
            if not len(rows):
                return pa.table({})
            args = [
                pa.Table.from_struct_array(whole(side_rows[name]).drop_null())
                for name in names
            ]
            if "constant" in side_rows.column_names:
                args.append(side_rows["constant"][0].as_py())
            return func(key[0].as_py(), _decompress(rows), *args)

        shards = self._rows.groupBy("shard")
        if not side_inputs:
            return shards.applyInArrow(process_group, schema)
        struct_dfs = [
            df.select("shard", F.struct(*df.drop("shard").columns).alias(name))
            for name, df in zip(names, side_inputs)
        ]
        side_df = reduce(
            lambda acc, df: acc.unionByName(df, True), struct_dfs
        ).repartition("shard")
        # Add the constant after the shuffle, so passes with the same side inputs can reuse it too.
        side_df = (
            side_df if constant is None else side_df.withColumn("constant", constant)
        )
        return shards.cogroup(side_df.groupBy("shard")).applyInArrow(
            process_cogroup, schema
        )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches(batches):
        texts = pa.array(
            map(compress, RaggedArray.of_bytes(batch["text"]).rows()), pa.binary()
        )
        yield batch.set_column(batch.column_names.index("text"), "text", texts)


def _decompress(rows: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in rows.column_names]
    order = pc.sort_indices(rows, sort_keys, null_placement="at_start").to_numpy()
    rows = rows.drop_columns("copies").take(
        np.repeat(order, rows["copies"].to_numpy()[order])
    )
    texts = map(
        zstandard.ZstdDecompressor().decompress,
        RaggedArray.of_bytes(rows["text"]).rows(),
    )
    decompressed = pa.array(texts, pa.binary()).view(pa.string())
    return rows.set_column(rows.column_names.index("text"), "text", decompressed)
