"""Document frequencies of the token pairs aligned between two tokenizers.

A text has about one alignment link per two bytes, too many to shuffle as rows. Documents are
therefore hash-partitioned into blocks of bounded size, and each block pre-aggregates the counts of
its distinct id pairs. Spark sums these partial counts and joins the totals back to the blocks. Even
the most frequent pair produces only one row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewbook.llm.arrays import ArrowColumn, RaggedArray, run_start_mask
from crewbook.llm.shards import choose_partition_count
from crewbook.operators.columns import quoted
from crewbook.operators.joins import join_lookup
from crewbook.scratch import save_step

BLOCK_BYTES = 6 << 20

# A document's distinct pairs are stored in ascending order, with delta-encoded A ids.
_ENTRY = np.dtype([("a_step", "<i4"), ("b", "<i4"), ("links", "<i4")])
_B_BITS = 32


class PairCounts:
    """Corpus-wide pair counts over the output of `align_tokens`; only `pairs` is required.

    The input is materialised, so first select only the columns that `scores` should pass through.
    Duplicate rows count as separate documents. A row without tokens adds no counts and scores 0.
    """

    def __init__(self, aligned: DataFrame, block_bytes: int = BLOCK_BYTES):
        passthrough = F.struct(*map(quoted, aligned.drop("pairs").columns)).alias("doc")
        row_id = F.monotonically_increasing_id().alias("row")
        rows = save_step(aligned.select(passthrough, "pairs", row_id))
        total_bytes = rows.agg(F.sum(F.length("pairs") + 32)).first()[0] or 0
        n_blocks = choose_partition_count(rows.sparkSession, total_bytes, block_bytes)
        bucketed = rows.select(
            F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block"), "doc", "pairs"
        )
        self._doc = rows.schema["doc"]
        self._blocks = bucketed.repartition("block").groupBy("block")
        self._held = self._blocks.applyInArrow(
            _count_pairs, "holder long, pair long, documents long"
        )

    def _totals(self) -> DataFrame:
        totals = self._held.groupBy("pair").agg(F.sum("documents").alias("documents"))
        # Each window partition (one A id) is bounded by the size of B's vocabulary.
        max_count = F.max("documents").over(
            Window.partitionBy(F.shiftright("pair", _B_BITS))
        )
        return totals.withColumn("is_best", F.col("documents") == max_count)

    def table(self) -> DataFrame:
        """Return each aligned (`a_id`, `b_id`) pair with its `documents` count and `is_best` flag.

        `is_best` marks the pairs with the highest count for their A id, including ties.
        """
        return self._totals().select(
            F.shiftright("pair", _B_BITS).cast("int").alias("a_id"),
            (F.col("pair") % 2**_B_BITS).cast("int").alias("b_id"),
            "documents",
            "is_best",
        )

    def scores(self) -> DataFrame:
        """Return the input rows with `n_best` and `count_sum`.

        `n_best` counts a row's links whose pair `is_best`; `count_sum` sums the document frequency
        over all its links.
        """
        totals = join_lookup(self._held.drop("documents"), self._totals(), "pair")
        schema = StructType([self._doc]).add("n_best", "long").add("count_sum", "long")
        scored = self._blocks.cogroup(totals.groupBy("holder")).applyInArrow(
            _score_documents, schema
        )
        return scored.select("doc.*", "n_best", "count_sum")


def pack_pairs(
    link_a_ids: np.ndarray, link_b_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Encode each document's links, delimited by `offsets`, as a compressed `pairs` value."""
    links = RaggedArray(link_a_ids.astype(np.int64) << _B_BITS | link_b_ids, offsets)
    for row in links.rows():
        row.sort()
    run_starts = np.flatnonzero(
        run_start_mask(links.values) | run_start_mask(links.owners())
    )
    pairs = RaggedArray(links.values[run_starts], np.searchsorted(run_starts, offsets))
    doc_starts = pairs.offsets[:-1][pairs.sizes > 0]
    a_ids = pairs.values >> _B_BITS

    entries = np.empty(len(run_starts), _ENTRY)
    entries["a_step"], entries["b"] = np.diff(a_ids, prepend=0), pairs.values
    entries["a_step"][doc_starts] = a_ids[doc_starts]
    entries["links"] = np.diff(run_starts, append=len(links.values))
    entry_bytes = entries.view(np.uint8).reshape(-1, _ENTRY.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = pairs._replace(values=entry_bytes).rows()
    return pa.array((compress(row.T.tobytes()) for row in rows), pa.binary())


def _unpack_pairs(packed: ArrowColumn) -> tuple[RaggedArray, np.ndarray]:
    """Decode each document's distinct pairs and their link counts."""
    decompress = zstandard.ZstdDecompressor().decompress
    entry_bytes = [
        np.frombuffer(decompress(row), np.uint8).reshape(_ENTRY.itemsize, -1).T
        for row in packed.to_pylist()
    ]
    entries = np.ascontiguousarray(np.concatenate(entry_bytes)).view(_ENTRY).ravel()
    prefix_sums = RaggedArray.of_sizes(
        np.cumsum(entries["a_step"]), list(map(len, entry_bytes))
    )
    a_ids = prefix_sums.values - np.append(0, prefix_sums.values)[
        prefix_sums.offsets[:-1]
    ].repeat(prefix_sums.sizes)
    return (
        prefix_sums._replace(values=a_ids << _B_BITS | entries["b"]),
        entries["links"],
    )


def _count_pairs(key: tuple, docs: pa.Table) -> pa.Table:
    pairs, doc_counts = pc.value_counts(
        _unpack_pairs(docs["pairs"])[0].values
    ).flatten()
    block_ids = pa.repeat(key[0], len(pairs))
    return pa.table({"holder": block_ids, "pair": pairs, "documents": doc_counts})


def _score_documents(docs: pa.Table, totals: pa.Table) -> pa.Table:
    pairs, link_counts = _unpack_pairs(docs["pairs"])
    pair_indices = pc.index_in(pairs.values, totals["pair"]).to_numpy()
    n_best, count_sum = (
        pairs.sums(
            totals[column].cast(pa.int64()).to_numpy()[pair_indices] * link_counts
        )
        for column in ("is_best", "documents")
    )
    return pa.table({"doc": docs["doc"], "n_best": n_best, "count_sum": count_sum})
