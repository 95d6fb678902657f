"""Near-duplicate detection with HyperMinHash LSH and exact verification on word shingle sets.

1. A single scan sketches every text. Documents with identical shingle sets collapse into one node,
   so exact duplicates add no work.
2. The registers are split into LSH bands. Nodes that share a band key form a bucket, identified by
   its smallest node id (the `hub`). Most nodes share no band key and need no further work.
3. Each bucket is compared in one task, or split into tiles of bounded size if it is large. The task
   estimates Jaccard similarity from the sketches, verifies candidate pairs exactly, and skips pairs
   that are already connected. It returns one row per matched node, never one per matching pair.
4. Buckets with several tiles get an exhaustive second pass: nodes outside the largest component are
   compared with all the others, unless they have too many unique shingles to match any.

There are no false positives. With the default settings, the false negative probability is a few in
a million for a pair exactly at the threshold, and under one in a billion at 90% similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    split_batches,
    text_slices,
    merge_components,
)
from crewbook.llm.hashing import shingle_hashes, word_hashes
from crewbook.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    expected_collisions,
    build_sketches,
)
from crewbook.llm.shards import select_texts
from crewbook.llm.signature_tree import build_bitmaps, count_common_bits
from crewbook.operators.components import connected_components
from crewbook.operators.joins import join_lookup, keep_known_keys, left_enrich
from crewbook.scratch import save_step

_ROWS_SCHEMA = "doc_id long, text_hash long, digest binary, size long, sketch binary"
_PAIR_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class NearCopyConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their `width`-word shingles is at least `percent`.
    A lower threshold needs fewer `band_registers`. A pair is verified unless its estimate is more
    than `deviations` standard deviations below the threshold. A tile holds about `tile_shingles`
    shingles or `tile_nodes` sets; these two bound the task size without affecting recall.
    """

    width: int = 5
    percent: int = 85
    band_registers: int = 7
    deviations: float = 5.0
    tile_shingles: int = 400_000
    tile_nodes: int = 500

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 0 < self.band_registers <= BUCKETS
        ):
            raise ValueError(
                f"need a width, a percentage and a band that fits a sketch: {self}"
            )

    def sets(self, texts: ArrowColumn) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text. Requires at least one text."""
        word_batches = (word_hashes(texts[rows]) for rows in text_slices(texts))
        return RaggedArray.stacked(
            [shingle_hashes(words, self.width).distinct() for words in word_batches]
        )

    def is_enough(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        """Return whether these intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection >= self.percent * union


def group_near_copies(
    docs: DataFrame, config: NearCopyConfig = NearCopyConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    The component id is the smallest `doc_id` in the connected component, and rows with that id are
    kept; null ids sort last. ASCII letters are lowercased, and a text shorter than the shingle
    width is a single shingle. Null, empty and blank texts never match. Duplicate rows match like
    any other duplicates, and the threshold is inclusive. Texts are never truncated, and other
    columns are ignored. Empty input returns no rows.
    """
    return _grouped(docs, config).drop("text_hash")


def drop_near_copies(
    docs: DataFrame, config: NearCopyConfig = NearCopyConfig()
) -> DataFrame:
    """Return the rows that `group_near_copies` keeps, preserving all columns regardless of name.

    Rows are deduplicated on id and text. Apart from that, all texts without words are retained.
    """
    row_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_hash()
    ).alias("row")
    retained_keys = (
        _grouped(docs, config)
        .where("kept")
        .select(F.struct("doc_id", "text_hash").alias("row"))
    )
    retained_docs = keep_known_keys(
        docs.select(F.struct("*").alias("doc"), row_key), retained_keys, "row"
    )
    return retained_docs.dropDuplicates(["row"]).select("doc.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _grouped(docs: DataFrame, config: NearCopyConfig) -> DataFrame:
    texts = select_texts(docs, _text_hash())
    sketches = save_step(
        texts.mapInArrow(lambda batches: _sketch_batches(batches, config), _ROWS_SCHEMA)
    )
    nodes = save_step(_nodes(sketches, config))
    members = save_step(_assign_lsh_buckets(nodes, config))
    contents = save_step(_contents(texts, keep_known_keys(nodes, members, "node")))
    components = _LshBuckets(members, contents, config).components()

    grouped = left_enrich(
        sketches.drop("sketch"), _select_representatives(nodes, components), "digest"
    )
    component_id = F.coalesce("keeper", "doc_id")
    return grouped.select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], config: NearCopyConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = config.sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary()
                ),
                "size": shingle_sets.sizes,
                "sketch": pa.array(
                    map(bytes, build_sketches(shingle_sets).astype("<u2")), pa.binary()
                ),
            }
        )


def _decode_registers(sketches: ArrowColumn) -> np.ndarray:
    return RaggedArray.of_bytes(sketches).values.view("<u2").reshape(-1, BUCKETS)


def _nodes(sketches: DataFrame, config: NearCopyConfig) -> DataFrame:
    """Return each distinct shingle set's `node` id, `copies`, representative row and `bands`."""

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ["sketch"]):
            keys = band_keys(
                _decode_registers(batch["sketch"]), config.band_registers
            ).view(np.int64)
            bands = RaggedArray.of_sizes(keys.ravel(), np.full(*keys.shape))
            yield batch.append_column("bands", bands.to_lists())

    by_shingle_set = sketches.where("size > 0").groupBy("digest", "size", "sketch")
    distinct_sets = by_shingle_set.agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.min_by("doc_id", _row_hash()).alias("doc_id"),
        F.min_by("text_hash", _row_hash()).alias("text_hash"),
    )
    nodes = distinct_sets.mapInArrow(
        add_band_keys, f"{distinct_sets.schema.toDDL()}, bands array<long>"
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text_hash")


def _assign_lsh_buckets(nodes: DataFrame, config: NearCopyConfig) -> DataFrame:
    """Return one row per bucket (`hub`) and member `node`, with the node's `size`."""
    # Skip sets so small that one extra shingle misses the threshold: they match only exact duplicates.
    eligible_nodes = nodes.where(config.is_enough(F.col("size"), F.col("size") + 1))
    node_bands = eligible_nodes.select("node", "size", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    members = join_lookup(node_bands, buckets.where("hub < last"), "band")
    return members.select("hub", "node", "size").distinct()


def _contents(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node` with its `sketch` and one representative `text`."""
    row_key = F.struct("doc_id", "text_hash").alias("row")
    joined = join_lookup(
        texts.select(row_key, "text"), nodes.select(row_key, "node", "sketch"), "row"
    )
    return joined.drop("row").dropDuplicates(["node"])


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `digest` with exact or near duplicates to its component's smallest id (`keeper`)."""
    node_components = nodes.select("node", "digest", "copies", "first_id").join(
        components, "node", "left"
    )
    duplicates = node_components.where("copies > 1 OR component IS NOT NULL").select(
        "digest", "first_id", F.coalesce("component", "node").alias("component")
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first_id").alias("keeper")
    )
    return join_lookup(duplicates, representatives, "component").select(
        "digest", "keeper"
    )


@dataclass(frozen=True)
class _LshBuckets:
    """Pairwise comparison of the `members` of each LSH bucket, using their `contents`."""

    members: DataFrame
    contents: DataFrame
    search: NearCopyConfig

    def components(self) -> DataFrame:
        """Return each matched `node` with its connected `component`."""
        tile_counts = self.members.groupBy("hub").agg(self._tiles().alias("tiles"))
        members = save_step(join_lookup(self.members, tile_counts, "hub"))
        # Replicate the hub node to every tile to connect a large near-duplicate cluster in one pass.
        hub_tiles = F.when(F.expr("node = hub"), _index_range("tiles"))
        tile = F.explode(F.coalesce(hub_tiles, F.array(_tile_id("tiles")))).alias(
            "tile"
        )
        tiled = members.select(
            "hub", "node", "size", F.col("node").alias("component"), tile
        )
        edges = self._meet(tiled.withColumn("partner", F.col("tile")))
        components = _compute_components(edges)

        multi_tile_members = members.where("tiles > 1")
        if multi_tile_members.isEmpty():
            return components
        member_components = left_enrich(multi_tile_members, components, "node")
        member_components = member_components.withColumn(
            "component", F.coalesce("component", "node")
        )
        new_edges = self._meet(
            self._remaining_meetings(self._linkable(member_components))
        )
        return (
            components
            if new_edges.isEmpty()
            else _compute_components(edges.union(new_edges))
        )

    def _tiles(self, condition: Column | None = None) -> Column:
        """Return an aggregate counting the tiles for all members, or those matching `condition`."""
        weight = F.greatest(
            "size", F.lit(self.search.tile_shingles // self.search.tile_nodes)
        )
        total_weight = F.sum(
            weight if condition is None else F.when(condition, weight).otherwise(0)
        )
        return F.ceil(total_weight / self.search.tile_shingles)

    def _linkable(self, multi_tile_members: DataFrame) -> DataFrame:
        """Prune members with too many shingles unique to them (`own`) to meet the threshold.

        This rules out the many documents that share only a long template.
        """
        config = self.search

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shingle_sets = config.sets(batch["text"])
                keys, first_indices, counts = np.unique(
                    shingle_sets.values, True, return_counts=True
                )
                node_ids = batch["node"].take(shingle_sets.owners()[first_indices])
                yield pa.record_batch(
                    {"key": keys.view(np.int64), "node": node_ids, "sets": counts}
                )

        texts = keep_known_keys(
            self.contents.select("node", "text"), multi_tile_members, "node"
        )
        by_shingle = texts.mapInArrow(
            count_shingles, "key long, node long, sets long"
        ).groupBy("key")
        shingle_counts = by_shingle.agg(
            F.sum("sets").alias("sets"), F.min("node").alias("node")
        )
        unique_counts = (
            shingle_counts.where("sets = 1")
            .groupBy("node")
            .agg(F.count("*").alias("own"))
        )
        members = save_step(
            left_enrich(multi_tile_members, unique_counts, "node").fillna(0, "own")
        )
        min_unique_counts = members.groupBy("hub").agg(F.min("own").alias("least_own"))
        can_match = config.is_enough(F.expr("size - own"), F.expr("size + least_own"))
        return save_step(
            join_lookup(members, min_unique_counts, "hub").where(can_match)
        )

    def _remaining_meetings(self, members: DataFrame) -> DataFrame:
        """Assign each member a `tile` and replicate it once per `partner` tile to compare with.

        Tiles of the largest component are never compared with each other.
        """
        component_sizes = members.groupBy("hub", "component").count()
        main_component = F.max_by("component", F.struct("count", "component")).alias(
            "main"
        )
        with_main = join_lookup(
            members, component_sizes.groupBy("hub").agg(main_component), "hub"
        )
        is_outside = F.col("component") != F.col("main")
        tile_counts = with_main.groupBy("hub").agg(
            self._tiles(is_outside).alias("outside"),
            self._tiles(~is_outside).alias("inside"),
        )
        tile = F.when(is_outside, _tile_id("outside")).otherwise(
            F.col("outside") + _tile_id("inside")
        )
        n_partners = F.col("outside") + F.when(is_outside, F.col("inside")).otherwise(0)
        return (
            join_lookup(with_main, tile_counts.where("outside > 0"), "hub")
            .withColumns({"tile": tile, "partners": n_partners})
            .withColumn("partner", F.explode(_index_range("partners")))
        )

    def _meet(self, assignments: DataFrame) -> DataFrame:
        """Compare each `tile` with its `partner`; return edges (`a`, `b`) spanning the new matches."""
        config = self.search
        pair_keys = map(
            F.expr,
            ["least(tile, partner) AS ours", "greatest(tile, partner) AS theirs"],
        )
        members = assignments.select(
            "hub", "node", "size", "component", "tile", *pair_keys
        )
        tile_pairs = members.join(self.contents, "node").groupBy(
            "hub", "ours", "theirs"
        )
        return save_step(
            tile_pairs.applyInArrow(
                lambda rows: _compare_tiles(rows, config), "a long, b long"
            )
        )


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), F.col(tile_count_col))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _compute_components(edges: DataFrame) -> DataFrame:
    return save_step(connected_components(edges).select("node", "component"))


def _compare_tiles(members: pa.Table, config: NearCopyConfig) -> pa.Table:
    """Compare two tiles, or one with itself, and map each merged component `a` to its root `b`."""
    component_ids, labels = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    sizes = members["size"].to_numpy()
    sketches = _decode_registers(members["sketch"])
    roots = np.arange(len(component_ids))
    bitmaps = None
    for left, right in _iter_pair_batches(members):
        left_sizes = sizes[left]
        right_sizes = sizes[right]
        passes_size_filter = config.is_enough(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )
        needs_comparison = passes_size_filter & (
            roots[labels[left]] != roots[labels[right]]
        )
        left = left[needs_comparison]
        right = right[needs_comparison]

        collisions = expected_collisions(sizes[left], sizes[right])
        estimate, n_buckets = estimate_jaccard(
            sketches[left], sketches[right], collisions
        )
        stddev = np.sqrt(config.percent * (100 - config.percent) / n_buckets)
        is_candidate = 100 * estimate >= config.percent - config.deviations * stddev
        left = left[is_candidate]
        right = right[is_candidate]
        if not len(left):
            continue

        bitmaps = (
            build_bitmaps(config.sets(members["text"])) if bitmaps is None else bitmaps
        )
        intersection = count_common_bits(bitmaps, bitmaps, left, right)
        is_match = config.is_enough(
            intersection, sizes[left] + sizes[right] - intersection
        )
        roots = merge_components(roots, labels[left[is_match]], labels[right[is_match]])
    return pa.table({"a": component_ids, "b": component_ids[roots]}).filter(
        roots != np.arange(len(component_ids))
    )


def _iter_pair_batches(members: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices, one from each tile, in batches of bounded size."""
    tiles = members["tile"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(tiles == members[column][0].as_py())
        for column in ("ours", "theirs")
    )
    step = _PAIR_BATCH_SIZE // (len(right_rows) + 1) + 1
    for start in range(0, len(left_rows), step):
        left, right = (
            grid.ravel()
            for grid in np.meshgrid(left_rows[start : start + step], right_rows)
        )
        is_unique_pair = (left < right) | (tiles[left] != tiles[right])
        yield left[is_unique_pair], right[is_unique_pair]
