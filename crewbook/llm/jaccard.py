"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Deduplicate identical sets into a single node, so exact duplicates add no work.
2. Count shingle frequencies across the corpus and apply prefix filtering. Two similar sets must
   share one of their rarest shingles (the prefix), so a set whose prefix shingles occur nowhere
   else is dropped. This eliminates most sets.
3. Assign each prefix shingle a hub: the smallest node with that shingle in its prefix. Nodes with
   the same hub form a forest of signature trees, and any two similar nodes share a forest.
4. Partition each forest by set size into trees of bounded weight. Spark pairs the trees whose root
   bounds allow enough overlap. A task traverses each pair, pruning by bitmaps and sizes until it
   reaches exact overlaps.
5. Each task returns link counts and spanning star edges instead of the full edge list.

Counting the links among n distinct near-duplicates takes n**2/2 bitmap comparisons, distributed
evenly across tasks. Finding only the connected components is cheaper, because nodes already known
to be connected aren't compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from crewbook.llm.hashing import HashGroups, shingle_hashes, word_hashes
from crewbook.llm.shards import SHARD_BYTES, Shards, select_texts
from crewbook.llm.signature_tree import (
    TreeLevel,
    build_bitmaps,
    count_common_bits,
    find_similar_pairs,
)
from crewbook.llm.totals import REQUEST_SCHEMA, TotalsExchange, truncate_keys
from crewbook.operators.components import component_labels
from crewbook.operators.joins import join_lookup, left_enrich
from crewbook.operators.ordering import SortedBlocks
from crewbook.scratch import save_step

_ROWS_SCHEMA = "doc_id long, text_hash long, shard long, digest binary, n_shingles long"
_SETS_SCHEMA = "node long, copies long, size long, prefix int, shared array<long>"
_STARS_SCHEMA = "hub long, a long, b long, circle long, links long"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for the Jaccard similarity join.

    Documents are linked if their sets of `width`-word shingles are at least `percent`% similar.
    Each tree is limited to roughly `tree_shingles` shingles or `tree_leaves` sets. Like
    `shard_bytes`, these limits bound task size and don't affect the result.
    """

    width: int = 5
    percent: int = 75
    tree_shingles: int = 500_000
    tree_leaves: int = 1000
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"need a positive width and a percentage above 0: {self}")

    def sets(self, texts: ArrowColumn) -> RaggedArray:
        """Return the distinct shingle hashes of each text. Requires at least one text."""
        word_batches = (
            word_hashes(texts[row_slice]) for row_slice in text_slices(texts)
        )
        return RaggedArray.stacked(
            [shingle_hashes(batch, self.width).distinct() for batch in word_batches]
        )


def jaccard_join(docs: DataFrame, config: JaccardConfig = JaccardConfig()) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links` to other rows.

    `component_id` is the smallest `doc_id` in the row's connected component. ASCII letters are
    lowercased, and a text shorter than the shingle width forms a single shingle. Null, empty and
    blank texts have no links. Duplicate rows are linked like any other identical texts. The
    similarity threshold is inclusive. Texts are never truncated, and other columns are ignored.
    Empty input returns no rows.
    """
    join = _JaccardJoin(docs, config)
    star_edges = join.all_links()
    link_counts = star_edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = left_enrich(join.grouped_nodes(star_edges), link_counts, "node")
    return left_enrich(join.rows, nodes, "digest").select(
        "doc_id",
        "n_shingles",
        F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one row with the smallest `doc_id` per `jaccard_join` component, with all its columns.

    Rows whose text has no words are all retained, apart from exact duplicate rows.
    """
    join = _JaccardJoin(docs, config)
    canonical_keys = (
        join.grouped_nodes(join.spanning_links())
        .where("keeper = first")
        .select("keeper")
    )
    blank_keys = join.rows.where("n_shingles = 0").select(_row_key(F.col("text_hash")))
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), _row_key(_text_hash()).alias("keeper")
    )
    retained_docs = keyed_docs.join(
        canonical_keys.union(blank_keys), "keeper", "left_semi"
    )
    return retained_docs.dropDuplicates(["keeper"]).select("doc.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _row_key(text_hash: Column) -> Column:
    """Build a struct key that identifies a row and sorts by `doc_id`, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(F.isnull(doc_id).alias("no_id"), doc_id.alias("doc_id"), text_hash)


class _JaccardJoin:
    """Materialized stages of the join: `rows`, nodes, shingle sets and forest membership."""

    def __init__(self, docs: DataFrame, config: JaccardConfig):
        self._similarity = config
        shards = Shards(docs, config.shard_bytes)
        totals = TotalsExchange(shards.count)
        processor = _ShardProcessor(config, totals, shards.capacity // 4)

        texts = select_texts(docs, _text_hash()).withColumn("shard", shards.shard())
        self.rows = save_step(
            texts.mapInArrow(lambda batches: processor.digest(batches), _ROWS_SCHEMA)
        )
        rows_by_digest = self.rows.where("n_shingles > 0").groupBy("digest")
        self._nodes = save_step(
            rows_by_digest.agg(
                F.count("*").alias("copies"),
                F.min(_row_key(F.col("text_hash"))).alias("first"),
                F.min_by("shard", F.xxhash64("digest", "shard")).alias("home"),
            ).withColumn("node", F.monotonically_increasing_id())
        )
        shard_nodes = self._nodes.selectExpr(
            "home AS shard", "digest", "node", "copies"
        )
        counts = totals.answer(
            shards.visit(processor.count_shingles, REQUEST_SCHEMA, shard_nodes)
        )
        self._sets = save_step(
            shards.visit(processor.linkable_sets, _SETS_SCHEMA, shard_nodes, counts)
        )
        self._members = save_step(self._forest_members())

    def _forest_members(self) -> DataFrame:
        """Return one row per (`node`, `hub`), with the node's smaller hub IDs in `earlier`."""
        prefix = F.explode(F.slice("shared", 1, F.col("prefix"))).alias("shingle")
        postings = self._sets.select(
            "node", "size", F.size("shared").alias("n_shared"), prefix
        )
        node_bounds = F.min("node").alias("hub"), F.max("node").alias("last")
        hubs = postings.groupBy("shingle").agg(*node_bounds).where("hub < last")
        node_hubs = (
            join_lookup(postings, hubs, "shingle").drop("shingle", "last").distinct()
        )
        return (
            _filter_by_size(save_step(node_hubs), self._similarity.percent)
            .groupBy("node", "size", "n_shared")
            .agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
            .select("*", F.posexplode("hubs").alias("place", "hub"))
            .selectExpr(
                "node", "size", "n_shared", "hub", "slice(hubs, 1, place) AS earlier"
            )
        )

    def all_links(self) -> DataFrame:
        """Return star edges that count each link once, at the first hub its two nodes share."""
        clustered_members = self._members.withColumn("circle", F.get("earlier", 0))
        return self._compare(_exclude_largest_cluster(clustered_members))

    def spanning_links(self) -> DataFrame:
        """Return star edges that yield the same connected components as `all_links`.

        The first pass compares each forest against a sample of its nodes, about one tree in size.
        The second compares only the nodes still outside the forest's largest component against
        the others.
        """
        n_trees = F.ceil(F.sum(self._weight()) / self._similarity.tree_shingles).alias(
            "trees"
        )
        forest_sizes = self._members.groupBy("hub").agg(n_trees)
        members = save_step(join_lookup(self._members, forest_sizes, "hub"))
        is_sampled = F.pmod(F.xxhash64("node"), F.col("trees")) == 0
        star_edges = self._compare(members.withColumn("is_open", is_sampled))
        unsampled = members.where(~is_sampled)
        if unsampled.isEmpty():
            return star_edges
        clusters = star_edges.groupBy("hub", F.expr("a AS node")).agg(
            F.expr("max(circle) AS circle")
        )
        clustered_members = save_step(left_enrich(unsampled, clusters, ["hub", "node"]))
        return star_edges.union(
            self._compare(_exclude_largest_cluster(clustered_members))
        )

    def _weight(self) -> Column:
        min_weight = self._similarity.tree_shingles // self._similarity.tree_leaves
        return F.greatest("size", F.lit(min_weight))

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare members flagged `is_open` against all members of the same forest."""
        percent = self._similarity.percent
        ordered = SortedBlocks.of(members, ["hub"], ["is_open", "size", "node"])
        cumulative_weights = ordered.running_sum("filled", self._weight()).rows()
        tree_id = F.expr(f"(filled - 1) div {self._similarity.tree_shingles}")
        leaves = save_step(cumulative_weights.withColumn("tree", tree_id))
        pair_tree_ids = F.explode(F.array_distinct(F.array("ours", "theirs")))
        pairs = tree_pairs(leaves, percent).withColumn("tree", pair_tree_ids)
        pair_leaves = leaves.select("hub", "tree", "node", "earlier").join(
            pairs, ["hub", "tree"]
        )
        grouped = pair_leaves.join(self._sets.drop("prefix"), "node").groupBy(
            "hub", "ours", "theirs"
        )
        return save_step(
            grouped.applyInArrow(
                lambda table: _join_trees(table, percent), _STARS_SCHEMA
            )
        )

    def grouped_nodes(self, star_edges: DataFrame) -> DataFrame:
        """Return each node with `keeper`, the smallest `first` row key in its component."""
        node_keys = self._nodes.select("node", "first")
        labeled_nodes = save_step(component_labels(star_edges).join(node_keys, "node"))
        canonical_keys = labeled_nodes.groupBy("label").agg(
            F.min("first").alias("keeper")
        )
        canonical_by_node = join_lookup(labeled_nodes, canonical_keys, "label").select(
            "node", "keeper"
        )
        nodes = left_enrich(self._nodes, canonical_by_node, "node")
        return nodes.withColumn("keeper", F.coalesce("keeper", "first"))


def tree_pairs(leaves: DataFrame, percent: int) -> DataFrame:
    """Return each forest's candidate tree pairs (`ours`, `theirs`) after root-level pruning.

    `n_shared` is an upper bound on a set's overlap with any other, so this step prunes the many
    documents that share only a long boilerplate passage.
    """
    roots = leaves.groupBy("hub", "tree").agg(
        F.min("size").alias("smallest"),
        F.max("n_shared").alias("n_shared"),
        F.max("is_open").alias("is_open"),
    )
    max_overlap = "least(x.n_shared, y.n_shared)"
    # Members flagged `is_open` sort last, so only the later tree of a pair needs checking.
    return (
        roots.alias("x")
        .join(roots.where("is_open").alias("y"), "hub")
        .where("x.tree <= y.tree")
        .where(
            f"100L * {max_overlap} >= {percent} * (x.smallest + y.smallest - {max_overlap})"
        )
        .selectExpr("hub", "x.tree AS ours", "y.tree AS theirs")
    )


def _filter_by_size(members: DataFrame, percent: int) -> DataFrame:
    """Keep members whose forest contains another member of similar size.

    Without this filter, a long text that quotes many short ones would be shuffled to all of their
    forests.
    """
    banded = members.withColumn("band", F.floor(F.log(101 / percent, "size")))
    adjacent_bands = banded.withColumn(
        "band", F.expr("explode(sequence(band - 1, band + 1))")
    )
    candidate_bands = adjacent_bands.groupBy("hub", "band").count().where("count > 1")
    return join_lookup(banded, candidate_bands, ["hub", "band"], "left_semi")


def _exclude_largest_cluster(members: DataFrame) -> DataFrame:
    """Flag members as `is_open` unless they belong to their forest's largest cluster.

    Members of the same cluster (`circle`) don't need to be compared with each other.
    """
    cluster_sizes = (
        members.where(F.isnotnull("circle")).groupBy("hub", "circle").count()
    )
    largest = cluster_sizes.groupBy("hub").agg(
        F.max_by("circle", F.struct("count", "circle")).alias("main")
    )
    is_open = F.coalesce(F.col("circle") != F.col("main"), F.lit(True))
    return left_enrich(members, largest, "hub").withColumn("is_open", is_open)


@dataclass(frozen=True)
class _ShardProcessor:
    """Executor-side text processing. Overestimated counts affect only the shingle order."""

    similarity: JaccardConfig
    totals: TotalsExchange
    most_shingles: int

    def digest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's text with the digest and size of its shingle set."""
        for batch in split_batches(batches):
            sets = self.similarity.sets(batch["text"])
            with_digest = batch.drop_columns("text").append_column(
                "digest", _set_digests(sets)
            )
            yield with_digest.append_column("n_shingles", pa.array(sets.sizes))

    def count_shingles(self, shard: int, docs: pa.Table, nodes: pa.Table) -> pa.Table:
        """Count the shingles of the `nodes` assigned to this shard."""
        keys = truncate_keys(self._sets_of(docs, nodes).values, self.most_shingles)
        return self.totals.ask(shard, *np.unique(keys, return_counts=True))

    def linkable_sets(
        self, _: int, docs: pa.Table, nodes: pa.Table, counts: pa.Table
    ) -> pa.Table:
        """Return each candidate set's `shared` shingles, rarest first, and its `prefix` length."""
        sets = self._sets_of(docs, nodes)
        keys = HashGroups.of(truncate_keys(sets.values, self.most_shingles))
        frequencies = keys.spread(self.totals.read(counts))
        min_overlap = -(-self.similarity.percent * sets.sizes // 100)
        prefix_lengths = sets.sums(frequencies > 1) - min_overlap + 1
        candidates = np.flatnonzero(prefix_lengths > 0)

        shared_mask = (frequencies > 1) & (prefix_lengths > 0)[sets.owners()]
        shared = sets.where(shared_mask)
        frequency_order = np.lexsort(
            [shared.values, frequencies[shared_mask], shared.owners()]
        )
        shared = shared._replace(values=shared.values[frequency_order].view(np.int64))
        return pa.table(
            {
                "node": nodes["node"].take(candidates),
                "copies": nodes["copies"].take(candidates),
                "size": sets.sizes[candidates],
                "prefix": prefix_lengths[candidates].astype(np.int32),
                "shared": shared.take(candidates).to_lists(),
            }
        )

    def _sets_of(self, docs: pa.Table, nodes: pa.Table) -> RaggedArray:
        sets = self.similarity.sets(docs["text"])
        return sets.take(pc.index_in(nodes["digest"], _set_digests(sets)).to_numpy())


def _set_digests(sets: RaggedArray) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary())


def _join_trees(leaves: pa.Table, percent: int) -> pa.Table:
    """Run the similarity join on two trees, or self-join a single tree.

    Return one row per linked node `a`, with the smallest node `b` in its component and its number
    of `links` to other rows. The cluster label `circle` is the component's last leaf, which is
    usually the same across pairs that share the later tree.
    """
    leaves = leaves.sort_by([(name, "ascending") for name in ("tree", "size", "node")])
    nodes, trees, sizes, copies = (
        leaves[name].to_numpy() for name in ("node", "tree", "size", "copies")
    )
    bitmaps = build_bitmaps(RaggedArray.of_lists(leaves["shared"]))
    split = np.searchsorted(trees, trees[-1])
    right_tree = TreeLevel(bitmaps[split:], sizes[split:], sizes[split:])
    left_tree = (
        TreeLevel(bitmaps[:split], sizes[:split], sizes[:split])
        if split
        else right_tree
    )
    earlier_hubs = build_bitmaps(RaggedArray.of_lists(leaves["earlier"]))

    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for left, right in find_similar_pairs(left_tree, right_tree, percent):
        right = right + split
        is_new = (left != right) & (
            count_common_bits(earlier_hubs, earlier_hubs, left, right) == 0
        )
        left, right = left[is_new], right[is_new]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = merge_components(labels, left, right)
    min_nodes = nodes.copy()
    last_indices = np.zeros_like(labels)
    np.minimum.at(min_nodes, labels, nodes)
    np.maximum.at(last_indices, labels, np.arange(len(nodes)))
    star_edges = {
        "a": nodes,
        "b": min_nodes[labels],
        "circle": nodes[last_indices[labels]],
        "links": link_counts,
    }
    return pa.table({"hub": leaves["hub"], **star_edges}).filter(link_counts > 0)
