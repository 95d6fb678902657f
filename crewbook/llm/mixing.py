"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

A source's k-th block (zero-based) has priority weight / (2k + 1), and the highest-priority blocks
fill the output positions (`seat`). Consecutive positions form a shard, so each shard, and each
prefix of the shard sequence, has integer quotas that follow the weights. The seed determines the
block contents: a source's documents are concatenated in a random order, repeated once per allowed
pass, and each quota reads the next blocks of that stream. Only a stream's last block may be partial.

When a source is exhausted, its unused share is redistributed to the others by weight. A source's
text repeats only after a full pass, and at most one of its documents is truncated.

The cutoff divisor is derived from the per-source totals, so only blocks with priorities near the
cutoff need to be compared. This supports many sources as well as skewed data, where one source or
one duplicated row accounts for most of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbook.llm.hashing import WORD_PATTERN
from crewbook.operators.aggregates import drop_duplicate_rows, sums
from crewbook.operators.columns import union_by_name
from crewbook.operators.copies import explode_range
from crewbook.operators.joins import join_lookup
from crewbook.operators.ordering import SortedBlocks, number_rows
from crewbook.scratch import save_step

# Each source's running sum is split into 2**_RANGE_BITS ranges by the top bits of the seeded hash.
_RANGE_BITS = 12
_SOURCE_COLUMNS = ("source_size", "weight", "target", "blocks")
_PRIORITY_COLUMNS = ("quotient", "unnamed", "source")


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `scale` times the corpus word count, in at most `passes` passes."""

    scale: float = 1.5
    passes: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or min(self.passes, self.block_words, self.shard_blocks) < 1:
            raise ValueError(f"sizes must be positive: {self}")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = save_step(docs.select("source").distinct()).withColumn(
        "is_null", F.isnull("source")
    )
    ranked = number_rows(sources, ["is_null", "source"], "rank")
    weight = F.lit([float(value) for value in cycle])[(F.col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


class Mix:
    """A mix of `docs` (`doc_id`, `text`, `source`) sampled by `weights` (`source`, `weight`).

    Null is treated as a separate source. Sources without a positive weight contribute nothing, nor
    do null or empty texts. Duplicate rows count as separate documents. Priority ties are broken by
    source in ascending order, nulls last. Empty input produces an empty mix. The result is
    deterministic for a given `recipe`. Long documents span multiple blocks, and other columns don't
    affect the mix.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
    ):
        self._docs = docs
        self._recipe = recipe
        n_words = (
            F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
            .cast("long")
            .alias("size")
        )
        distinct_docs = drop_duplicate_rows(
            docs.select(_row_key(), "source", n_words), "copies"
        )
        doc_sizes = save_step(distinct_docs).withColumn(
            "words", F.expr("size * copies")
        )
        source_totals = (
            union_by_name(
                [doc_sizes, weights.select("source", "weight").where("weight > 0")]
            )
            .groupBy("source")
            .agg(
                F.expr("sum(words) AS source_size"),
                F.expr("double(max(weight)) AS weight"),
            )
        )
        self._sources = save_step(_apportion(save_step(source_totals), recipe))
        self._line = _assign_word_offsets(doc_sizes, self._sources, recipe.seed)

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` allocated per `shard` and `source`."""
        return (
            self._seats().groupBy("shard", "source").agg(F.count("*").alias("blocks"))
        )

    def pieces(self) -> DataFrame:
        """Return the read plan, with one row per document span in each allocated block.

        The columns are `shard`, `seat`, `source`, `doc_id`, `first_word` (zero-based) and `words`.
        """
        block_size = self._recipe.block_words
        passes = self._recipe.passes
        join_key = F.struct("source", "block").alias("key")
        spanned_blocks = F.expr(
            f"sequence(begin div {block_size}, (begin + size - 1) div {block_size})"
        )
        spans = (
            self._rows()
            .where("size > 0")
            .selectExpr("*", f"explode(sequence(0, {passes - 1})) AS pass")
            .selectExpr("*", "pass * source_size + before AS begin")
            .withColumn("block", F.explode(spanned_blocks))
            .select(
                "*",
                join_key,
                F.expr(f"greatest(block * {block_size} - begin, 0) AS first_word"),
            )
        )
        n_words = F.expr(
            f"least((block + 1) * {block_size} - begin, size) - first_word AS words"
        )
        allocated = spans.join(self._seats().select(join_key, "shard", "seat"), "key")
        return allocated.select(
            "shard", "seat", "source", "identity.doc_id", "first_word", n_words
        )

    def report(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target` and sampled word count (`taken`).

        `source_blocks` is the number of blocks allocated to its `source`, summed over all shards.
        """
        return self._rows().select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            self._taken("size").alias("taken"),
            "source",
            F.col("blocks").alias("source_blocks"),
        )

    def documents(self) -> DataFrame:
        """Return each input row repeated by the number of times it is sampled, rounded half up.

        Rows are sorted by the shard and output position of their middle word, so any contiguous
        range of the result matches each source's quota to within one document.
        """
        n_repeats = F.round(F.try_divide(self._taken("words"), "words")).cast("int")
        sampled = self._line.withColumn("times", n_repeats).where("times > 0")
        # The input partition ID salts the sort key, spreading duplicates of a row across tasks.
        partition_id = F.spark_partition_id().alias("origin")
        keyed_docs = self._docs.select(
            F.struct("*").alias("doc"), _row_key(), partition_id
        )
        return (
            join_lookup(keyed_docs, sampled, "identity")
            .selectExpr("*", "explode(sequence(0, times - 1)) AS pass")
            .selectExpr("*", "pass * source_size + before + words div 2 AS middle")
            .withColumns(
                _block_priority(F.expr(f"middle div {self._recipe.block_words}"))
            )
            .orderBy(*_PRIORITY_COLUMNS, "middle", "origin")
            .select("doc.*")
        )

    def _seats(self) -> DataFrame:
        """Return each allocated (`source`, `block`) with its position (`seat`) and `shard`."""
        blocks = explode_range(self._sources, F.lit(0), F.col("blocks") - 1, "block")
        ranked = number_rows(
            blocks.withColumns(_block_priority(F.col("block"))),
            _PRIORITY_COLUMNS,
            "rank",
        )
        shard_expr = f"(rank - 1) div {self._recipe.shard_blocks} AS shard"
        return ranked.selectExpr("source", "block", "rank - 1 AS seat", shard_expr)

    def _rows(self) -> DataFrame:
        """Expand deduplicated rows into one row per copy, at consecutive word offsets."""
        copies = explode_range(self._line, F.lit(0), F.col("copies") - 1, "copy")
        return copies.withColumn("before", F.expr("before + copy * size"))

    def _taken(self, length_col: str) -> Column:
        """Count the words sampled over all passes from `length_col` words at offset `before`."""
        block_size = self._recipe.block_words
        passes = self._recipe.passes
        allocated = f"least(blocks * {block_size}, source_size * {passes})"
        pass_size = "greatest(source_size, 1)"
        partial_pass_words = (
            f"least(greatest({allocated} % {pass_size} - before, 0), {length_col})"
        )
        return F.expr(
            f"({allocated} div {pass_size}) * {length_col} + {partial_pass_words}"
        )


def _row_key() -> Column:
    """Build a key that identifies a row. Using a struct makes joins on it null-safe."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("digest"), "source").alias(
        "identity"
    )


def _block_priority(block: Column) -> dict[str, Column]:
    """Build the derived `_PRIORITY_COLUMNS`, inverting the quotient so top priority sorts first."""
    return {
        "quotient": (2 * block + 1) / F.col("weight"),
        "unnamed": F.isnull("source"),
    }


def _apportion(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's `target` word count and number of allocated `blocks`.

    A block is allocated if at least half of it fits within the word budget.
    """
    block_size = recipe.block_words
    weight = F.col("weight")
    capacity = F.when(
        weight > 0, F.zeroifnull("source_size") * recipe.passes
    ).otherwise(0)
    total_words, min_weight = sources.agg(
        F.sum("source_size"), F.min(F.when(capacity > 0, weight))
    ).first()
    budget = recipe.scale * (total_words or 0)
    fill_level = _solve_fill_level(sources.where(capacity > 0), capacity, budget)

    def count_blocks(words_per_weight: float) -> Column:
        rounded = F.greatest(
            F.floor(weight * words_per_weight / block_size + 0.5), F.lit(0)
        )
        return F.least(rounded, F.ceil(capacity / block_size))

    # Rounding error is at most half a block per source, so the true divisor is within this margin.
    margin = block_size / (min_weight or 1)
    min_blocks = count_blocks(fill_level - margin)
    max_blocks = count_blocks(fill_level + margin)
    allocated_words = (
        sources.agg(F.sum(F.least(min_blocks * block_size, capacity))).first()[0] or 0
    )
    candidate_blocks = (
        sources.where(min_blocks < max_blocks)
        .withColumn("block", F.explode(F.sequence(min_blocks, max_blocks - 1)))
        .withColumns(_block_priority(F.col("block")))
        .withColumn(
            "words", F.least(capacity - F.col("block") * block_size, F.lit(block_size))
        )
    )
    selected_blocks = (
        SortedBlocks.of(candidate_blocks, [], _PRIORITY_COLUMNS)
        .running_sum("filled", F.col("words"))
        .rows()
        .where(allocated_words + F.expr("filled - words / 2") <= budget)
        .withColumn("blocks", F.col("block") + 1)
    )
    return (
        union_by_name([sources.withColumn("blocks", min_blocks), selected_blocks])
        .groupBy(*sources.columns)
        .agg(F.max("blocks").alias("blocks"))
        .withColumn("target", F.least(capacity.cast("double"), weight * fill_level))
    )


def _solve_fill_level(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Solve for the words per unit weight that use up `budget`, capping sources at `capacity`.

    Each iteration redistributes the excess from saturated sources. This is Newton's method on a
    concave function, and it converges in a few iterations regardless of the number of sources.
    """
    fill_level, prev_n_saturated = 0.0, None
    while True:
        is_saturated = capacity <= F.col("weight") * fill_level
        n_saturated, saturated_words, remaining_weight = sources.agg(
            F.count_if(is_saturated),
            F.sum(F.when(is_saturated, capacity)),
            F.sum(F.when(~is_saturated, F.col("weight"))),
        ).first()
        if n_saturated == prev_n_saturated or remaining_weight is None:
            return fill_level
        fill_level = max(
            fill_level, (budget - (saturated_words or 0)) / remaining_weight
        )
        prev_n_saturated = n_saturated


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add source statistics and the word offset within the source (`before`) to distinct rows."""
    hashed = doc_sizes.withColumn(
        "lot", F.xxhash64(F.lit(seed), "identity.doc_id", "identity.digest")
    )
    hashed = hashed.withColumn("stretch", F.shiftright("lot", 64 - _RANGE_BITS))
    ranges = hashed.groupBy("source", "stretch").agg(*sums("words"))
    ranges = _accumulate_within_groups(
        ranges, sources.withColumn("before", F.lit(0)), ["source"], ["stretch"]
    )
    return _accumulate_within_groups(
        hashed, ranges, ["source", "stretch"], ["lot", "identity"]
    )


def _accumulate_within_groups(
    df: DataFrame, headers: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Compute running word offsets per group, starting from the offset in the group's header row.

    The header row sorts first, so a window can propagate its values without a join.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inherited_cols = {
        name: F.first(name).over(window) for name in (*_SOURCE_COLUMNS, "before")
    }
    inherited_cols["before"] += F.sum("words").over(window) - F.col("words")
    combined = union_by_name([df, headers.select(*keys, *inherited_cols)])
    return combined.withColumns(inherited_cols).where(F.isnotnull(order_by[0]))
