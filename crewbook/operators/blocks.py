"""Block index that prunes nearest-neighbour searches. Donors are stored once for all searches.

Donors are partitioned into blocks of nearby rows. Each query (a row of `questions`) first searches
the closest block to get an upper bound on the distance to its k-th neighbour, then searches every
block within that bound. Sampling only determines the split points, so the search is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.grid import CoordinateSqlBuilder
from crewbook.scratch import save_step
from crewbook.session import get_shuffle_partitions

# Approximate numbers of donors and queries that a task compares at a time.
DONORS_PER_BLOCK = 16_000
TILE_QUESTIONS = 5_000
# Caps the size of the sample and the broadcast bounding boxes. Past this limit, blocks get larger.
MAX_BLOCKS = 16_384

_SAMPLE_PER_BLOCK = 32

# A k-d tree node: a block ID, or (axis, threshold, subtree for <= threshold, subtree for >).
Cuts = int | tuple[int, float, "Cuts", "Cuts"]


class DonorBlockIndex:
    """Block index over stored `donors`, each with a `donor_key` and finite or null coordinates `x#`.

    A query has coordinates `x#` and a `target` axis on which its donors must be non-null. It only
    matches donors with the same values in the `within` columns.
    """

    def __init__(
        self, donors: DataFrame, within: Sequence[str], axes: CoordinateSqlBuilder
    ):
        self._within = list(within)
        self._axes = axes
        self._donors = save_step(_with_block(donors, axes.each("x#")))
        min_max_exprs = [
            *axes.each("double(min(x#)) AS low#"),
            *axes.each("double(max(x#)) AS high#"),
        ]
        bounding_boxes = (
            self._donors.groupBy(
                "block", *map(F.expr, axes.each("x# IS NULL AS lacks#"))
            )
            .agg(F.count("*").alias("n"), *map(F.expr, min_max_exprs))
            .selectExpr("*", f"explode(array({', '.join(axes.each('#'))})) AS target")
            .where(~F.get(F.array(*axes.each("lacks#")), "target"))
        )
        self._outlines = F.broadcast(save_step(bounding_boxes))

    def candidates(self, questions: DataFrame, k: int) -> DataFrame:
        """Pair each distinct query with candidate donors that include its k nearest neighbours.

        Each candidate has a `donor_key`, a `donor_value` and a distance `near`: the mean squared
        difference times the number of axes.
        """
        query_cols, names = questions.columns, self._axes.each("x#")
        max_distance = self._axes.total("pow(greatest(x# - low#, high# - x#, 0), 2)")
        # Prefer the tightest box containing the query. Boxes with fewer than k donors rank last.
        block_score = f"if(n < {k}, double('inf'), near + 1e-9 * {max_distance})"
        nearest_blocks = self._outlined(questions).groupBy(*query_cols)
        nearest_blocks = nearest_blocks.agg(
            F.expr(f"min_by(block, {block_score}) AS block")
        )
        bounded = self._visit(
            nearest_blocks, partial(_bounds, names, k), ["double(NULL) AS bound"]
        )

        in_range = self._outlined(bounded).where("near <= bound")
        key_type = self._donors.schema["donor_key"].dataType.simpleString()
        result_exprs = [
            "0D AS near",
            f"CAST(NULL AS {key_type}) AS donor_key",
            "0D AS donor_value",
        ]
        probes = in_range.select(*bounded.columns, "block").distinct()
        return self._visit(
            probes, partial(_build_neighbour_table, names, k), result_exprs
        ).drop("bound")

    def _outlined(self, questions: DataFrame) -> DataFrame:
        """Join queries to the bounding boxes of comparable donors, with minimum distance `near`."""
        squared_distance = self._axes.total(
            "pow(greatest(low# - x#, x# - high#, 0), 2)"
        )
        num_shared = self._axes.total("int(low# IS NOT NULL AND x# IS NOT NULL)")
        min_distance = F.expr(
            f"try_divide({squared_distance} * {self._axes.count}, {num_shared})"
        )
        comparable = questions.join(self._outlines, "target").where(f"{num_shared} > 0")
        return comparable.withColumn("near", min_distance)

    def _visit(self, probes: DataFrame, search: partial, added: list[str]) -> DataFrame:
        """Run `search` on each block and its queries, salting hot blocks across several tasks."""
        num_tiles = F.ceil(F.count("*") / TILE_QUESTIONS).cast("int").alias("tiles")
        tile_counts = F.broadcast(probes.groupBy("block").agg(num_tiles))
        salted_queries = probes.join(tile_counts, "block").select(
            *probes.columns,
            F.pmod(F.hash(*probes.columns), F.col("tiles")).alias("tile"),
        )
        replicated_donors = self._donors.join(tile_counts, "block").selectExpr(
            "* EXCEPT (tiles)", "explode(sequence(0, tiles - 1)) AS tile"
        )
        keys = [*self._within, "block", "tile"]
        left, right = (
            side.repartition(get_shuffle_partitions(side), *keys).groupBy(*keys)
            for side in (salted_queries, replicated_donors)
        )

        def search_tile(questions: pa.Table, donors: pa.Table) -> pa.Table:
            return search(questions.drop_columns(["block", "tile"]), donors)

        schema = probes.drop("block").selectExpr("*", *added).schema.toNullable()
        return left.cogroup(right).applyInArrow(search_tile, schema)


def _with_block(donors: DataFrame, names: list[str]) -> DataFrame:
    num_donors = donors.count()
    num_blocks = min(
        max(num_donors // DONORS_PER_BLOCK, get_shuffle_partitions(donors)), MAX_BLOCKS
    )
    fraction = min(1.0, num_blocks * _SAMPLE_PER_BLOCK / max(num_donors, 1))
    tree = _cut(
        _coordinates_with_null_pattern(
            donors.select(*names).sample(fraction, seed=0).toArrow(), names
        )
    )

    def add_block_ids(batches):
        for batch in batches:
            yield batch.append_column(
                "block",
                pa.array(
                    _assign_blocks(_coordinates_with_null_pattern(batch, names), tree)
                ),
            )

    return donors.mapInArrow(
        add_block_ids, donors.selectExpr("*", "0L AS block").schema.toNullable()
    )


def _coordinates(rows: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Return a coordinate matrix with one row per axis and NaN for nulls."""
    return np.array(
        [rows[name].to_numpy(zero_copy_only=False) for name in names], dtype=float
    )


def _coordinates_with_null_pattern(
    rows: pa.Table | pa.RecordBatch, names: list[str]
) -> np.ndarray:
    """Return zero-filled coordinates with a null bitmask prepended as axis 0."""
    coordinates = _coordinates(rows, names)
    null_pattern = 2.0 ** np.arange(len(names)) @ np.isnan(coordinates)
    return np.vstack([null_pattern, np.nan_to_num(coordinates)])


@np.errstate(over="ignore")
def _cut(sample: np.ndarray, first: int = 0) -> Cuts:
    """Build a k-d tree: split by null pattern, then halve the widest axis until leaves are small."""
    size = sample.shape[1]
    if size <= _SAMPLE_PER_BLOCK * 3 // 2:
        return first
    medians = np.sort(sample)[:, size // 2]
    spreads = np.abs(sample - medians[:, None]).sum(axis=1)
    if not spreads.any():
        return first
    axis = 0 if spreads[0] else int(spreads.argmax())
    axis_values = sample[axis]
    threshold = float(
        min(medians[axis], axis_values[axis_values < axis_values.max()].max())
    )
    lower = sample[:, axis_values <= threshold]
    upper = sample[:, axis_values > threshold]
    return axis, threshold, _cut(lower, first), _cut(upper, first + lower.shape[1])


def _assign_blocks(positions: np.ndarray, tree: Cuts) -> np.ndarray:
    block_ids = np.empty(positions.shape[1], dtype=np.int64)
    if isinstance(tree, int):
        block_ids[:] = tree
    elif block_ids.size:
        axis, threshold, lower, upper = tree
        is_lower = positions[axis] <= threshold
        block_ids[is_lower] = _assign_blocks(positions[:, is_lower], lower)
        block_ids[~is_lower] = _assign_blocks(positions[:, ~is_lower], upper)
    return block_ids


@np.errstate(over="ignore")
def _find_k_nearest(
    names: list[str], k: int, questions: pa.Table, donors: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and NaN-padded distances of each query's k nearest donors."""
    query_coords = _coordinates(questions, names)
    donor_coords = _coordinates(donors, names)
    indices = np.zeros((len(questions), k), dtype=np.int64)
    distances = np.full(indices.shape, np.nan)
    key = donors["donor_key"]
    key_ranks = pc.if_else(
        key.is_null(), 0, pc.rank(key, tiebreaker="dense").cast("int64")
    )
    query_patterns = np.vstack(
        [questions["target"].to_numpy(), ~np.isnan(query_coords)]
    ).T
    for pattern in np.unique(query_patterns, axis=0):
        values, query_axes = donor_coords[pattern[0]], np.flatnonzero(pattern[1:])
        num_shared = (~np.isnan(donor_coords[query_axes])).sum(axis=0)
        order = np.lexsort((values, key_ranks.to_numpy()))
        eligible = order[(~np.isnan(values) & (num_shared > 0))[order]]
        if not (limit := min(k, len(eligible))):
            continue
        points, num_shared = [
            donor_coords[axis, eligible] for axis in query_axes
        ], num_shared[eligible]
        for i in np.flatnonzero((query_patterns == pattern).all(axis=1)):
            squared_diffs = (
                np.fmax(np.square(p - x), 0)
                for p, x in zip(points, query_coords[query_axes, i])
            )
            distance = sum(squared_diffs) * len(names) / num_shared
            candidates = np.flatnonzero(
                distance <= np.partition(distance, limit - 1)[limit - 1]
            )
            nearest = candidates[
                np.argsort(distance[candidates], kind="stable")[:limit]
            ]
            indices[i, :limit], distances[i, :limit] = (
                eligible[nearest],
                distance[nearest],
            )
    return indices, distances


def _bounds(
    names: list[str], k: int, questions: pa.Table, donors: pa.Table
) -> pa.Table:
    kth_distance = _find_k_nearest(names, k, questions, donors)[1][:, -1]
    return questions.append_column("bound", pa.array(np.fmin(kth_distance, np.inf)))


def _build_neighbour_table(
    names: list[str], k: int, questions: pa.Table, donors: pa.Table
) -> pa.Table:
    indices, distances = _find_k_nearest(names, k, questions, donors)
    is_within_bound = distances <= questions["bound"].to_numpy()[:, None]
    query_rows = questions.take(np.nonzero(is_within_bound)[0])
    donor_indices = indices[is_within_bound]
    values = _coordinates(donors, names)[query_rows["target"].to_numpy(), donor_indices]
    return (
        query_rows.append_column("near", pa.array(distances[is_within_bound]))
        .append_column("donor_key", donors["donor_key"].take(donor_indices))
        .append_column("donor_value", pa.array(values))
    )
