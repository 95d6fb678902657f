"""Narrow a nearest-neighbour search down to a few candidates, by equi-joins on grid cells.

Points are summarised in ever coarser cells, until only a few are left. A question starts from those
and descends level by level. At each it drops the cells that lie wholly beyond a distance within
which k neighbours are certain, so a far-off question is no more work than one in a dense region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbook.operators.joins import join_lookup

# The grid is coarse enough to start from once a space has this many cells on average.
START_CELLS = 200
# A level is broadcast up to this many cells, of a few hundred bytes each, and shuffled beyond.
BROADCAST_CELLS = 200_000

# A cell's side is this many times that of its parts. So many sides are measured in one job.
_SIDE_RATIO = 4
_CELL_SIZES_PER_PASS = 8


@dataclass(frozen=True)
class CoordinateSqlBuilder:
    """Writes SQL for a number of coordinates, with `#` standing for the coordinate's index."""

    count: int

    def each(self, template: str) -> list[str]:
        """`template` once per axis."""
        return [template.replace("#", str(axis)) for axis in range(self.count)]

    def total(self, template: str) -> str:
        """The sum of `template` over all axes."""
        return f"({' + '.join(self.each(template))})"


class GridIndex:
    """A grid over materialised `points`, which lie in separate spaces named by `space` columns.

    A point has the finite coordinates `p#` and counts as `n` neighbours; a question has `x#`. Only
    the axes on which the point is not null count, and on those the question must not be null.
    """

    def __init__(
        self, points: DataFrame, space: Sequence[str], axes: CoordinateSqlBuilder
    ):
        self._space = list(space)
        self._axes = axes
        self._levels = self._build_levels(points)

    def candidates(self, questions: DataFrame, k: int) -> DataFrame:
        """Pair each distinct question with some points, among which are its k nearest neighbours.

        `near` is their mean squared difference times the number of axes.
        """
        found = questions.selectExpr("*", "bigint(NULL) AS bound")
        keys = self._space
        for cells in self._levels[:-1]:
            found = self._prune(join_lookup(found, cells, keys), questions.columns, k)
            keys = [*self._space, "parent"]
        return self._within_bound(join_lookup(found, self._levels[-1], keys))

    def _build_levels(self, points: DataFrame) -> list[DataFrame]:
        """The levels to descend, ending with the points, whose range decides the cells' sides."""
        reach = F.max(
            F.greatest(F.lit(0.0), *map(F.expr, self._axes.each("abs(double(p#))")))
        )
        spaces, count, reach = points.agg(
            F.count_distinct(*self._space), F.count("*"), reach
        ).first()
        sides: dict[int, float] = {}
        if count > START_CELLS * spaces:
            for side, size, fullest in self._censuses(points, reach):
                sides = {} if size <= START_CELLS * spaces else sides
                if size < count:
                    sides[size] = side
                if fullest <= START_CELLS:
                    break

        levels, parent = [], None
        for size, side in [*sides.items(), (count, None)]:
            cells = self._cells(points, side)
            cells = (
                cells.withColumn("parent", self._cell("low", f"{parent}D"))
                if parent
                else cells
            )
            levels.append(F.broadcast(cells) if size <= BROADCAST_CELLS else cells)
            parent = side
        return levels

    def _censuses(
        self, points: DataFrame, reach: float
    ) -> Iterator[tuple[float, int, int]]:
        """Ever smaller sides, each with its number of cells and the points in the fullest."""
        side = float(_SIDE_RATIO) ** (math.frexp(reach)[1] // 2 - 1)
        while True:
            sides = [side / _SIDE_RATIO**step for step in range(_CELL_SIZES_PER_PASS)]
            placed = points.withColumn("side", F.explode(F.lit(sides)))
            cells = placed.groupBy(
                "side", *self._space, self._cell("p", "side")
            ).count()
            census = cells.groupBy("side").agg(F.count("*"), F.max("count")).collect()
            yield from sorted(census, reverse=True)
            side = sides[-1] / _SIDE_RATIO

    def _cell(self, corner: str, side: str) -> Column:
        """The coordinates cut off at a multiple of `side`, which is exact for a power of two."""
        return F.array(*map(F.expr, self._axes.each(f"{corner}# - {corner}# % {side}")))

    def _cells(self, points: DataFrame, side: float | None) -> DataFrame:
        """The cells of one level, each with its `n` and its tight corners `low#` and `high#`."""
        each = self._axes.each
        if side is None:
            return points.selectExpr("*", *each("p# AS low#"), *each("p# AS high#"))
        summary = ["sum(n) AS n", *each("min(p#) AS low#"), *each("max(p#) AS high#")]
        cell = self._cell("p", f"{side}D").alias("cell")
        return points.groupBy(*self._space, cell).agg(*map(F.expr, summary))

    def _scaled_square(self, gap: str) -> Column:
        squares, shared = map(
            self._axes.total, (f"pow({gap}, 2)", "int(low# IS NOT NULL)")
        )
        return F.expr(f"{squares} * {self._axes.count} / {shared}")

    def _within_bound(self, cells: DataFrame) -> DataFrame:
        """Add the distance to each cell's `near` side, and drop cells beyond the `bound`."""
        near = self._scaled_square("greatest(low# - double(x#), double(x#) - high#, 0)")
        return cells.withColumn("near", near).where("bound IS NULL OR near <= bound")

    def _prune(self, cells: DataFrame, question: list[str], k: int) -> DataFrame:
        """Tighten each question's `bound`, and keep the cells within it as `parent`."""
        far = self._scaled_square("greatest(double(x#) - low#, high# - double(x#), 0)")
        its_cells = Window.partitionBy(*question)
        outward = its_cells.orderBy("far").rowsBetween(Window.unboundedPreceding, 0)
        return (
            self._within_bound(cells)
            .withColumn("far", far)
            .withColumn("certain", F.sum("n").over(outward))
            .withColumn(
                "bound", F.expr(f"min(if(certain >= {k}, far, NULL))").over(its_cells)
            )
            .where("bound IS NULL OR near <= bound")
            .selectExpr(*question, "bound", "cell AS parent")
        )
