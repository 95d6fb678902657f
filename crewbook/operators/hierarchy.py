"""Traverse graphs in which each node has at most one parent and cycles are allowed.

Pointer jumping doubles the distance traversed on each iteration, so a chain of depth d takes about
log2(d) iterations with one row per node. The transitive closure is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.aggregates import sums
from crewbook.operators.joins import (
    exclude_flagged,
    join_lookup,
    keep_known_keys,
    flag_known_keys,
)
from crewbook.scratch import save_step


class Hierarchy:
    """A hierarchy built from `links`: one row per `node`, with `parent` null or another node."""

    def __init__(self, links: DataFrame):
        initial_state = links.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS reach",
            "if(parent IS NULL, 0L, 1L) AS steps",
            "parent IS NULL AS rooted",
            "parent AS lowest",
            "parent AS loop_id",
            "true AS changed",
        )
        # In state i, an unrooted node's `reach` is its ancestor exactly 2 ** i hops away.
        self._states = [save_step(initial_state)]
        reach_count = None
        while True:
            self._states.append(save_step(_jump_pointers(self._states[-1])))
            self._looped = self._states[-1].where("NOT rooted")
            if self._states[-1].where("changed").isEmpty():
                # Once the set of reached nodes stops shrinking, it is exactly the nodes in cycles.
                previous = reach_count
                reach_count = self._looped.select("reach").distinct().count()
                if reach_count in (0, previous):
                    break
        self._on_loops = self._looped.selectExpr("reach AS node")
        self.links = self._states[0].select("node", "parent")

    def chains(self) -> DataFrame:
        """Return each `node` with its `parent`, root (`top`), `depth` and cycle flag (`in_loop`).

        `top` and `depth` are null if the node's chain never reaches a root.
        """
        return flag_known_keys(
            self._states[-1], self._on_loops, "node", "in_loop"
        ).selectExpr(
            "node",
            "parent",
            "if(rooted, reach, NULL) AS top",
            "if(rooted, steps, NULL) AS depth",
            "in_loop",
        )

    def roll_up(self, values: DataFrame) -> DataFrame:
        """Sum `values` over each node's descendants, excluding the node itself.

        `values` must cover every `node`. Each descendant counts once, even in a cycle. Nodes
        without descendants are omitted.
        """
        values = save_step(values)
        measures = [name for name in values.columns if name != "node"]
        acyclic_totals = exclude_flagged(
            self._sum_below(values, measures), self._on_loops, "node"
        )
        return acyclic_totals.unionByName(self._sum_around_loops(values, measures))

    def _sum_below(self, values: DataFrame, measures: list[str]) -> DataFrame:
        """Sum descendant values by propagating partial sums to ancestors.

        Before iteration i, a node's partial sums cover all nodes fewer than 2 ** i hops below it.
        """
        subtotals = values.withColumn("is_own", F.lit(True))
        for state in self._states[:-1]:
            subtotals = (
                subtotals.join(
                    state.where("NOT rooted").select("node", "reach"), "node", "left"
                )
                .selectExpr(
                    "stack(2, node, is_own, reach, false) AS (node, is_own)", *measures
                )
                .where("node IS NOT NULL")
                .groupBy("node", "is_own")
                .agg(*sums(*measures))
            )
        return subtotals.where("NOT is_own").drop("is_own")

    def _sum_around_loops(self, values: DataFrame, measures: list[str]) -> DataFrame:
        """For each cycle member, sum all other nodes that are in or lead into its cycle."""
        labelled = values.join(self._looped.select("node", "loop_id"), "node")
        totals = labelled.groupBy("loop_id").agg(
            F.struct(*sums(*measures)).alias("total")
        )
        members = join_lookup(
            keep_known_keys(labelled, self._on_loops, "node"), totals, "loop_id"
        )
        totals_excluding_self = (
            f"total.{name} - {name} AS {name}" for name in measures
        )
        return members.selectExpr("node", *totals_excluding_self)


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each unrooted node's `reach` pointer to the `reach` of its current target.

    `lowest` is the smallest node visited so far. In a cycle it converges to the smallest member.
    """
    ancestors = state.selectExpr(
        "node AS reach", "struct(reach, steps, rooted, lowest) AS above"
    )
    advanced = join_lookup(state.where("NOT rooted"), ancestors, "reach").selectExpr(
        "node",
        "parent",
        "above.reach",
        "steps + above.steps AS steps",
        "above.rooted",
        "least(lowest, above.lowest) AS lowest",
        "above.lowest AS loop_id",
        "above.rooted OR above.lowest < lowest AS changed",
    )
    finished = state.where("rooted").withColumn("changed", F.lit(False))
    return advanced.unionByName(finished)
