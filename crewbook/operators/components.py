"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node merges into the node with the smallest hash among itself and its neighbours. The graph
never grows, and fully contracts in an expected logarithmic number of iterations for any topology.
Alternate iterations order by node ID instead, collapsing a star around its smallest node at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.joins import join_lookup, left_enrich
from crewbook.scratch import materialise, save_step


def edges_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (`a`, `b`) connecting all nodes that share a non-null value in `value_col`.

    Each node links only to the smallest node with that value, so n nodes produce n - 1 edges.
    """
    nodes = df.selectExpr(f"{node_col} AS a", value_col).dropna()
    hubs = nodes.groupBy(value_col).agg(F.min("a").alias("b"), F.max("a").alias("last"))
    return (
        join_lookup(nodes, hubs.where("b < last"), value_col)
        .where("a != b")
        .select("a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (smallest node ID) and its `size`."""
    labels = materialise(component_labels(edges))
    aggs = F.min("node").alias("component"), F.count("*").alias("size")
    return join_lookup(labels, labels.groupBy("label").agg(*aggs), "label").drop(
        "label"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` a `label`: an arbitrary representative of its component."""
    merges = []
    edges = save_step(_normalize_edges(edges))
    while not edges.isEmpty():
        merges.append(_merge_targets(edges, seed=len(merges)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", merges[-1]), "b", merges[-1]
        )
        edges = save_step(_normalize_edges(contracted))

    labels = merges.pop() if merges else _merge_targets(edges, seed=0)
    for previous_merge in reversed(merges):
        labels = _relabel_nodes(previous_merge, "target", labels)
    return labels.withColumnRenamed("target", "label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})" if seed % 2 else node_col

    min_endpoint = f"if({sort_key('a')} < {sort_key('b')}, a, b) AS winner"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
        .groupBy("node")
        .agg(F.expr(f"min_by(winner, {sort_key('winner')}) AS target"))
    )


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    mapping = targets.selectExpr(f"node AS {column}", "target AS renamed")
    joined = left_enrich(df, mapping, column)
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
