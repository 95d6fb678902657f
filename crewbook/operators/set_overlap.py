"""Find pairs of sets that share at least two members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.joins import join_lookup, flag_known_keys
from crewbook.scratch import materialise
from crewbook.session import get_shuffle_partitions

# Approximate chunk size when generating pairs from the sets that contain a member.
SETS_PER_CHUNK = 256


def find_overlapping_sets(
    df: DataFrame,
    set_column: str,
    member_column: str,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return pairs `set_a` < `set_b` with two or more `shared` members, plus `size_a` and `size_b`.

    A member of nearly all sets would generate a quadratic number of candidate pairs, although one
    shared member is not enough to qualify. Each set therefore excludes its most frequent member
    from pair generation (prefix filtering). This omits at most one member of any intersection, so
    every qualifying pair remains a candidate, and one lookup per pair restores the exact count.
    """
    memberships = materialise(
        df.selectExpr(f"{set_column} AS owner", f"{member_column} AS member")
        .dropna()
        .distinct()
    )
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    with_degrees = join_lookup(memberships, degrees, "member")
    set_stats = materialise(
        with_degrees.groupBy("owner").agg(
            F.count("*").alias("size"),
            F.max(F.struct("degree", "member")).alias("busiest"),
        )
    )
    shared_memberships = join_lookup(
        with_degrees.where("degree > 1"), set_stats, "owner"
    )

    pairs = _count_pairs(
        shared_memberships.where("member != busiest.member"), sets_per_chunk
    )
    for side in "ab":
        side_stats = set_stats.toDF(f"set_{side}", f"size_{side}", f"busiest_{side}")
        pairs = join_lookup(pairs, side_stats, f"set_{side}")
    # Of the two excluded members, only the smaller by (degree, member) can also be in the other set.
    with_excluded_member = pairs.selectExpr(
        "*",
        "if(busiest_a < busiest_b, set_b, set_a) AS owner",
        "least(busiest_a, busiest_b).member AS member",
    )
    return (
        flag_known_keys(
            with_excluded_member, memberships, ["owner", "member"], "is_shared"
        )
        .selectExpr(
            "set_a", "set_b", "size_a", "size_b", "paired + int(is_shared) AS shared"
        )
        .where("shared >= 2")
    )


def _count_pairs(memberships: DataFrame, sets_per_chunk: int) -> DataFrame:
    chunks = (
        memberships.selectExpr("*", f"ceil(degree / {sets_per_chunk}) AS chunks")
        .groupBy("member", "chunks", F.expr("pmod(xxhash64(owner), chunks) AS chunk"))
        .agg(F.collect_list("owner").alias("owners"))
    )
    join_keys = ["member", "row", "col"]
    row_chunks = chunks.selectExpr(
        "member",
        "chunk AS row",
        "explode(sequence(chunk, chunks - 1)) AS col",
        "owners AS these",
    )
    col_chunks = chunks.selectExpr(
        "member",
        "explode(sequence(0L, chunk)) AS row",
        "chunk AS col",
        "owners AS those",
    )
    num_partitions = get_shuffle_partitions(memberships)
    return (
        row_chunks.repartition(num_partitions, *join_keys)
        .join(col_chunks.repartition(num_partitions, *join_keys), join_keys)
        .selectExpr("row", "col", "those", "explode(these) AS one")
        .selectExpr("row", "col", "one", "explode(those) AS other")
        .where("row < col OR one < other")
        .groupBy(
            F.least("one", "other").alias("set_a"),
            F.greatest("one", "other").alias("set_b"),
        )
        .agg(F.count("*").alias("paired"))
    )
