"""Pair each document with the next one for comparison, shuffling the texts only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbook.llm.shards import select_texts


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the `next_text` by ascending ID, wrapping around after the last.

    Rows are range-partitioned at existing IDs, one range per task. The first document of each range
    is also replicated to the end of the previous range, where it serves only as a lookahead row.

    Null IDs sort first and ties are broken by text, so a duplicate row is followed by its copy, and
    the row of a single-row table by itself. Null texts become empty strings, texts are never
    truncated, and other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts(
        docs, F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = [i / num_partitions for i in range(num_partitions)]
    quantiles = texts.agg(F.percentile_approx("key", fractions)).first()[0] or []
    # Quantiles are computed as doubles, so they may not match an existing ID.
    range_starts = sorted(
        key
        for _, key in texts.groupBy(_search_sorted(quantiles))
        .agg(F.min("key"))
        .collect()
    )
    num_ranges = len(range_starts) or 1

    ranked = texts.withColumn("rank", _search_sorted(range_starts))
    is_first = F.col("key") == F.get(_long_array(range_starts), F.col("rank") - 1)
    replicated = ranked.withColumn(
        "is_guest", F.explode(F.sequence(F.lit(0), is_first.cast("int")))
    )
    window_spec = Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    return (
        replicated.withColumn(
            "range", F.pmod(F.col("rank") - F.col("is_guest"), F.lit(num_ranges))
        )
        .repartitionById(num_ranges, "range")
        .withColumn("next_text", F.lead("text").over(window_spec))
        .where("is_guest = 0")
        .select("doc_id", "text", "next_text")
    )


def _search_sorted(boundaries: list[int]) -> Column:
    """Count the ascending `boundaries` that are less than or equal to `key`, using binary search."""

    def advance(rank: Column, step: Column) -> Column:
        can_advance = F.get(_long_array(boundaries), rank + step - 1) <= F.col("key")
        return F.when(can_advance, rank + step).otherwise(rank)

    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _long_array(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")
