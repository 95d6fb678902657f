"""Profile overlapping time intervals and merge consecutive date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.aggregates import sums


def profile_overlaps(
    df: DataFrame, key: str, start: str, end: str, slot_length: int
) -> DataFrame:
    """Compute overlap statistics for each key's half-open integer intervals, without a self-join.

    Returns `interval_count`, `overlapping_count`, `booked` (total length), `covered` (length of the
    union) and `peak_open`. Intervals must be non-empty and at most `slot_length` long.

    Runs a sweep line over the start and end counts per instant, partitioned by time slot. Each
    window partition thus has at most `slot_length` rows, however many intervals the key has.
    """
    start_slot = f"floor({start} / {slot_length})"
    end_slot = f"floor({end} / {slot_length})"
    events = df.selectExpr(
        key,
        f"""stack(2,
                {start_slot}, {start}, 1, 0, 0, bigint({end} - {start}),
                {end_slot}, {end}, 0, 1, int({end_slot} > {start_slot}), 0L
            ) AS (slot, instant, starts, ends, carried, booked)""",
    )
    event_counts = events.groupBy(key, "slot", "instant").agg(
        *sums("starts", "ends", "carried", "booked")
    )

    window = f"PARTITION BY {key}, slot ORDER BY instant"
    open_counts = event_counts.selectExpr(
        "*",
        f"""sum(carried) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            + sum(starts - ends) OVER ({window} ROWS UNBOUNDED PRECEDING) AS open""",
        f"lead(ends > 0) OVER ({window}) AS end_follows",
    ).selectExpr("*", "starts = 1 AND open = 1 AS starts_alone")

    # An interval has no overlaps if no other is open at its start and the next event is its end.
    slot_stats = open_counts.groupBy(key, "slot").agg(
        *sums("starts", "booked"),
        F.expr("sum(instant * (int(open = 0) - int(open = starts - ends))) AS covered"),
        F.expr("max(open) AS peak_open"),
        F.expr("count_if(starts_alone AND end_follows) AS alone"),
        F.expr("max_by(starts_alone, instant) AS closes_alone"),
        F.expr("min_by(ends > 0, instant) AS opens_with_end"),
    )
    isolated_sql = (
        f"closes_alone AND lead(opens_with_end) OVER (PARTITION BY {key} ORDER BY slot)"
    )
    return (
        slot_stats.selectExpr("*", f"{isolated_sql} AS alone_across")
        .groupBy(key)
        .agg(
            F.expr("sum(starts) AS interval_count"),
            F.expr("sum(starts - alone) - count_if(alone_across) AS overlapping_count"),
            *sums("booked", "covered"),
            F.expr("max(peak_open) AS peak_open"),
        )
    )


def merge_date_ranges(
    ranges: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Merge overlapping or adjacent ranges (`first_day`, `last_day`) per key, summing `measures`.

    Ranges are pre-aggregated by start date, so a window partition has at most one row per day.
    """
    agg_exprs = [F.max("last_day").alias("last_day"), *sums(*measures)]
    by_first_day = ranges.groupBy(key, "first_day").agg(*agg_exprs)
    window_prefix = (
        f"PARTITION BY {key} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    gap_days = f"datediff(first_day, max(last_day) OVER ({window_prefix} 1 PRECEDING))"
    return (
        by_first_day.selectExpr("*", f"{gap_days} > 1 AS after_gap")
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS run"
        )
        .groupBy(key, "run")
        .agg(F.min("first_day").alias("first_day"), *agg_exprs)
        .drop("run")
    )
