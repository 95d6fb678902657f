"""Read a growing table in incremental loads, processing each row once, including late arrivals."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import utc_date
from crewbook.scratch import staged
from crewbook.sources.store import Table

_ARRIVAL_COL = "received_at"


def iter_pending_loads(
    source: DataFrame, key_cols: list[str], target: Table, num_loads: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the ID and rows of each load not yet committed to `target`.

    Commit each load to `target` under its ID before requesting the next.

    Rows are identified by `key_cols`. A ledger stored with `target` maps each row to its load.
    New rows are bucketed into `num_loads` arrival-time intervals and registered up front, so an
    interrupted run resumes with the same loads. Raises `ValueError` if `source` is missing rows
    from those unfinished loads. Rows that were already applied need not remain in `source`.
    """
    ledger = Table(target.spark, f"{target.path}/ledger")
    previous_max_load_id = ledger.last_batch() or 0
    _register_new_rows(ledger, source, key_cols, num_loads)
    for load_id in range((target.last_batch() or 0) + 1, ledger.last_batch() + 1):
        entries = ledger.read().where(F.col("load") == load_id)
        if load_id > previous_max_load_id:
            bounds = (
                F.timestamp_micros(F.lit(bound)) for bound in _arrival_range(entries)
            )
            candidates = source.where(F.col(_ARRIVAL_COL).between(*bounds))
            # Skip the join unless this interval also contains rows from earlier loads.
            counts_match = candidates.count() == entries.count()
            candidates = candidates.dropna(subset=key_cols)
            yield load_id, (
                candidates
                if counts_match
                else candidates.join(entries, key_cols, "semi")
            )
        elif entries.join(source, key_cols, "anti").isEmpty():
            yield load_id, source.join(entries, key_cols, "semi")
        else:
            raise ValueError(
                f"{target.path}: the rows of unfinished load {load_id} are missing"
            )


def _arrival_range(df: DataFrame) -> tuple[int, int]:
    """Return the min and max arrival times in microseconds, or an empty range if `df` is empty."""
    start, end = df.agg(
        *(F.unix_micros(agg_fn(_ARRIVAL_COL)) for agg_fn in (F.min, F.max))
    ).first()
    return (0, -1) if start is None else (start, end)


def _register_new_rows(
    ledger: Table, source: DataFrame, key_cols: list[str], num_loads: int
) -> None:
    arrivals = source.select(*dict.fromkeys([*key_cols, _ARRIVAL_COL]))
    new_rows = (
        _find_unregistered_rows(arrivals, ledger.read(), key_cols)
        if ledger.exists()
        else arrivals
    )
    with staged(new_rows) as staged_df:
        start, end = _arrival_range(staged_df)
        if start <= end or not ledger.exists():
            last_load_id = ledger.last_batch() or 0
            bucket_width = abs(end - start) // num_loads + 1
            bucket = F.expr(
                f"(unix_micros({_ARRIVAL_COL}) - {start}) div {bucket_width}"
            )
            ledger.append(
                staged_df.withColumn("load", last_load_id + 1 + bucket),
                batch=last_load_id + num_loads,
            )
            ledger.compact()


def _find_unregistered_rows(
    arrivals: DataFrame, entries: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Find arrivals missing from the ledger, checking only days whose count or checksum differs."""
    day = utc_date(F.col(_ARRIVAL_COL))

    def summarise_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(day.alias("day")).agg(
            F.count("*"), F.sum(F.hash(*arrivals.columns))
        )

    # Safe to broadcast: there is at most one row per calendar day.
    changed_days = F.broadcast(
        summarise_by_day(arrivals).subtract(summarise_by_day(entries)).select("day")
    )
    candidates, registered = (
        df.join(changed_days, day == F.col("day"), "left_semi")
        for df in (arrivals, entries)
    )
    # If the key excludes the arrival time, the row may have been registered under any day.
    return candidates.join(
        registered if _ARRIVAL_COL in key_cols else entries, key_cols, "left_anti"
    )
