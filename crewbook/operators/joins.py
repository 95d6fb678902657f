"""Skew-tolerant joins that let Spark split hot keys. All except `tiled_join` are many-to-one.

The lookup side grows with the data, so it is broadcast only if its measured size is small enough,
and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.columns import quoted, require_columns
from crewbook.session import get_shuffle_partitions

Keys = str | Sequence[str]

# Broadcast a batch's keys (numbers or dates) if it has at most this many rows.
MAX_BROADCAST_KEYS = 2_000_000


def as_key_list(keys: Keys) -> list[str]:
    """Normalise one or more key column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed `df` with a `lookup` that has few rows per key.

    AQE splits a skewed partition only if both sides come straight from a shuffle and no later step
    reuses the join's partitioning. A lookup built by `groupBy`, or a downstream `groupBy` or join
    on the key, would keep the hot key in one task. To avoid this, join on temporary copies of the
    keys, created with `greatest(key, key)` because Catalyst tracks partitioning through aliases.
    """
    key_cols = as_key_list(keys)
    key_copies = [
        F.expr(f"greatest({quoted(name)}, {quoted(name)})") for name in key_cols
    ]
    left, right = (
        [f"_{side}_{i}" for i in range(len(key_cols))] for side in ("left", "right")
    )
    condition = F.expr(" AND ".join(f"{a} = {b}" for a, b in zip(left, right)))
    keyed_lookup = lookup.withColumns(dict(zip(right, key_copies))).drop(*key_cols)
    joined = df.withColumns(dict(zip(left, key_copies))).join(
        keyed_lookup, condition, how
    )
    return joined.drop(*left, *right)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides. Each input is read twice.

    A hot key's rows are hashed into tiles of about `tile_rows` per side, and each pair of tiles is
    joined separately. This bounds how much of one key's cross product a single task produces.
    """

    def count_tiles(df: DataFrame, name: str) -> DataFrame:
        num_tiles = F.ceil(F.count("*") / tile_rows).cast("int").alias(name)
        return df.groupBy(key).agg(num_tiles).where(F.col(name) > 1)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt_exprs = {
            salt_col: F.pmod(F.hash(*map(quoted, df.columns)), F.col(salt_col)),
            replica_col: F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)),
        }
        with_counts = left_enrich(df, hot_keys, key).fillna(1, [salt_col, replica_col])
        return with_counts.withColumns(salt_exprs).repartition(
            get_shuffle_partitions(df), *keys
        )

    keys = [key, "_across", "_down"]
    hot_keys = count_tiles(left, "_across").join(
        count_tiles(right, "_down"), key, "outer"
    )
    joined = add_salt(left, "_across", "_down").join(
        add_salt(right, "_down", "_across"), keys
    )
    return joined.drop(*keys[1:])


def distinct_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the distinct keys, including null."""
    return df.select(*as_key_list(keys)).distinct()


def keep_known_keys(df: DataFrame, master: DataFrame, keys: Keys) -> DataFrame:
    """Return rows whose key exists in `master` (left semi join). Null keys never match."""
    return join_lookup(df, distinct_keys(master, keys), keys, "left_semi")


def keep_known_groups(
    summary: DataFrame, master: DataFrame | None, key: str
) -> DataFrame:
    """Filter a result just aggregated by `key` to the keys in `master`, if one is given.

    Aggregation removes the skew, so unlike `keep_known_keys` this is a plain semi join that reuses
    the aggregation's shuffle.
    """
    if master is None:
        return summary
    require_columns(master, [key], "employees")
    return summary.join(distinct_keys(master, key), key, "left_semi")


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Keys
) -> DataFrame:
    """Filter a large table to the keys in `batch`, including null. The batch is read twice.

    The batch's key range is pushed down to the scan. If the batch has at most `MAX_BROADCAST_KEYS`
    rows, its keys are broadcast and `existing` is not shuffled.
    """
    cols = as_key_list(keys)
    range_exprs = (F.array(F.min(name), F.max(name)) for name in cols)
    num_rows, num_filled, *ranges = batch.agg(
        F.count("*"), F.count(cols[0]), *range_exprs
    ).first()
    for name, (low, high) in zip(cols, ranges):
        existing = existing.where(F.col(name).between(low, high) | F.isnull(name))
    # A struct key is null-safe, but takes far more memory to hash or sort than a plain key.
    join_key = (
        F.col(cols[0]) if len(cols) == 1 and num_filled == num_rows else F.struct(*cols)
    )
    batch_keys = batch.select(join_key.alias("_key")).distinct()
    batch_keys = (
        F.broadcast(batch_keys) if num_rows <= MAX_BROADCAST_KEYS else batch_keys
    )
    keyed = existing.withColumn("_key", join_key)
    return join_lookup(keyed, batch_keys, "_key", "left_semi").drop("_key")


def exclude_flagged(df: DataFrame, flagged: DataFrame, keys: Keys) -> DataFrame:
    """Return rows whose key is not in `flagged` (left anti join). Rows with null keys are kept."""
    return join_lookup(df, distinct_keys(flagged, keys), keys, "left_anti")


def flag_known_keys(
    df: DataFrame, master: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row's key exists in `master`."""
    known_keys = distinct_keys(master, keys).withColumn(flag_col, F.lit(True))
    return left_enrich(df, known_keys, keys).withColumn(flag_col, F.isnotnull(flag_col))


def left_enrich(df: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Left join `right`, which must have one row per key. Unmatched rows get nulls."""
    return join_lookup(df, right, keys, "left")


def update_from_source(
    df: DataFrame, source: DataFrame, keys: Keys, columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` with non-null values from matching `source` rows; keep column order."""
    require_columns(df, columns)
    aliases = {name: f"_incoming_{index}" for index, name in enumerate(columns)}
    updates = source.select(*as_key_list(keys), *columns).withColumnsRenamed(aliases)
    update_exprs = {name: F.coalesce(alias, name) for name, alias in aliases.items()}
    return (
        left_enrich(df, updates, keys).withColumns(update_exprs).drop(*aliases.values())
    )


def key_difference(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Return the distinct keys of `left` that have no match in `right`."""
    return exclude_flagged(distinct_keys(left, keys), right, keys)
