"""Sorting helpers and window functions for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewbook.operators.joins import distinct_keys
from crewbook.scratch import materialise

_GROUP_BLOCK_KEYS = ["_group", "_block"]


def sort_rows(
    df: DataFrame, column: str, ascending: bool = True, then: Sequence[str] = ()
) -> DataFrame:
    """Sort by `column`, nulls last. An ID tiebreaker in `then` spreads hot values across tasks."""
    return df.orderBy(
        F.asc_nulls_last(column) if ascending else F.desc_nulls_last(column), *then
    )


def sorted_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in ascending order, nulls last."""
    return distinct_keys(df, key).orderBy(F.asc_nulls_last(key))


def group_id(keys: Sequence[str]) -> Column:
    """Combine `keys`, which may be empty, into a struct for use as a null-safe join key."""
    return F.struct(*keys)


@dataclass(frozen=True)
class SortedBlocks:
    """Rows range-partitioned into blocks of similar size, regardless of group skew.

    Window functions run per (group, block) pair. Values needed from other blocks come from a
    summary with one row per pair. Only a block's first and last group can span multiple blocks, so
    the broadcast summary has at most two rows per block.
    """

    _rows: DataFrame
    _order: tuple[str, ...]
    _is_one_block: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SortedBlocks:
        """Range-partition `df` by `keys`, then `order` ascending. Empty `keys` means one group."""
        block_cols = {"_group": group_id(keys), "_block": F.spark_partition_id()}
        # Range boundaries are randomly sampled, so all consumers must share one materialised copy.
        blocks = materialise(
            df.repartitionByRange(*keys, *order).withColumns(block_cols)
        )
        return cls(blocks, tuple(order), blocks.rdd.getNumPartitions() <= 1)

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        return self._rows.drop(*_GROUP_BLOCK_KEYS)

    def where(self, condition: Column) -> SortedBlocks:
        """Filter by `condition`. Subsequent window functions see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def running_sum(
        self, name: str, value: Column, total: str | None = None
    ) -> SortedBlocks:
        """Add an inclusive running sum of `value`, and optionally the group total."""
        return self.running_sums({name: value}, {total: value} if total else {})

    def running_sums(
        self, running: Mapping[str, Column], totals: Mapping[str, Column] | None = None
    ) -> SortedBlocks:
        """Add multiple named `running` sums and group `totals` for the cost of a single sum."""
        totals = totals or {}
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        values = {**running, **totals}
        carry_exprs, sum_exprs = {}, {}
        for index, (name, value) in enumerate(values.items()):
            block_window = self._across().rowsBetween(
                start, end if name in totals else -1
            )
            row_window = self._within().rowsBetween(start, end if name in totals else 0)
            local_sum = F.sum(value).over(row_window)
            carry_col = f"_carry_{index}"
            carry_exprs[carry_col] = F.sum(F.col("_summary")[name]).over(block_window)
            if name in totals:
                sum_exprs[name] = F.coalesce(carry_col, local_sum, F.lit(0))
            else:
                sum_exprs[name] = F.zeroifnull(carry_col) + F.zeroifnull(local_sum)
        summary = F.struct(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        with_carry = self._carry(summary, **carry_exprs)
        return replace(self, _rows=with_carry.withColumns(sum_exprs).drop(*carry_exprs))

    def lag(self, name: str, value: Column) -> SortedBlocks:
        """Add the `value` of the group's previous row."""
        return self._adjacent(name, value, F.lag, F.max_by)

    def lead(self, name: str, value: Column) -> SortedBlocks:
        """Add the `value` of the group's next row."""
        return self._adjacent(name, value, F.lead, F.min_by)

    def _adjacent(
        self, name: str, value: Column, shift: Callable, agg: Callable
    ) -> SortedBlocks:
        # Wrap in a struct to distinguish a null value from having no adjacent row in the block.
        wrapped = F.struct(value.alias("value"))
        with_carry = self._carry(
            agg(wrapped, F.struct(*self._order)),
            _beyond=shift("_summary").over(self._across()),
        )
        adjacent = F.coalesce(shift(wrapped).over(self._within()), "_beyond")["value"]
        return replace(
            self, _rows=with_carry.withColumn(name, adjacent).drop("_beyond")
        )

    def _carry(self, summary: Column, **carry_exprs: Column) -> DataFrame:
        # With a single block no group is split, and the literal lets Catalyst eliminate the join.
        blocks = (
            F.lit(1)
            if self._is_one_block
            else F.count("*").over(Window.partitionBy("_group"))
        )
        carry_values = (
            self._rows.groupBy(*_GROUP_BLOCK_KEYS)
            .agg(summary.alias("_summary"))
            .withColumns({**carry_exprs, "_is_split": blocks > 1})
            .where("_is_split")
            .drop("_summary", "_is_split")
        )
        return self._rows.join(F.broadcast(carry_values), _GROUP_BLOCK_KEYS, "left")

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*_GROUP_BLOCK_KEYS).orderBy(*self._order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy("_group").orderBy("_block")


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based global row number, ascending by `order`, without a single-partition window."""
    return SortedBlocks.of(df, [], order).running_sum(name, F.lit(1)).rows()
