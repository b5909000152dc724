"""Window calculations over groups that may be too large for one task.

A standard window sends an entire group to one task. Here, rows are range-partitioned into slices
of roughly equal size, regardless of group sizes or value skew, and each slice is windowed
independently. The contribution of a group's other slices (the carry-in) is computed from one
partial aggregate per group and slice, then merged into the local result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sessionmill.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowCalculation(ABC):
    """An aggregation of `value` over the preceding rows, or the following rows if `backwards`."""

    value: Column
    backwards: ClassVar[bool] = False

    @abstractmethod
    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a group's rows within one slice."""

    @abstractmethod
    def of_passed(self, values: Column, window: WindowSpec) -> Column:
        """Aggregate `values`, either row values or per-slice partial aggregates, over `window`."""

    @abstractmethod
    def combined(self, local: Column, carry_in: Column) -> Column:
        """Merge a row's slice-local result with the carry-in from the other slices."""


class RunningTotal(WindowCalculation):
    """The cumulative sum of `value`, including the current row."""

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def of_passed(self, values: Column, window: WindowSpec) -> Column:
        return F.sum(values).over(window)

    def combined(self, local: Column, carry_in: Column) -> Column:
        return self.value + F.coalesce(local, F.lit(0)) + F.coalesce(carry_in, F.lit(0))


class PreviousNonNull(WindowCalculation):
    """The nearest non-null `value` before the current row."""

    def of_slice(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.backwards else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def of_passed(self, values: Column, window: WindowSpec) -> Column:
        return F.last(values, ignorenulls=True).over(window)

    def combined(self, local: Column, carry_in: Column) -> Column:
        return F.coalesce(local, carry_in)


class NextNonNull(PreviousNonNull):
    """The nearest non-null `value` after the current row."""

    backwards = True


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Add one column per calculation, evaluated per group in ascending order with nulls first.

    `order_by` must uniquely identify rows within a group. If `group_cols` is empty, all rows form
    a single group. Each output partition holds one contiguous range of groups and rows.
    """
    sort_keys = {f"_order_{index}": column for index, column in enumerate(order_by)}
    temp_cols = sort_keys if group_cols else sort_keys | {"_whole": F.lit(0)}
    group_cols = list(group_cols) or ["_whole"]
    # Range bounds come from sampling, so materialize to ensure both plans see the same slices.
    sliced = materialize(
        df.withColumns(temp_cols)
        .repartitionByRange(*group_cols, *sort_keys)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local_results = sliced.repartitionById(num_slices, _SLICE_COLUMN).withColumns(
        {
            name: calc.of_passed(
                calc.value,
                _preceding_rows_window(
                    [_SLICE_COLUMN, *group_cols], sort_keys, calc.backwards
                ),
            )
            for name, calc in calculations.items()
        }
    )
    # Safe to broadcast: only a slice's first and last groups can span other slices, so there are
    # at most two rows per partition.
    carry_ins = F.broadcast(
        _compute_carry_ins(sliced, group_cols, F.struct(*sort_keys), calculations)
    )
    joined = local_results.join(
        carry_ins, F.struct(_SLICE_COLUMN, *group_cols) == F.col("_piece"), "left"
    )
    result_cols = {
        name: calc.combined(F.col(name), F.col("_carried")[name])
        for name, calc in calculations.items()
    }
    return joined.withColumns(result_cols).drop(
        _SLICE_COLUMN, "_piece", "_carried", *temp_cols
    )


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str], backwards: bool
) -> WindowSpec:
    keys = [F.desc(name) if backwards else F.asc(name) for name in order_cols]
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_carry_ins(
    sliced: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    calculations: dict[str, WindowCalculation],
) -> DataFrame:
    partial_aggs = sliced.groupBy(_SLICE_COLUMN, *group_cols).agg(
        *[calc.of_slice(sort_key).alias(name) for name, calc in calculations.items()]
    )
    carry_ins = partial_aggs.withColumns(
        {
            name: calc.of_passed(
                F.col(name),
                _preceding_rows_window(group_cols, [_SLICE_COLUMN], calc.backwards),
            )
            for name, calc in calculations.items()
        }
    )
    return carry_ins.dropna(how="all", subset=list(calculations)).select(
        F.struct(_SLICE_COLUMN, *group_cols).alias("_piece"),
        F.struct(*calculations).alias("_carried"),
    )
