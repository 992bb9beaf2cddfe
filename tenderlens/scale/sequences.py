"""Skew-aware ordered window operations for groups of any size.

A window partitioned by key sorts all of a key's rows in one task. This module instead
range-partitions the rows by key and sort order, so a hot key spans many *slices* of roughly equal
size. Windows run within each slice, and values are carried across slices using one summary row
per key and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenderlens.scale.groups import find_hot_keys
from tenderlens.workspace import materialize

_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order. Requires non-null keys and a total order (no ties)."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_skewed: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Materialize ``df`` and assign slices. Without hot keys, each group is a single slice."""
        df = materialize(df)
        if not find_hot_keys(df, keys):
            return cls(
                df.withColumn(_SLICE, F.lit(0)), tuple(keys), tuple(order), False
            )
        # Range boundaries come from a random sample, so materialize to compute them only once.
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(sliced), tuple(keys), tuple(order), True)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the nearest preceding non-null ``value`` in the group."""
        return self._with_neighbour(name, value, F.asc, F.max_by)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the nearest following non-null ``value`` in the group."""
        return self._with_neighbour(name, value, F.desc, F.min_by)

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_count(name, F.lit(True))

    def with_running_count(self, name: str, condition: Column) -> Self:
        """Add a per-group running count of rows matching ``condition``, current row included."""
        slice_counts = self._per_slice(F.count_if(condition))
        slice_offset = F.coalesce(
            F.sum(_CARRIED).over(self._across_slices(F.asc)), F.lit(0)
        )
        running_window = self._within_slice(F.asc).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_count = F.count_if(condition).over(running_window) + F.coalesce(
            _CARRIED, F.lit(0)
        )
        carryover = slice_counts.withColumn(_CARRIED, slice_offset).filter(
            F.col(_CARRIED) > 0
        )
        return self._with_column(name, running_count, carryover)

    def with_run_number(
        self, name: str, value: Column, is_boundary: Callable[[Column, Column], Column]
    ) -> Self:
        """Number each group's runs from 1, starting a run when ``is_boundary(previous, value)``."""
        previous = F.col("_previous")
        numbered = self.with_previous("_previous", value).with_running_count(
            name, previous.isNull() | is_boundary(previous, value)
        )
        return replace(self, sliced=numbered.sliced.drop("_previous"))

    def _with_neighbour(
        self, name: str, value: Column, sort_func: Callable, agg_func: Callable
    ) -> Self:
        boundary_values = self._per_slice(
            agg_func(value, F.when(value.isNotNull(), F.struct(*self.order)))
        )
        carried_value = F.last(_CARRIED, ignorenulls=True).over(
            self._across_slices(sort_func)
        )
        preceding_window = self._within_slice(sort_func).rowsBetween(
            Window.unboundedPreceding, -1
        )
        neighbour = F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_window), _CARRIED
        )
        carryover = boundary_values.withColumn(_CARRIED, carried_value).filter(
            F.col(_CARRIED).isNotNull()
        )
        return self._with_column(name, neighbour, carryover)

    def _per_slice(self, aggregate: Column) -> DataFrame:
        return self.sliced.groupBy(*self.keys, _SLICE).agg(aggregate.alias(_CARRIED))

    def _within_slice(self, sort_func: Callable) -> WindowSpec:
        partition_cols = (*self.keys, _SLICE) if self.is_skewed else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*map(sort_func, self.order))

    def _across_slices(self, sort_func: Callable) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(sort_func(_SLICE))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_column(self, name: str, column: Column, carryover: DataFrame) -> Self:
        # Only groups that span a slice boundary carry values over, so the broadcast has fewer
        # rows than there are shuffle partitions.
        carryover = F.broadcast(carryover) if self.is_skewed else carryover.limit(0)
        joined = self.sliced.join(carryover, [*self.keys, _SLICE], "left")
        return replace(self, sliced=joined.withColumn(name, column).drop(_CARRIED))


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number by a total ``order``, keeping large inputs distributed."""
    ordered = OrderedGroups.of(df.withColumn("_all", F.lit(0)), ["_all"], order)
    return ordered.with_position(name).rows.select(*df.columns, name)


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's ``size`` and exact ``median``. Values must not be null."""
    ordered = OrderedGroups.of(
        df.select(*keys, value_col, id_col), keys, [value_col, id_col]
    )
    sizes = ordered.rows.groupBy(*keys).agg(F.count("*").alias("size"))
    midpoints = F.array(
        F.shiftright(F.col("size") + 1, 1), F.shiftright(F.col("size") + 2, 1)
    )
    return (
        ordered.with_position("_position")
        .rows.join(
            sizes.withColumn("_position", F.explode(midpoints)), [*keys, "_position"]
        )
        .groupBy(*keys, "size")
        .agg(F.sum(F.col(value_col) / 2).alias("median"))
    )
