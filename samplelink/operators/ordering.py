"""Window functions for groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from samplelink.operators.keys import null_safe_join, nulls_last_key
from samplelink.workspace import checkpoint

MAX_GROUP_ROWS = 5_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted by ``order`` within each ``group``, split into slices processed in parallel.

    A regular window sends a whole group to one task. Here the rows are range-partitioned by group
    and order, so a large group spans many partitions (slices). Windows run within a slice and are
    then combined with state carried over from earlier slices. Only one group can cross each slice
    boundary, so the carry-over table has fewer rows than there are slices and is safe to broadcast.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        max_group_rows: int = MAX_GROUP_ROWS,
    ) -> Self:
        """Order ``df`` ascending with nulls last; ``order`` must be unique within a group.

        Range partitioning is skipped if no group exceeds ``max_group_rows``. Pass 0 to always
        partition without counting group sizes.
        """
        group_sizes = df.groupBy(*group).count()
        if max_group_rows and group_sizes.filter(f"count > {max_group_rows}").isEmpty():
            return cls(df.withColumn("_slice", lit(0)), group, order, is_cut=False)
        partitioned = df.repartitionByRange(*map(asc_nulls_last, [*group, *order]))
        # Range boundaries are sampled, so checkpoint to pin them before anything depends on them.
        sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(sliced, group, order, is_cut=True)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_previous(self, name: str, columns: Sequence[str]) -> Self:
        """Add the struct ``name`` with the preceding row's ``columns``; null for the first row."""
        value = struct(*columns)
        df = self.sliced.withColumn(name, lag(value).over(self._within_slice()))
        if self.is_cut:
            last_value = max_by(value, nulls_last_key(*self.order))
            df = self._hand_over(df, lag(last_value).over(self._across_slices()))
            df = df.withColumn(name, coalesce(name, "_handover")).drop("_handover")
        return replace(self, sliced=df)

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the cumulative sum of ``value``, which must not be null, through the current row."""
        running_window = self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        df = self.sliced.withColumn(name, F.sum(value).over(running_window))
        if self.is_cut:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._hand_over(df, F.sum(F.sum(value)).over(preceding_slices))
            df = df.withColumn(name, col(name) + zeroifnull("_handover")).drop(
                "_handover"
            )
        return replace(self, sliced=df)

    def with_number(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_total(name, lit(1))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, "_slice").orderBy(
            *map(asc_nulls_last, self.order)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")

    def _hand_over(self, df: DataFrame, carryover_expr: Column) -> DataFrame:
        keys = [*self.group, "_slice"]
        carryover_df = self.sliced.groupBy(*keys).agg(carryover_expr.alias("_handover"))
        return null_safe_join(
            df, broadcast(carryover_df.filter("_handover IS NOT NULL")), keys
        )
