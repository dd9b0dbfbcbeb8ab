"""Window functions for groups that may be too large for one task.

Spark evaluates a window by sorting a whole group in one task. This module range-partitions the
rows into slices of similar size instead. Each slice is evaluated independently, then adjusted with
values carried over from the group's other slices, which requires one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, spark_partition_id, zeroifnull

from tillbook.workspace import checkpoint

_SLICE = "_slice"


class SlicedWindow:
    """An ordered window evaluated over range-partitioned slices of each group.

    Group columns must not be null, and the ordering must have no ties. Call ``cut`` once, then
    pass its result, optionally filtered, to any of the other methods.
    """

    def __init__(self, group_cols: Sequence[str], order_cols: Sequence[Column | str]):
        self._sort = [*group_cols, *order_cols]
        self._slice_key = [*group_cols, _SLICE]
        self._within = Window.partitionBy(*self._slice_key).orderBy(*order_cols)
        self._across = Window.partitionBy(*group_cols).orderBy(_SLICE)

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice, checkpointing to keep the sampled range boundaries stable."""
        partitioned_df = df.repartitionByRange(*self._sort)
        return checkpoint(partitioned_df.withColumn(_SLICE, spark_partition_id()))

    def running_totals(self, sliced_df: DataFrame, **measures: Column) -> DataFrame:
        """Add a running total ``<name>_so_far`` and a group total ``<name>_all`` for each measure.

        Measures must not be null. Running totals include the current row.
        """
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = self._across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_totals = (
            sliced_df.groupBy(*self._slice_key)
            .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
            .select(
                *self._slice_key,
                *[
                    F.sum(name).over(preceding_slices).alias(f"{name}_so_far")
                    for name in measures
                ],
                *[
                    F.sum(name).over(all_slices).alias(f"{name}_all")
                    for name in measures
                ],
            )
        )
        return sliced_df.join(slice_totals, self._slice_key).withColumns(
            {
                f"{name}_so_far": zeroifnull(f"{name}_so_far")
                + F.sum(value).over(running_window)
                for name, value in measures.items()
            }
        )

    def previous(
        self, sliced_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the lag of a non-null column as ``output_col``; null in each group's first row."""
        return self._adjacent(sliced_df, input_col, output_col, 1)

    def following(
        self, sliced_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the lead of a non-null column as ``output_col``; null in each group's last row."""
        return self._adjacent(sliced_df, input_col, output_col, -1)

    def _adjacent(
        self, sliced_df: DataFrame, input_col: str, output_col: str, offset: int
    ) -> DataFrame:
        boundary_values = (
            sliced_df.withColumn(
                "_at_border", lead(input_col, offset).over(self._within).isNull()
            )
            .filter("_at_border")
            .select(
                *self._slice_key,
                lag(input_col, offset).over(self._across).alias(output_col),
            )
        )
        return sliced_df.join(boundary_values, self._slice_key).withColumn(
            output_col, coalesce(lag(input_col, offset).over(self._within), output_col)
        )
