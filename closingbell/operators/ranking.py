"""Exact running totals, row positions and medians within groups of any size.

A standard window sorts each group in one task, which fails for groups such as "all stocks of 2023".
Instead, rows are range-partitioned evenly, summed within each partition, and offset by the totals
of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, spark_partition_id, when

from closingbell.sources.scratch import stash


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `weight` per group, and the group's `total`.

    The group columns must not be null, and `order_by` must be unique within each group.
    """
    # Materialize the partitions, so that a retried task cannot produce different range boundaries.
    partitioned = stash(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"slice": spark_partition_id(), "weight": weight}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *group_cols,
            "slice",
            (F.sum("weight").over(group_window.orderBy("slice")) - col("weight")).alias(
                "offset"
            ),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("offset") + F.sum("weight").over(cumulative_window)
    return partitioned.join(offsets, [*group_cols, "slice"]).select(
        *df.columns, running_total.alias("running"), "total"
    )


def add_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add each row's 1-based `position` by ascending value, and the group's `n_values`.

    Rows with a null value are kept and get a null position.
    """
    has_value = col(value_col).isNotNull()
    counted = add_running_totals(
        df, group_cols, [asc(value_col), asc(tiebreak_col)], has_value.cast("long")
    )
    return counted.select(
        *df.columns,
        when(has_value, col("running")).alias("position"),
        col("total").alias("n_values"),
    )


def median_by_position(value_col: str) -> Column:
    """Aggregate `add_positions` output to a median, averaging the middle two for an even count."""
    distance_from_middle = F.abs(2 * col("position") - col("n_values") - 1)
    return avg(when(distance_from_middle <= 1, col(value_col)))
