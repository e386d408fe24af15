"""Skew-tolerant running window calculations.

A regular window sends each group to one task, which fails when one vendor, host or product accounts for
much of the data, so it is used only for non-skewed groups. Rows with hot keys are range-partitioned
into *slices*. Each slice is processed independently, then adjusted by the carry-over from earlier slices
of the same group. Only the first group in a slice can have started in an earlier slice, so there is at
most one carry-over per shuffle partition, few enough to broadcast.

The input is scanned more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillslip.operators.skew import find_hot_keys
from tillslip.sources.scratch import materialize

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def two_phase_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    local_fn: WindowTransform,
    carry_fn: WindowTransform,
) -> DataFrame:
    """Run a window calculation over each group in two phases, leaving the caller to combine the results.

    ``local_fn`` adds running values within an ordered slice of a group. ``carry_fn`` receives the last row
    of each slice and a window over the group's preceding slices, and adds their carry-over as ``before``
    (null for the first slice). ``keys`` must be non-null, and ``order_by`` must be unique within a group.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = _preceding_rows(group_window)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys.shards:
        windowed = local_fn(df, group_window)
        return windowed.withColumn(
            "before",
            F.lit(None).cast(
                carry_fn(windowed, preceding_window).schema["before"].dataType
            ),
        )

    slice_keys = [*keys, "slice_no"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    sliced = (
        df.filter(hot_keys.is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn("slice_no", F.spark_partition_id())
    )
    # Materialize because range partition boundaries are sampled and would differ between executions.
    sliced = materialize(
        local_fn(sliced, slice_window).withColumn(
            "ends_part", F.lead("slice_no").over(slice_window).isNull()
        )
    )
    carry_over = (
        carry_fn(sliced.filter("ends_part"), preceding_window)
        .select(*slice_keys, "before")
        .dropna(subset="before")
    )
    with_carry_over = sliced.join(F.broadcast(carry_over), slice_keys, "left").drop(
        "slice_no", "ends_part"
    )
    return local_fn(df.filter(~hot_keys.is_hot), group_window).unionByName(
        with_carry_over, allowMissingColumns=True
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = two_phase_window(
        df,
        keys,
        order_by,
        lambda slice_df, window: slice_df.withColumn(
            output_col, F.row_number().over(window)
        ),
        lambda slice_ends, preceding: slice_ends.withColumn(
            "before", F.sum(output_col).over(preceding)
        ),
    )
    return numbered.withColumn(
        output_col, F.coalesce("before", F.lit(0)) + F.col(output_col)
    ).drop("before")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    partial_sums = two_phase_window(
        df,
        keys,
        order_by,
        lambda slice_df, window: slice_df.withColumn(
            output_col, F.sum(value).over(window)
        ),
        lambda slice_ends, preceding: slice_ends.withColumn(
            "before", F.sum(output_col).over(preceding)
        ),
    )
    return partial_sums.withColumn(
        output_col, F.coalesce("before", F.lit(0)) + F.col(output_col)
    ).drop("before")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group."""
    partial_maxima = two_phase_window(
        df,
        keys,
        order_by,
        lambda slice_df, window: slice_df.withColumn(
            output_col, F.max(value).over(_preceding_rows(window))
        ),
        lambda slice_ends, preceding: slice_ends.withColumn(
            "before", F.max(F.greatest(output_col, value)).over(preceding)
        ),
    )
    return partial_maxima.withColumn(output_col, F.greatest("before", output_col)).drop(
        "before"
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value of ``input_col`` from the previous row in the group, like ``lag``."""
    lagged = with_preceding_max(
        df,
        keys,
        order_by,
        F.struct(*order_by, F.col(input_col).alias("carried")),
        output_col,
    )
    return lagged.withColumn(output_col, F.col(output_col)["carried"])


def with_ids(df: DataFrame, order_by: Sequence[str], last_id: int | None) -> DataFrame:
    """Sort by ``order_by``, which must be unique, and add an increasing, non-consecutive ``id`` above ``last_id``.

    A retried task sorts the same range again, so it assigns the same IDs.
    """
    return df.orderBy(*order_by).withColumn(
        "id", F.monotonically_increasing_id() + F.lit((last_id or 0) + 1)
    )
