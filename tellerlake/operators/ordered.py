"""Window calculations over ordered groups of any size.

A regular window sorts each group in a single task. This module samples a fixed number of rows
uniformly from the input and uses them as range boundaries, splitting each group into slices in
proportion to its size. Slices are processed in parallel. State shared between slices is broadcast as at
most a few rows per boundary, so it is bounded by `partitioning.MAX_BUCKETS` rather than by data volume.

Boundaries are sampled by row hash, so they are deterministic across task retries. The `order_cols`
must uniquely identify a row within its group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tellerlake.operators.partitioning import get_bucket_count


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the `order_cols` and `value_cols` of the preceding row in the group."""
    fields = [*order_cols, *value_cols]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    # A boundary is the last row of its slice, so it supplies the lag value for the first row of the next.
    previous = coalesce(lag(struct(*fields)).over(slice_window), "_cut_before")
    return _assign_range_slices(df, keys, fields).select(
        *df.columns, previous.alias("previous")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add the sum of `amount` over the group's preceding rows (`total_before`) and all its rows (`group_total`).

    If `keys` is empty, the whole input is treated as one group.
    """
    sliced = _assign_range_slices(df, keys, order_cols).withColumn("_amount", amount)
    slice_totals = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_is_cut", "_slice")
        .agg(F.sum("_amount").alias("_amount"))
    )
    # This window holds one row per slice. `_is_cut` is included only to avoid Spark's unpartitioned window warning.
    group_window = Window.partitionBy(*keys, "_is_cut")
    slice_offsets = slice_totals.select(
        *keys,
        "_slice",
        _exclusive_running_sum(group_window.orderBy("_slice")).alias("_carried"),
        F.sum("_amount").over(group_window).alias("_total"),
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    return sliced.join(broadcast(slice_offsets), [*keys, "_slice"], "left").select(
        *df.columns,
        (
            coalesce("_carried", lit(0))
            + _exclusive_running_sum(slice_window.orderBy(*order_cols))
        ).alias("total_before"),
        coalesce("_total", F.sum("_amount").over(slice_window)).alias("group_total"),
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    condition: Column,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in a group that satisfy `condition` (gaps and islands).

    `start` is a struct of the `order_cols` of the run's first row. `end` is the same for the row after
    the run, or null if there is none. Each measure pairs an aggregate function with its input column.
    The function must also be able to merge its own partial results, as sum, min and max can.
    """
    sliced = _assign_range_slices(df, keys, order_cols).withColumn(
        "_amount", when(condition, 0).otherwise(1)
    )
    ends_run = col("_amount") == 1
    position = struct(*order_cols)
    # The run id counts preceding terminating rows, so a run and the row that terminates it share an id.
    numbered = sliced.withColumn(
        "_run",
        _exclusive_running_sum(
            Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
        ),
    )
    partial_runs = numbered.groupBy(*keys, "_slice", "_run").agg(
        F.min(when(~ends_run, position)).alias("start"),
        F.min(when(ends_run, position)).alias("end"),
        *(
            agg_func(when(~ends_run, value)).alias(name)
            for name, (agg_func, value) in measures.items()
        ),
    )

    # Only a slice's first and last partial runs can cross a boundary, so only those are merged in a single task.
    at_boundary = (col("_run") == 0) | isnull("end")
    partial_runs = partial_runs.filter(isnotnull("start") | at_boundary).withColumns(
        {
            "_alone": when(~at_boundary, col("start")),
            "_amount": isnotnull("end").cast("int"),
        }
    )
    merge_window = Window.partitionBy(*keys, "_alone").orderBy("_slice", "_run")
    grouped = partial_runs.withColumn(
        "_joined", _exclusive_running_sum(merge_window)
    ).groupBy(*keys, "_alone", "_joined")
    merged_runs = grouped.agg(
        F.min("start").alias("start"),
        F.min("end").alias("end"),
        *(agg_func(col(name)).alias(name) for name, (agg_func, _) in measures.items()),
    )
    return merged_runs.filter(isnotnull("start")).drop("_alone", "_joined")


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return coalesce(
        F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Assign each row to a range slice of its group.

    Adds `_slice` (the number of boundaries before the row), `_cut_before` (the preceding boundary)
    and `_is_cut` (whether the group has any boundaries).
    """
    boundary_count = get_bucket_count(df)
    boundaries = _cuts(df, keys, fields, boundary_count)
    sliced = (
        df.join(broadcast(boundaries), list(keys), "left")
        if keys
        else df.withColumn("_cuts", boundaries.scalar())
    )

    # Unroll the binary search so that it stays in whole-stage codegen.
    slice_index = col("_slice")
    sliced = sliced.withColumn("_slice", lit(0))
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_index = slice_index + (1 << bit)
        is_after_boundary = get("_cuts", candidate_index - 1) < struct(*fields)
        sliced = sliced.withColumn(
            "_slice", when(is_after_boundary, candidate_index).otherwise(slice_index)
        )
    return sliced.select(
        *df.columns,
        "_slice",
        get("_cuts", slice_index - 1).alias("_cut_before"),
        col("_cuts").isNotNull().alias("_is_cut"),
    )


def _cuts(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], boundary_count: int
) -> DataFrame:
    """Sample up to `boundary_count` rows, the lowest hash in each hash bucket, into a sorted array per group."""
    row_hash = xxhash64(*keys, *fields)
    sampled = df.groupBy(pmod(row_hash, boundary_count)).agg(
        *(min_by(name, row_hash).alias(name) for name in (*keys, *fields))
    )
    return sampled.groupBy(*keys).agg(
        sort_array(collect_list(struct(*fields))).alias("_cuts")
    )
