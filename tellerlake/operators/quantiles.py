"""Exact ranks and medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median

from tellerlake.operators.ordered import with_running_total
from tellerlake.sources.scratch import materialize

# Maximum group size for computing a median in memory in a single task.
SMALL_GROUP_ROWS = 500_000


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return rank statistics for each distinct value in each group.

    `copies` counts the rows with that value, `smaller` counts those with a lower value, and
    `group_rows` is the group size.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("copies")))
    ranked = with_running_total(counts, keys, [value_col], col("copies"))
    return ranked.withColumnsRenamed(
        {"total_before": "smaller", "group_total": "group_rows"}
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` of each group, averaging the two middle values for even-sized groups."""
    midpoint = col("group_rows") / 2
    spans_midpoint = (col("smaller") <= midpoint) & (
        col("smaller") + col("copies") >= midpoint
    )
    return (
        compute_value_ranks(df, keys, value_col)
        .filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def with_median_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_rows: int = 1,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add each group's `median` and `median_deviation`, the median absolute deviation (MAD).

    Groups with fewer than `min_rows` rows are dropped. Small groups need one shuffle. Groups larger than
    `small_group_rows` use distributed ranking instead, with identical results. Keys and values
    must not be null.
    """
    keys = list(keys)
    df = materialize(df)
    large_group_keys = (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > max(small_group_rows, min_rows))
        .select(*keys)
    )
    large_group_keys = materialize(large_group_keys)
    if large_group_keys.isEmpty():
        return _with_mad_by_window(df, keys, value_col, min_rows)
    small_groups = _with_mad_by_window(
        df.join(large_group_keys, keys, "left_anti"), keys, value_col, min_rows
    )
    return small_groups.unionByName(
        _with_mad_distributed(
            df.join(large_group_keys, keys, "left_semi"), keys, value_col
        )
    )


def _with_mad_by_window(
    df: DataFrame, keys: list[str], value_col: str, min_rows: int
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    eligible = (
        df.withColumn("_rows", count("*").over(group_window))
        .filter(col("_rows") >= min_rows)
        .drop("_rows")
    )
    with_median = eligible.withColumn("median", median(value_col).over(group_window))
    return with_median.withColumn(
        "median_deviation",
        median(F.abs(col(value_col) - col("median"))).over(group_window),
    )


def _with_mad_distributed(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    with_median = df.join(materialize(compute_medians(df, keys, value_col)), keys)
    abs_deviations = with_median.select(
        *keys, F.abs(col(value_col) - col("median")).alias("distance")
    )
    median_deviations = compute_medians(
        abs_deviations, keys, "distance"
    ).withColumnRenamed("median", "median_deviation")
    return with_median.join(materialize(median_deviations), keys)
