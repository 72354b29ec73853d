"""Tests that distributed windows and medians match plain Python when one skewed key holds a large share of the rows."""

from __future__ import annotations

import random
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tellerlake.operators.ordered import runs, with_previous, with_running_total
from tellerlake.operators.quantiles import with_median_deviation
from tests.support import create_df, largest_task_share, collect_sorted_tuples

_rng = random.Random(3)
ROWS = sorted(
    (0 if position % 2 else _rng.randrange(1, 400), position, _rng.randrange(-9, 4))
    for position in range(3000)
)
ROWS += (
    [(500, position, -1) for position in range(600)]
    + [(500, 600, 1)]
    + [(501, position, -2) for position in range(300)]
)
GROUPS = [list(group) for _, group in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, "key int, place int, value int", ROWS).repartition(5)


def test_previous_row_is_found_across_partition_boundaries(rows):
    expected = [
        (*row[:2], *prev_row[1:])
        for group in GROUPS
        for prev_row, row in zip([(None,) * 3, *group], group)
    ]
    lagged_df = with_previous(rows, ["key"], ["place"], ["value"])
    assert (
        collect_sorted_tuples(
            lagged_df.selectExpr(
                "key", "place", "previous.place AS before", "previous.value"
            )
        )
        == expected
    )


def test_running_total_accumulates_across_partition_boundaries(rows):
    expected = []
    for group in GROUPS:
        *prefix_sums, total = accumulate((value for _, _, value in group), initial=0)
        expected += [
            (*row, prefix_sum, total) for row, prefix_sum in zip(group, prefix_sums)
        ]
    assert (
        collect_sorted_tuples(
            with_running_total(rows, ["key"], ["place"], col("value"))
        )
        == expected
    )


def test_running_total_without_keys_assigns_global_row_numbers(rows):
    numbered_df = with_running_total(rows, [], ["key", "place"], lit(1))
    assert collect_sorted_tuples(numbered_df) == [
        (*row, index, len(ROWS)) for index, row in enumerate(ROWS)
    ]


def test_runs_are_merged_across_partition_boundaries(rows):
    expected = []
    for group in GROUPS:
        group_runs = [
            list(run) for _, run in groupby(group, key=lambda row: row[2] < 0)
        ]
        for run, end in zip(
            group_runs, [next_run[0][1] for next_run in group_runs[1:]] + [None]
        ):
            if run[0][2] < 0:
                expected.append(
                    (*run[0][:2], end, len(run), min(value for _, _, value in run))
                )
    aggregations = {"length": (F.sum, lit(1)), "lowest": (F.min, col("value"))}
    runs_df = runs(rows, ["key"], ["place"], col("value") < 0, aggregations)
    assert (
        collect_sorted_tuples(
            runs_df.selectExpr(
                "key", "start.place", "end.place AS end", "length", "lowest"
            )
        )
        == expected
    )


def test_single_large_group_is_distributed_across_tasks(spark):
    df = spark.range(50_000).selectExpr("id div 50000 AS key", "id AS place")
    assert largest_task_share(with_previous(df, ["key"], ["place"], [])) < 0.3


@pytest.mark.parametrize("small_group_rows", [5, 1_000_000])
def test_medians_are_exact_within_and_across_tasks(rows, small_group_rows):
    expected = []
    for group in GROUPS:
        group_median = median(value for _, _, value in group)
        median_abs_deviation = median(
            abs(value - group_median) for _, _, value in group
        )
        expected += [
            (*row, group_median, median_abs_deviation)
            for row in group
            if len(group) >= 3
        ]
    assert (
        collect_sorted_tuples(
            with_median_deviation(rows, ["key"], "value", 3, small_group_rows)
        )
        == expected
    )
