"""Range-partition a Parquet table by its integer key, so that a batch affects only a few partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

RANGE_COLUMN = "key_range"
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_SAMPLES_PER_RANGE = 32


class KeyRange(NamedTuple):
    """The keys from `low` up to the next range's lower bound, with an estimated row count and last write version."""

    low: Sequence[int] = ()
    rows: int = 0
    version: int = 0
    folders: Sequence[str] = ()


class RangeLayout(NamedTuple):
    """The partitioning of one write. Once applied, grouping or joining on `RANGE_COLUMN` and keys needs no shuffle."""

    ranges: Sequence[KeyRange]
    keys: Sequence[str]

    @property
    def rows(self) -> int:
        """The estimated row count of the ranges being written."""
        return sum(key_range.rows for key_range in self.ranges if not key_range.folders)

    def place(self, rows: DataFrame) -> DataFrame:
        """Add `RANGE_COLUMN` and repartition so that each row goes to the task that writes its range."""
        return self._dealt(
            with_range_number(rows, RANGE_COLUMN, self.ranges, self.keys)
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Like `place`, for rows with only the first key column: replicate each to every range its value spans."""
        spans = _with_range_span(rows, self.ranges, self.keys[:1])
        return self._dealt(
            spans.select(
                *rows.columns, explode(sequence("_first", "_last")).alias(RANGE_COLUMN)
            )
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(
            max(sum(not key_range.folders for key_range in self.ranges), 1),
            RANGE_COLUMN,
        )


def with_range_number(
    rows: DataFrame, name: str, ranges: Sequence[KeyRange], key_exprs: Sequence[str]
) -> DataFrame:
    """Add column `name` with the index of the range containing the key given by the SQL expressions `key_exprs`.

    Uses an unrolled binary search so that the lookup stays in generated code.
    """
    # Use one literal per key column, which is much faster to plan than one per range.
    encoded_bounds = (
        " ".join(map(str, values))
        for values in zip(*(key_range.low for key_range in ranges[1:]))
    )
    bound_arrays = [
        f"CAST(split('{text}', ' ') AS array<bigint>)" for text in encoded_bounds
    ]
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range((len(ranges) - 1).bit_length())):
        bounds = [
            f"get({array_expr}, {name} + {(1 << bit) - 1})"
            for array_expr in bound_arrays
        ]
        at_or_above_bound = f"{bounds[-1]} <= {key_exprs[len(bounds) - 1]}"
        for bound, key_expr in reversed(list(zip(bounds[:-1], key_exprs))):
            at_or_above_bound = f"{bound} < {key_expr} OR {bound} = {key_expr} AND ({at_or_above_bound})"
        rows = rows.withColumn(
            name, expr(f"if({at_or_above_bound}, {name} + {1 << bit}, {name})")
        )
    return rows


def find_matching_ranges(
    ranges: Sequence[KeyRange], prefixes: DataFrame
) -> tuple[list[KeyRange], int]:
    """Return the ranges that may contain any of the key `prefixes`, and the row count of `prefixes`."""
    span_counts = (
        _with_range_span(prefixes, ranges, prefixes.columns)
        .groupBy("_first", "_last")
        .count()
        .collect()
    )
    indices = sorted(
        {index for first, last, _ in span_counts for index in range(first, last + 1)}
    )
    return [ranges[index] for index in indices], sum(count for *_, count in span_counts)


def plan_write(
    ranges: Sequence[KeyRange], keys: DataFrame, version: int, min_rows_per_range: int
) -> list[KeyRange]:
    """Return the ranges after writing rows with these `keys`. Affected ranges get `version` and are split if too large.

    Range size grows with the square root of the table size, balancing partition count against rewrite cost.
    """
    new_counts = dict(
        with_range_number(keys, "_number", ranges, keys.columns)
        .groupBy("_number")
        .count()
        .collect()
    )
    max_rows = max(
        min_rows_per_range,
        16 * math.isqrt(sum(r.rows for r in ranges) + sum(new_counts.values())),
    )
    samples = {}
    if oversized := [
        index
        for index, count in new_counts.items()
        if ranges[index].rows + count > max_rows
    ]:
        key = array(*keys.columns)
        sampled_keys = keys.filter(
            pmod(xxhash64(key), lit(max_rows)) < 2 * _SAMPLES_PER_RANGE
        )
        sampled_keys = with_range_number(sampled_keys, "_number", ranges, keys.columns)
        samples = dict(
            sampled_keys.groupBy("_number").agg(sort_array(collect_set(key))).collect()
        )
        samples = {index: samples.get(index, []) for index in oversized}

    planned = []
    for index, old in enumerate(ranges):
        row_count, sample = old.rows + new_counts.get(index, 0), samples.get(index)
        splits = 2 * row_count // max_rows if sample else 1
        lows = sorted(
            {
                tuple(old.low),
                *(tuple(sample[len(sample) * i // splits]) for i in range(1, splits)),
            }
        )
        planned += (
            [KeyRange(low, row_count // len(lows), version) for low in lows]
            if index in new_counts
            else [old]
        )
    return planned


def _with_range_span(
    rows: DataFrame, ranges: Sequence[KeyRange], prefix: Sequence[str]
) -> DataFrame:
    """Add `_first` and `_last`, the indices of the first and last ranges that may contain the key `prefix`."""
    pad_length = len(ranges[-1].low) - len(prefix)
    for name, pad_value in (("_first", _LEAST), ("_last", _GREATEST)):
        rows = with_range_number(
            rows, name, ranges, [*prefix, *[f"{pad_value}L"] * pad_length]
        )
    return rows
