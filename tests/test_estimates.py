"""Tests that compare approximate aggregates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tellerlake.plans.estimates import (
    approx_active_customers,
    approx_amount_quantiles,
    approx_heavy_customers,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import run_sql_spec, transaction, collect_sorted_tuples, write_inputs

# Enough distinct customers and amounts to exceed every sketch's capacity, plus heavy hitters of increasing frequency.
ROWS = generate_edge_case_tables()["landing_transactions"] + [
    transaction(
        1000 + index,
        -1 - index * 37 % 30_011 / 100,
        customer_id=customer_id,
        account_id=index // 3,
    )
    for index, customer_id in enumerate(
        [
            *range(100, 30_100),
            *(-count for count in range(10, 60) for _ in range(count)),
        ]
    )
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("crowd"), landing_transactions=ROWS)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in run_sql_spec(data_dir, "scd2_current_rows").to_pylist():
        amounts_by_group[
            row["account_type"], row["txn_type"], row["channel_type"]
        ].append(abs(row["txn_amount"]))

    estimates = collect_sorted_tuples(approx_amount_quantiles(spark, data_dir))
    assert [row[:4] for row in estimates] == sorted(
        (*group, len(amounts)) for group, amounts in amounts_by_group.items()
    )
    for row in estimates:
        amounts = sorted(amounts_by_group[row[:3]])
        tolerance = 0.001 * len(amounts) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            assert value in amounts
            assert (
                bisect_left(amounts, value) + 1 - tolerance
                <= quantile * len(amounts)
                <= bisect_right(amounts, value) + tolerance
            )
