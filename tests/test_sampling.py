from __future__ import annotations

from collections import Counter

import pytest

from tellerlake.operators.sampling import stratified_sample
from tellerlake.plans.quarantine import quarantine_review_sample
from tests.odd_rows import generate_edge_case_tables
from tests.support import create_df, run_sql_spec, collect_sorted_tuples, write_inputs


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    values = ["same"] * 6 + ["a", "b", "c", None]
    df = create_df(
        spark,
        "stratum int, value string",
        [(stratum, value) for stratum in range(1500) for value in values],
    )
    sample = collect_sorted_tuples(stratified_sample(df, ["stratum"], size=3, seed=1))
    value_counts = Counter(value for _, value, _, _ in sample)
    assert value_counts == pytest.approx(
        {value: 1500 * 0.3 * values.count(value) for value in values}, rel=0.12
    )
    assert (
        collect_sorted_tuples(
            stratified_sample(df.repartition(7), ["stratum"], size=3, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_tuples(stratified_sample(df, ["stratum"], size=3, seed=2))
        != sample
    )


def test_review_sample_returns_expected_number_of_quarantined_rows_per_rule(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    population = Counter(
        (
            feed,
            rule,
            row["file_id"],
            row["customer_id"],
            row.get("txn_id"),
            row["failed_rules"],
        )
        for feed in ("customers", "transactions")
        for row in run_sql_spec(data_dir, f"quarantined_{feed}").to_pylist()
        for rule in row["failed_rules"].split(",")
    )
    stratum_sizes = Counter(row[:2] for row in population.elements())

    sample = collect_sorted_tuples(
        quarantine_review_sample(spark, data_dir, rows_per_rule=6)
    )
    assert Counter(row[:2] + row[4:] for row in sample) <= population
    assert [row[:4] for row in sample] == [
        (*stratum, sample_rank, size)
        for stratum, size in sorted(stratum_sizes.items())
        for sample_rank in range(1, min(size, 6) + 1)
    ]
