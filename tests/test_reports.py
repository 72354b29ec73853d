"""Tests that compare reports with hand-calculated results, covering both sides of each boundary condition."""

from __future__ import annotations

from datetime import date

import pytest

from tellerlake.jobs import all_jobs
from tests.support import (
    customer,
    largest_task_share,
    physical_plan,
    planning_for_large_tables,
    transaction,
    collect_sorted_tuples,
    write_inputs,
)

day = date.fromisoformat


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, customers=(), transactions=(), selections=()):
        tables = {"landing_customers": customers, "landing_transactions": transactions}
        return all_jobs()[name](
            spark, write_inputs(tmp_path, **tables, dashboard_selections=selections)
        )

    return run_report


def test_balance_gap_uses_rounded_expected_balance(report):
    ledger_entries = [
        (1, -1.0, 10.0),
        (2, -1.005, 9.0),
        (3, -1.0, 8.004),
        (4, -1.0, 7.01),
        (5, -1.005, 6.005),
    ]
    transactions = [
        transaction(txn_id, amount, balance=balance)
        for txn_id, amount, balance in ledger_entries
    ]
    breaks_df = report(
        "balance_breaks", transactions=[*transactions, transaction(6, account_id=7)]
    )
    assert collect_sorted_tuples(
        breaks_df, "txn_id", "previous_txn_id", "expected_balance", "gap"
    ) == [
        (4, 3, 7.0, 0.01),
        (5, 4, 6.01, -0.01),
    ]


def test_chart_breaks_ties_on_leading_columns_and_prunes_trailing_columns_before_shuffle(
    report,
):
    customers = [
        customer(1, name="Ann", gender="M"),
        customer(1, name="Bea", gender="F"),
    ]
    customers += [
        customer(2, gender="F", occupation="Welder"),
        customer(2, gender="M", occupation="Actor"),
    ]
    chart_df = report(
        "customers_by_gender",
        customers,
        [transaction(key, customer_id=key) for key in (1, 2)],
    )
    assert collect_sorted_tuples(chart_df) == [("FEMALE", 1), ("MALE", 1)]
    tie_break_lines = [
        line
        for line in physical_plan(chart_df).splitlines()
        if "partial_max(struct(" in line
    ]
    assert any("gender" in line for line in tie_break_lines) and not any(
        "occupation" in line for line in tie_break_lines
    )


def test_filters_match_exactly_and_treat_empty_string_as_a_value(report):
    customers = [
        customer(1),
        customer(2, status="Inactive"),
        customer(3, status="Pending", city=" Northby"),
    ]
    customers.append(customer(4))
    transactions = [
        transaction(key, amount, customer_id=key)
        for key, amount in ((1, 5.0), (2, -2.0), (3, 1.0))
    ]
    filter_sets = [
        {},
        {"city": "NORTHBY"},
        {"city": "Northby"},
        {"city": ""},
        {"city": " NORTHBY", "status": "PENDING"},
    ]
    selections = [
        {"selection_id": selection_id, **filters}
        for selection_id, filters in enumerate(filter_sets)
    ]
    assert collect_sorted_tuples(
        report("global_filters", customers, transactions, selections)
    ) == [
        (0, 3, 1, 1, 6.0, -2.0, 45.0),
        (1, 2, 1, 1, 5.0, -2.0, 45.0),
        (2, 0, 0, 0, None, None, None),
        (3, 0, 0, 0, None, None, None),
        (4, 1, 0, 0, 1.0, 0.0, 45.0),
    ]


def test_filter_options_ignore_own_selection_and_include_zero_counts(report):
    customers = [
        customer(1, risk_segment="High"),
        customer(2, risk_segment="High", gender="M"),
    ]
    customers.append(customer(3, city="Low"))
    options_df = report(
        "filter_options",
        customers,
        [transaction(key, customer_id=key) for key in (1, 2, 3)],
    )
    assert collect_sorted_tuples(
        options_df.filter("field IN ('city', 'gender', 'risk_segment')")
    ) == [
        ("city", "LOW", 0),
        ("city", "NORTHBY", 1),
        ("gender", "FEMALE", 1),
        ("gender", "MALE", 1),
        ("risk_segment", "HIGH", 1),
        ("risk_segment", "LOW", 1),
    ]


def test_summary_changes_include_start_timestamp_and_ignore_resent_duplicates(report):
    customers = [*map(customer, range(1, 6)), customer(3, "2026-02-01", city="New")]
    customers.append(customer(5, "2026-01-31 23:59:59", city="New"))
    transactions = [transaction(key, customer_id=key) for key in (1, 3, 4, 5)]
    transactions.append(transaction(1, -7.0, "2026-02-01", customer_id=2))
    transactions.append(transaction(4, -10.0, "2026-03-01", customer_id=4))
    assert collect_sorted_tuples(
        report("summary_changes", customers, transactions)
    ) == [
        (1, "delete", -1, 0.0, 10.0),
        (2, "insert", 1, 0.0, -7.0),
        (3, "update", 0, 0.0, 0.0),
    ]


def test_segment_migration_assigns_midnight_to_new_year_and_ignores_reverted_changes(
    report,
):
    customers = [
        customer(1, "2024-06-01"),
        customer(1, "2025-01-01", risk_segment="High"),
        customer(2, "2024-06-01"),
    ]
    customers += [
        customer(2, "2025-03-01", risk_segment="High"),
        customer(2, "2025-04-01"),
    ]
    assert collect_sorted_tuples(report("risk_segment_migration", customers)) == [
        (2024, "NONE", "LOW", 2, 1.0),
        (2025, "LOW", "HIGH", 1, 0.5),
        (2025, "LOW", "LOW", 1, 0.5),
    ]


def test_risk_segment_is_effective_from_utc_export_date(report):
    customers = [
        customer(1, "2025-06-02"),
        customer(1, "2025-06-04 23:59:59", risk_segment="High"),
    ]
    transactions = [
        transaction(n, float(n), txn_date=date(2025, 6, n)) for n in (1, 2, 3, 4)
    ]
    flows_df = report(
        "point_in_time_risk_flows",
        customers,
        [*transactions, transaction(5, customer_id=9)],
    )
    assert [row[1:] for row in collect_sorted_tuples(flows_df)] == [
        ("HIGH", 1, 1, 4.0, 0.0),
        ("LOW", 2, 1, 5.0, 0.0),
        ("NONE", 2, 2, 1.0, -10.0),
    ]


def test_drift_measures_distribution_shift_between_consecutive_months_only(report):
    genders = {
        "2025-01-31": ["F", "F", "M", "M"],
        "2025-02-01": ["F", "F", "F", None],
        "2025-04-01": ["X"],
    }
    customers = [
        customer(1, exported_at, gender=gender)
        for exported_at in genders
        for gender in genders[exported_at]
    ]
    drift_df = report("feed_drift", customers).filter("column_name = 'gender'")
    assert collect_sorted_tuples(
        drift_df, "month_start", "drift", "new_values", "vanished_values"
    ) == [(day("2025-02-01"), 0.5, 1, 1)]


def test_candidate_pairs_for_skewed_name_are_distributed_across_tasks(spark, report):
    with planning_for_large_tables(spark):
        pairs_df = report(
            "duplicate_customer_candidates",
            [customer(key, name="Same Name") for key in range(1500)],
        )
    assert pairs_df.distinct().count() == pairs_df.count() == 1500 * 1499 // 2
    assert largest_task_share(pairs_df) < 0.25
