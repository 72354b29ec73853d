"""Example-based tests for cleaning, data quality rules, enrichment and the summary."""

from __future__ import annotations

from datetime import date

from tellerlake.layers.books import open_layers
from tellerlake.layers.customers import CUSTOMERS, INCOME_RANGES, customer_rules
from tellerlake.layers.transactions import TRANSACTIONS
from tests.support import (
    customer,
    physical_plan,
    transaction,
    collect_sorted_tuples,
    write_inputs,
)


def create_books(spark, data_dir, customers=(), transactions=()):
    return open_layers(
        spark,
        write_inputs(
            data_dir, landing_customers=customers, landing_transactions=transactions
        ),
    )


def test_cleaning_applies_full_unicode_case_mapping_without_trimming(spark, tmp_path):
    row = customer(
        1,
        name="Straße ﬁx",
        city=" Leeds",
        gender="m",
        status=" ",
        phone_number="+1 (2) a+3٣",
    )
    cleaned_df = create_books(spark, tmp_path, [row]).cleaned(CUSTOMERS)
    assert collect_sorted_tuples(
        cleaned_df,
        "name",
        "city",
        "gender",
        "status",
        "phone_number",
        "phone_number_length",
    ) == [("STRASSE FIX", " LEEDS", "UNKNOW", "UNKNOW", "+12+3", 5)]


def test_quarantine_lists_rules_that_evaluate_to_false_but_not_null(spark, tmp_path):
    customers = [
        customer(1, phone_number=None),
        customer(2, phone_number="none"),
        customer(3, dob=None, risk_segment="Unknown"),
    ]
    transactions = [
        transaction(1, None),
        transaction(2, 5.0, txn_type=None),
        transaction(3, 5.0, txn_type="Refund"),
    ]
    layers = create_books(spark, tmp_path, customers, transactions)
    assert collect_sorted_tuples(
        layers.quarantined(CUSTOMERS), "customer_id", "failed_rules"
    ) == [
        (1, ["valid_phone"]),
        (2, ["valid_phone_number_lenght"]),
        (3, ["valid_dob", "valid_risk_segment"]),
    ]
    assert collect_sorted_tuples(
        layers.quarantined(TRANSACTIONS), "txn_id", "failed_rules"
    ) == [
        (1, ["valid_txn_amount"]),
        (2, ["valid_txn_type"]),
        (3, ["valid_txn_type", "valid_transaction"]),
    ]


def test_allowed_values_can_be_extended(spark, tmp_path):
    cleaned_df = create_books(
        spark, tmp_path, [customer(1, income_range="Very High")]
    ).cleaned(CUSTOMERS)
    assert CUSTOMERS.rules.keep(cleaned_df).count() == 0
    assert (
        customer_rules(income_ranges=[*INCOME_RANGES, "VERY HIGH"])
        .keep(cleaned_df)
        .count()
        == 1
    )


def test_age_is_floored_and_tenure_rounded(spark, tmp_path):
    customers = [
        customer(1, dob=date(2000, 3, 27), join_date=date(2024, 9, 27)),
        customer(2, dob=date(2000, 3, 28), join_date=date(2026, 3, 28)),
        customer(3, dob=date(2099, 7, 15), join_date=date(2026, 9, 27)),
    ]
    derived_columns = (
        "customer_age",
        "dof_out_of_range_date_flag",
        "tenure_days",
        "tenure_months",
        "tenure_years",
    )
    assert collect_sorted_tuples(
        create_books(spark, tmp_path, customers).customers(),
        "customer_id",
        *derived_columns,
    ) == [
        (1, 26, False, 546, 18.0, 2.0),
        (2, 25, False, -1, 0.0, 0.0),
        (3, -74, True, -184, -6.0, -1.0),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tmp_path):
    plan = physical_plan(create_books(spark, tmp_path).transactions())
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "IsNotNull(txn_id)" in pushed_filters
    assert "file_id" not in read_schema
    assert plan.count(") Exchange") == 1
