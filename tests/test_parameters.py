"""Tests for jobs run with non-default parameters."""

from __future__ import annotations

import logging

import pytest
from pyspark.errors import PySparkException

from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.plans import dashboard, rules
from tests.support import customer, transaction, collect_sorted_tuples, write_inputs


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    statuses = {1: "Active", 2: None, 3: "Inactive", 4: "Pending"}
    customers = [customer(key, status=status) for key, status in statuses.items()] + [
        customer(5, gender="M")
    ]
    transactions = [
        transaction(key, -float(key), customer_id=key) for key in range(1, 6)
    ] + [transaction(6, None)]
    return write_inputs(
        tmp_path_factory.mktemp("bank"),
        landing_customers=customers,
        landing_transactions=transactions,
    )


def test_filters_apply_to_dashboard_kpis(spark, data_dir):
    kpis_df = dashboard.dashboard_kpis(
        spark, data_dir, {"gender": "FEMALE", "city": None}
    )
    assert collect_sorted_tuples(kpis_df) == [(4, 2, 1, 0.0, -10.0, 45.0)]


def test_rejects_unsupported_filter_fields(spark, data_dir):
    with pytest.raises(ValueError, match="email"):
        dashboard.customers_by_gender(spark, data_dir, {"email": "x"})


def test_pagination_is_applied_after_filtering(spark, data_dir):
    pages_df = dashboard.customer_detail(
        spark, data_dir, {"gender": "FEMALE"}, page_size=3
    )
    assert collect_sorted_tuples(pages_df, "customer_id", "page_no", "row_no") == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 3),
        (4, 2, 1),
    ]


def test_custom_rules_populate_quarantine_and_cleaned_tables(spark, data_dir):
    lakehouse = Lakehouse(spark)
    custom_rules = [
        ("small", "txn_amount > -5", "drop"),
        ("tiny", "txn_amount > -4", "warn"),
    ]
    quarantined_df = rules.custom_rule_quarantine(
        spark, data_dir, lakehouse.root, custom_rules
    )
    assert collect_sorted_tuples(
        quarantined_df, "txn_id", "failed_rules", "undecided_rules", "kept"
    ) == [
        (4, "tiny", "", True),
        (5, "small,tiny", "", False),
        (6, "", "small,tiny", False),
    ]
    assert collect_sorted_tuples(
        lakehouse.versioned_table("custom/transactions_cleaned").read(), "txn_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_custom_fail_rule_aborts_job(spark, data_dir):
    with pytest.raises(PySparkException, match="has_amount"):
        rules.custom_rule_quarantine(
            spark, data_dir, rules=[("has_amount", "txn_amount IS NOT NULL", "fail")]
        )


def test_warnings_are_logged(spark, data_dir, caplog):
    with caplog.at_level(logging.WARNING):
        rules.expect_warn(spark, data_dir)
    assert "1 raw customer rows violate valid_status" in caplog.text
