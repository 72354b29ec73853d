"""Tests for repeated lakehouse refreshes from CSV landing files."""

from __future__ import annotations

import os
import re
from dataclasses import replace
from datetime import date

import pytest
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.plans.quarantine import quarantine_backlog, quarantine_replay
from tests.support import (
    at,
    to_csv_lines,
    customer,
    collect_sorted_tuples,
    write_inputs,
)


def write_landing_file(landing_dir, exported_at, *rows):
    path = landing_dir / f"{exported_at}.csv"
    path.write_text("\r\n".join(to_csv_lines(list(rows))))
    os.utime(path, (at(exported_at).timestamp(),) * 2)


def test_replay_upserts_recovered_customers_idempotently(spark, tmp_path):
    customers = [
        customer(1, income_range="Very High"),
        customer(2, "2025-01-01"),
        customer(2, "2025-02-01", city="Later", risk_segment="Unknown"),
        customer(3, "2025-01-01"),
        customer(3, "2025-01-01", city="Tied", risk_segment="Unknown"),
        customer(4, dob=None, risk_segment="Unknown"),
    ]
    data_dir = write_inputs(tmp_path, landing_customers=customers)
    lakehouse = Lakehouse(spark)
    for _ in range(2):
        outcomes_df = quarantine_replay(spark, data_dir, lakehouse.root)
        assert collect_sorted_tuples(outcomes_df, "customer_id", "outcome") == [
            (1, "inserted"),
            (2, "updated"),
            (3, "superseded"),
        ]
        assert collect_sorted_tuples(
            lakehouse.customers().read(), "customer_id", "city"
        ) == [(1, "NORTHBY"), (2, "LATER"), (3, "NORTHBY")]
        assert collect_sorted_tuples(
            lakehouse.unrepaired_customers().read(), "customer_id", "failed_rules"
        ) == [(4, ["valid_dob"])]
