"""Tests for failure recovery and incremental processing in streaming jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import StreamingQueryException
from tellerlake.jobs import all_jobs
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.sources import folders
from tellerlake.sources.tables import Table
from tellerlake.streaming.daily_flows import stream_daily_flows
from tellerlake.streaming.silver import scd1_customers
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    append_input,
    assert_matches_spec,
    customer,
    stop_after_writing,
    collect_sorted_tuples,
    write_inputs,
)

JOBS = all_jobs()
CUSTOMER_ROWS, TRANSACTION_ROWS = (
    generate_edge_case_tables()[name]
    for name in ("landing_customers", "landing_transactions")
)


def append_half_of_inputs(input_dir, offset, customers=None):
    append_input(
        input_dir,
        "landing_customers",
        CUSTOMER_ROWS[offset::2] if customers is None else customers,
    )
    return append_input(input_dir, "landing_transactions", TRANSACTION_ROWS[offset::2])


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transactions",
        "stream_risky_debit_alerts",
    ],
)
def test_append_job_resumes_without_data_loss_or_duplicates(spark, tmp_path, name):
    lake_dir = str(tmp_path / "lake")
    JOBS[name](
        spark, append_half_of_inputs(tmp_path, 0, customers=CUSTOMER_ROWS), lake_dir
    )
    data_dir = append_half_of_inputs(tmp_path, 1, customers=[])
    assert_matches_spec(JOBS[name](spark, data_dir, lake_dir), data_dir, name)


@pytest.mark.parametrize(
    ("name", "last_written"),
    [
        ("scd1_customers", "customers_current"),
        ("scd2_transactions", "transactions_history"),
        ("stream_daily_flows", "ledger"),
        ("stream_daily_flows", "daily_flows"),
        ("stream_overdraft_episodes", "ledger"),
        ("stream_awaiting_customer", "releases"),
        ("stream_distinct_transactions", "distinct_transactions"),
        ("stream_rule_failure_windows", "rule_failure_windows"),
    ],
)
def test_job_recovers_from_failure_between_write_and_checkpoint(
    spark, tmp_path, name, last_written
):
    lake_dir = str(tmp_path / "lake")
    JOBS[name](spark, append_half_of_inputs(tmp_path, 0), lake_dir)
    data_dir = append_half_of_inputs(tmp_path, 1)
    with stop_after_writing(last_written), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        JOBS[name](spark, data_dir, lake_dir)
    # Resend the same rows to create a batch that depends on the state left by the replayed batch.
    append_half_of_inputs(tmp_path, 1)
    assert_matches_spec(JOBS[name](spark, data_dir, lake_dir), data_dir, name)


def test_lost_checkpoint_does_not_skip_or_duplicate_rows(spark, tmp_path, monkeypatch):
    lake_dir = str(tmp_path / "lake")
    stream_daily_flows(spark, append_half_of_inputs(tmp_path, 0), lake_dir)
    monkeypatch.setattr(Table, "checkpoint_dir", str(tmp_path / "new_checkpoint"))
    data_dir = append_half_of_inputs(tmp_path, 1)
    assert_matches_spec(
        stream_daily_flows(spark, data_dir, lake_dir, batches=1),
        data_dir,
        "stream_daily_flows",
    )


def test_deduplication_uses_rocksdb_state_store_and_restores_session_config(
    spark, tmp_path
):
    JOBS["stream_distinct_transactions"](
        spark, append_half_of_inputs(tmp_path, 0), str(tmp_path / "lake")
    )
    assert list(tmp_path.rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_single_file_is_merged_exactly_once_across_multiple_batches(spark, tmp_path):
    data_dir = write_inputs(tmp_path, landing_customers=CUSTOMER_ROWS)
    lake = Lakehouse(spark)
    for _ in range(2):
        scd1_customers(spark, data_dir, lake.root, batches=4)
        assert lake.customers().store.version() == 4


@pytest.mark.parametrize("job", [scd1_customers])
def test_overwritten_input_file_raises_error(spark, tmp_path, job):
    lake = Lakehouse(spark)
    job(spark, write_inputs(tmp_path, landing_customers=[customer(1)]), lake.root)
    with pytest.raises(ValueError, match="has changed"):
        job(
            spark,
            write_inputs(tmp_path, landing_customers=[customer(1), customer(2)]),
            lake.root,
        )
