"""Tests that partition count, rather than partition size, grows with transaction volume."""

from __future__ import annotations

import re

import pytest
from tellerlake.layers.books import open_layers
from tellerlake.operators import partitioning
from tests.support import (
    physical_plan,
    planning_for_large_tables,
    transaction,
    write_inputs,
)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 40)
    with planning_for_large_tables(spark):
        yield


def test_partition_count_scales_with_transaction_count(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, landing_transactions=map(transaction, range(2000))
    )
    assert open_layers(spark, data_dir).transactions().rdd.getNumPartitions() >= 50


def test_skewed_transaction_key_is_deduplicated_before_shuffle(spark, tmp_path):
    current_df = open_layers(
        spark, write_inputs(tmp_path, landing_transactions=[transaction(1)] * 200)
    ).transactions()
    assert "REPARTITION_BY_NUM" not in physical_plan(current_df)
    assert current_df.count() == 1
