"""Tests for shuffle volume when tables are too large to broadcast."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from functools import partial
from uuid import uuid4

import pytest
from tellerlake.layers import gold
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators import joins
from tellerlake.sources.change_tables import HistoryTable
from tellerlake.sources.scratch import materialize
from tellerlake.sources.versioned import VersionedTable
from tests.support import (
    customer,
    planning_for_large_tables,
    transaction,
    collect_sorted_tuples,
    write_inputs,
)

ROWS, OWNERS = 3000, 30


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    shuffle_counts = []
    sc.addJobTag(tag)
    try:
        with planning_for_large_tables(spark):
            yield shuffle_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    shuffle_counts += [
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    ]


@pytest.fixture
def data_dir(tmp_path):
    rows = [transaction(key, customer_id=key % OWNERS) for key in range(ROWS)]
    return write_inputs(
        tmp_path / "in",
        landing_customers=map(customer, range(OWNERS)),
        landing_transactions=rows,
    )


def test_sparse_key_lookup_avoids_full_shuffle(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["id"])
    table.replace(spark.range(120_000))
    keys_df = spark.range(0, 130_000, 100).selectExpr("CAST(id AS int) AS id")
    with shuffled_rows(spark) as shuffle_counts:
        assert collect_sorted_tuples(table.read(among=keys_df.union(keys_df))) == [
            (key,) for key in range(0, 120_000, 100)
        ]
    assert 0 < sum(shuffle_counts) < 20_000


@pytest.mark.parametrize("broadcast_keys", [0, 1000], ids=["sieve", "broadcast"])
def test_bloom_anti_join_avoids_full_shuffle(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(20_000).selectExpr(
        "nullif(id % 10000, 7) AS id", "nullif(id % 1000, 3) AS owner"
    )
    ids_df = materialize(spark.range(0, 10_000, 50).selectExpr("nullif(id, 0) AS id"))
    owners_df = materialize(spark.range(10).selectExpr("CAST(id AS int) AS owner"))
    with shuffled_rows(spark) as shuffle_counts:
        actual = collect_sorted_tuples(joins.bloom_anti_join(df, [ids_df, owners_df]))
    assert actual == collect_sorted_tuples(
        df.join(ids_df, "id", "left_anti").join(owners_df, "owner", "left_anti"),
        "id",
        "owner",
    )
    assert sum(shuffle_counts) < 4000


def test_initial_history_load_shuffles_each_change_once(spark, tmp_path):
    history = HistoryTable(VersionedTable(spark, str(tmp_path), keys=["id"]), "seq")
    with shuffled_rows(spark) as shuffle_counts:
        history.merge(
            spark.range(120_000).selectExpr(
                "id DIV 3 AS id", "id % 3 AS seq", "id % 3 = 2 AS value"
            )
        )
    assert 120_000 <= sum(shuffle_counts) < 125_000
    assert collect_sorted_tuples(
        history.read().groupBy("__START_AT", "__END_AT").count()
    ) == [(0, 2, 40_000), (2, None, 40_000)]


def test_heavily_repeated_change_is_deduplicated_before_shuffle(spark, tmp_path):
    history = HistoryTable(VersionedTable(spark, str(tmp_path), keys=["id"]), "seq")
    with shuffled_rows(spark) as shuffle_counts:
        history.merge(
            spark.range(1_000_000).selectExpr(
                "least(id, 9) AS id", "1 AS seq", "'a' AS value"
            )
        )
    assert sum(shuffle_counts) < 1000 and history.read().count() == 10


def test_gold_join_shuffles_each_transaction_once_and_splits_skewed_key(
    spark, tmp_path
):
    transactions_df = spark.range(150_000).selectExpr(
        "if(id % 2 = 0, 500, id % 1000) AS customer_id", "id AS txn_id"
    )
    join_inputs = transactions_df, spark.range(100, 900).selectExpr(
        "id AS customer_id", "-id AS profile"
    )
    table = VersionedTable(spark, str(tmp_path), keys=["customer_id", "txn_id"])
    with shuffled_rows(spark) as shuffle_counts:
        table.replace(
            partial(gold.match_by_range, *join_inputs),
            keys=gold.get_range_join_keys(*join_inputs),
        )
    assert 150_000 <= sum(shuffle_counts) < 155_000
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        gold.left_join_customers(
            *join_inputs, joins.find_skewed_keys(transactions_df, "customer_id")
        )
    )
    assert (
        max(spark.read.parquet(path).count() for path in table.current_paths()) < 50_000
    )
