from __future__ import annotations

from bisect import bisect_right
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tellerlake.sources.change_tables import CurrentTable
from tellerlake.sources.key_ranges import KeyRange, with_range_number
from tellerlake.sources.scratch import scratch_dir
from tellerlake.sources.versioned import DELETED_COLUMN, VersionedTable
from tests.support import create_df, physical_plan, collect_sorted_tuples

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a bank's table"), keys=["id"])
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    return table


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, [(3, "c")]))
    assert collect_sorted_tuples(table.read()) == [(3, "c")]
    assert collect_sorted_tuples(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_write_is_not_committed(spark, table):
    failing_df = spark.range(100).withColumn(
        "value", when(col("id") < 99, "x").otherwise(raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, "batch1")
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert table.committed("batch1") is None


def test_upsert_is_idempotent_per_label(spark, table):
    first_commit = table.upsert(create_df(spark, SCHEMA, [(1, "x")]), "batch-1")
    assert table.upsert(create_df(spark, SCHEMA, [(1, "y")]), "batch-1") == first_commit
    assert collect_sorted_tuples(table.read()) == [(1, "x"), (2, "b")]


def test_rewrite_preserves_rows_deletions_and_versions(spark, table):
    assert table.obsolete_paths() == []
    table.upsert(
        create_df(
            spark,
            f"{SCHEMA}, {DELETED_COLUMN} boolean",
            [(1, None, True), (3, "c", None), (3, "d", False)],
        )
    )
    table.upsert(create_df(spark, SCHEMA, [(0, "e")]))
    table.upsert(create_df(spark, SCHEMA, [(0, "f")]))
    assert len(table.obsolete_paths()) == 3
    assert collect_sorted_tuples(table.read()) == [
        (0, "f"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
    ]
    assert collect_sorted_tuples(table.read(since=1, version=3)) == [
        (0, "e"),
        (3, "c"),
        (3, "d"),
    ]
    assert set(collect_sorted_tuples(table.changed_keys(since=1))) == {(0,), (1,), (3,)}


def test_delete_rewrites_only_affected_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a log"))
    for rows in ([(1, "a")], [(2, "b"), (3, None)], [(4, "b")]):
        table.append(create_df(spark, SCHEMA, rows))
    unaffected_path, *affected_paths = table.current_paths()
    table.delete(col("value") == "b")
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (3, None)]
    assert (
        unaffected_path in table.current_paths()
        and table.obsolete_paths() == affected_paths
    )


def test_replace_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds"):
        table.replace(create_df(spark, "id bigint, value int", [(1, 1)]))


@pytest.mark.parametrize("key", ["id", "xxhash64(id)"], ids=["dense", "sparse"])
def test_small_batch_reads_and_rewrites_few_files_in_large_table(spark, tmp_path, key):
    def make_changes(start, end, sequence):
        return spark.range(start, end).selectExpr(
            f"{key} AS id", f"{sequence} AS seq", f"'{sequence}' AS value"
        )

    current = CurrentTable(VersionedTable(spark, str(tmp_path), keys=["id"]), "seq")
    current.merge(make_changes(0, 600_000, 1))
    initial_paths = current.store.current_paths()
    batch_df = make_changes(599_999, 600_001, 2)
    assert len(initial_paths) >= 20
    assert len(current.read(among=batch_df.select("id")).inputFiles()) <= 2

    current.merge(batch_df)
    assert len(set(initial_paths) - set(current.store.current_paths())) <= 2
    assert collect_sorted_tuples(current.read().groupBy("value").count()) == [
        ("1", 599_999),
        ("2", 2),
    ]


def test_skewed_leading_key_spans_multiple_ranges(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["owner", "id"])
    table.replace(
        spark.range(450_000).selectExpr(
            "if(id % 3 = 0, 500, id % 1000 * 2 + 1) AS owner", "id"
        )
    )
    skewed_df, non_skewed_df = (
        table.read(among=create_df(spark, "owner bigint", [(owner,)]))
        for owner in (500, 1501)
    )
    assert (skewed_df.count(), non_skewed_df.count()) == (150_000, 300)
    assert (
        len(non_skewed_df.inputFiles()) <= 2 and 4 <= len(skewed_df.inputFiles()) <= 9
    )


@pytest.mark.parametrize("cuts", [0, 1, 4, 7])
def test_range_search_matches_bisect_without_interpreted_lambda(spark, cuts):
    keys = list(product([-(2**63), -1, 0, 5, 2**63 - 1], repeat=2))
    lower_bounds = keys[2::3][:cuts]
    df = create_df(spark, "owner bigint, id bigint", keys).repartition(2)
    numbered_df = with_range_number(
        df, "number", [KeyRange(), *map(KeyRange, lower_bounds)], ["owner", "id"]
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*key, bisect_right(lower_bounds, key)) for key in keys
    ]
    assert "lambda" not in physical_plan(numbered_df)


def make_fake_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_dir_is_under_shared_checkpoint_dir():
    assert scratch_dir(
        make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/t")


def test_scratch_dir_requires_checkpoint_dir_except_in_local_mode():
    assert scratch_dir(make_fake_session("local[2]", {})) != scratch_dir(
        make_fake_session("local[2]", {})
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(make_fake_session("yarn", {}))
