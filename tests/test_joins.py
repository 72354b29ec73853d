from __future__ import annotations

import pytest

from tellerlake.operators.joins import (
    as_of_join,
    blocked_join,
    find_skewed_keys,
    salted_join,
)
from tests.support import create_df, largest_task_share, collect_sorted_tuples


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = "CASE WHEN id < 3000 THEN 0 WHEN id < 3500 THEN 1 WHEN id > 3600 THEN id END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 8000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, lookup, how):
    expected_df = facts.join(lookup, "key", how)
    salted_df = salted_join(
        facts,
        lookup,
        "key",
        find_skewed_keys(facts, "key", rows_per_piece=50),
        "id",
        how,
    )
    assert collect_sorted_tuples(
        salted_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_salted_join_distributes_skewed_key_across_tasks(facts, lookup):
    assert largest_task_share(facts.join(lookup, "key", "left")) > 0.5
    assert (
        largest_task_share(
            salted_join(
                facts, lookup, "key", find_skewed_keys(facts, "key", 50), "id", "left"
            )
        )
        < 0.25
    )


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, "key", find_skewed_keys(facts, "key"), "id", "full")


def test_blocked_join_matches_regular_join_and_handles_skew_on_both_sides(facts):
    right_df = facts.filter("id % 30 = 0").toDF("other_id", "key")
    expected_df = facts.join(right_df, "key")
    blocked_df = blocked_join(facts, right_df, ["key"], block_rows=40)
    assert collect_sorted_tuples(
        blocked_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert largest_task_share(blocked_df) < 0.15


def test_as_of_join_returns_latest_state_even_if_null(spark):
    events_df = create_df(
        spark, "key int, day int", [(1, 1), (1, 2), (1, 2), (1, 3), (1, 5), (2, 9)]
    )
    states_df = create_df(
        spark,
        "key int, day int, state string",
        [(1, 2, "a"), (1, 4, None), (3, 0, "c")],
    )
    assert collect_sorted_tuples(as_of_join(events_df, states_df, ["key"], "day")) == [
        (1, 1, None),
        (1, 2, "a"),
        (1, 2, "a"),
        (1, 3, "a"),
        (1, 5, None),
        (2, 9, None),
    ]
