"""Tests that SCD Type 1 and Type 2 tables are correct regardless of how changes are batched."""

from __future__ import annotations

from itertools import groupby, zip_longest

from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.operators import scd
from tellerlake.sources.change_tables import CurrentTable, HistoryTable
from tellerlake.sources.scratch import scratch_dir
from tellerlake.sources.versioned import VersionedTable
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "id int, seq int, value string"


def create_table(spark, table_cls):
    return table_cls(VersionedTable(spark, scratch_dir(spark), keys=["id"]), "seq")


def reference_history(changes):
    """Compute the expected SCD Type 2 history by applying each key's changes in sequence order."""
    versions = []
    sorted_changes = sorted(changes, key=lambda change: (*change[:2], change[2] or ""))
    for key, key_changes in groupby(sorted_changes, key=lambda change: change[0]):
        value_by_seq = {seq: value for _, seq, value in key_changes}
        starts = [next(run) for _, run in groupby(value_by_seq, key=value_by_seq.get)]
        versions += [
            (key, start, end, value_by_seq[start])
            for start, end in zip_longest(starts, starts[1:])
        ]
    return versions


changes = st.tuples(
    st.integers(0, 9), st.integers(0, 5), st.sampled_from(["A", "B", None])
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.lists(changes, min_size=15, max_size=40), min_size=2, max_size=3
    )
)
def test_merge_result_is_independent_of_batching(spark, batches):
    current = create_table(spark, CurrentTable)
    history = create_table(spark, HistoryTable)
    for batch in [*batches, batches[0]]:
        for table in (current, history):
            table.merge(create_df(spark, SCHEMA, batch))
    expected = reference_history([change for batch in batches for change in batch])
    assert (
        collect_sorted_tuples(
            history.read(), "id", scd.START_AT_COLUMN, scd.END, "value"
        )
        == expected
    )
    assert collect_sorted_tuples(current.read()) == [
        (key, value) for key, _, end, value in expected if end is None
    ]


def test_late_arriving_change_splits_deduplicated_version(spark):
    history = create_table(spark, HistoryTable)
    history.merge(create_df(spark, SCHEMA, [(1, 1, "A"), (1, 3, "A")]))
    assert collect_sorted_tuples(history.read()) == [(1, "A", 1, None)]
    history.merge(create_df(spark, SCHEMA, [(1, 2, "B")]))
    assert collect_sorted_tuples(
        history.read(), scd.START_AT_COLUMN, scd.END, "value"
    ) == [(1, 2, "A"), (2, 3, "B"), (3, None, "A")]


def test_merge_records_only_changed_keys(spark):
    current = create_table(spark, CurrentTable)
    current.merge(create_df(spark, SCHEMA, [(key, 5, "A") for key in range(100)]))
    commit = current.merge(
        create_df(spark, SCHEMA, [(1, 6, "B"), (2, 4, "B"), (3, 5, "A")])
    )
    assert collect_sorted_tuples(
        current.store.changed_keys(since=commit.version - 1)
    ) == [(1,)]


def test_untracked_column_changes_do_not_create_versions(spark):
    df = create_df(
        spark,
        f"{SCHEMA}, note string",
        [(1, 1, "A", "x"), (1, 2, "A", "y"), (1, 3, "B", "y")],
    )
    assert collect_sorted_tuples(
        scd.history(df, ["id"], "seq", tracked=["value"]), scd.START_AT_COLUMN, scd.END
    ) == [(1, 3), (3, None)]
