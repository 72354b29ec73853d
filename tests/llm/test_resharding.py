from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tellerlake.llm.resharding import (
    min_cost_flow,
    plan_transfers,
    read_shards,
    reshard,
    shard_documents,
)
from tests.llm.support import (
    documents,
    sort_rows,
    odd_rows,
    records,
    with_clashing_columns,
)

SCHEMA = StructType().add("doc_id", "long").add("text", "string")
amounts = st.lists(st.integers(0, 100), min_size=1, max_size=9)


@given(amounts, amounts)
def test_transfers_move_only_the_surplus(sizes, capacities):
    capacities[0] += max(sum(sizes) - sum(capacities), 0)
    transfers = plan_transfers(sizes, capacities)
    size_by_shard = Counter(dict(enumerate(sizes)))
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    assert sum(transfers.values()) == (size_by_shard - capacity_by_shard).total()
    for (source, target), amount in transfers.items():
        size_by_shard[source] -= amount
        size_by_shard[target] += amount
    assert min(size_by_shard.values()) >= 0 and size_by_shard <= capacity_by_shard


def test_min_cost_flow_reroutes_suboptimal_greedy_path():
    edges = [
        ("s", "a", 1, 0),
        ("s", "b", 1, 0),
        ("a", "x", 1, 1),
        ("a", "y", 1, 2),
        ("b", "x", 1, 2),
        ("b", "y", 1, 9),
    ]
    flow = min_cost_flow([*edges, ("x", "t", 1, 0), ("y", "t", 1, 0)], "s", "t")
    assert (flow["a", "y"], flow["b", "x"], flow["a", "x"]) == (1, 1, 0)


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError):
        plan_transfers([5], [4])


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    input_dir = tmp_path / "old shards"
    input_dir.mkdir()
    for file_index in range(6):
        ids = range(100 * file_index, 100 * file_index + 100)
        pq.write_table(
            pa.table({"doc_id": ids, "text": ["nine char"] * 100}),
            input_dir / f"{file_index}.parquet",
        )
    files = sorted(spark.read.parquet(str(input_dir)).inputFiles())

    new_shards = reshard(
        spark, [files[:4], files[4:]], [5, 4, 3], str(tmp_path / "new shards"), SCHEMA
    )

    assert [[path[-9] for path in shard if "/old" in path] for shard in new_shards] == [
        ["0", "1"],
        ["4", "5"],
        [],
    ]
    rows = records(read_shards(spark, new_shards, SCHEMA).orderBy("shard", "slot"))
    assert [row["doc_id"] for row in rows] == [
        *range(250),
        *range(400, 600),
        *range(250, 400),
    ]
    assert [row["slot"] for row in rows] == [*range(250), *range(200), *range(150)]


def test_edge_case_and_skewed_rows_are_preserved_in_balanced_shards(
    spark, tmp_path, without_broadcasts
):
    rows = [*odd_rows(), *[(7, "é" * 500, "hot")] * 3000]
    result = records(
        shard_documents(
            with_clashing_columns(documents(spark, rows)), 4, str(tmp_path / "new")
        )
    )
    assert sort_rows(
        (row["doc_id"], row["text"], row["source"]) for row in result
    ) == sort_rows(rows)
    assert {row["piece"] for row in result} == {"extra"}
    shard_slots, sizes = defaultdict(list), Counter()
    for row in result:
        shard_slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert sorted(shard_slots) == [0, 1, 2, 3] and all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    max_doc_bytes = max(len((text or "").encode()) for _, text, _ in rows)
    assert all(
        abs(size - sizes.total() / 4) <= max_doc_bytes for size in sizes.values()
    )


def test_sharding_respects_filter_on_parquet_source(spark, tmp_path):
    documents(spark, [(doc_id, "text", "s") for doc_id in range(40)]).write.parquet(
        str(tmp_path / "in")
    )
    source_df = spark.read.parquet(str(tmp_path / "in"))
    result = records(
        shard_documents(source_df.filter("doc_id < 20"), 2, str(tmp_path / "some"))
    )
    assert Counter(row["shard"] for row in result) == {0: 10, 1: 10}
    assert shard_documents(source_df.limit(0), 2, str(tmp_path / "none")).count() == 0
