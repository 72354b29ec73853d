"""Reshard a Parquet table while minimizing the bytes moved between shards.

A shard is an ordered list of Parquet files. Spark computes the file sizes, a minimum-cost flow plans
the transfers between shards, and Spark rewrites only the files that lose blocks of rows. The size of
the flow network is independent of the data volume. Existing files are never modified or deleted, so
the old layout stays readable and a failed run is safe to retry.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    replace,
    struct,
)
from pyspark.sql.types import StructType

from tellerlake.llm import corpus
from tellerlake.sources.folders import escape_glob
from tellerlake.sources.scratch import materialize

ShardLayout = Sequence[Sequence[str]]
BLOCKS_PER_FILE = 1 << 16


def row_size() -> Column:
    """Return the byte length of a row's text plus one separator byte."""
    return octet_length(corpus.or_empty("text")).cast("long") + 1


def shard_documents(docs: DataFrame, num_shards: int, target_dir: str) -> DataFrame:
    """Split `docs` into `num_shards` shards of similar byte size, adding zero-based `shard` and `slot` columns.

    The input files of `docs` are assigned round-robin to the initial shards. Input that is not a plain
    Parquet scan is materialized first. Rewritten files go to `target_dir`, which must not exist yet.

    Null or empty text counts as one byte. Rows are never split, so a very long text may leave its shard
    oversized, and small inputs may leave shards empty. Rows are identified by file position, so ties,
    duplicate rows and null ids are all preserved. Existing `shard` or `slot` columns are replaced, and
    empty input returns an empty result.
    """
    spark = docs.sparkSession
    parquet_docs = docs if _is_parquet_table(docs) else materialize(docs)
    files = sorted(parquet_docs.inputFiles())
    old_layout = [files[shard::num_shards] for shard in range(num_shards)]
    return read_shards(
        spark,
        reshard(spark, old_layout, [1] * num_shards, target_dir, docs.schema),
        docs.schema,
    )


def reshard(
    spark: SparkSession,
    old_layout: ShardLayout,
    capacities: Sequence[int],
    target_dir: str,
    schema: StructType,
) -> ShardLayout:
    """Rebalance `old_layout` to the given relative `capacities` and return the file URIs of each new shard.

    Shard ids are preserved, and shards beyond the new count are fully drained. Data moves from the end
    of a shard to limit file rewrites. Each transfer is accurate to within one block at either end.
    """
    if not capacities or min(capacities) < 0 or not sum(capacities):
        raise ValueError(
            "at least one shard needs a capacity, and none may be negative"
        )
    old_layout = [[_normalize_uri(path) for path in files] for files in old_layout]
    file_stats = (
        _rows(spark, _all_files(old_layout), schema)
        .groupBy("path")
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    file_bytes, file_rows = (
        {row[0]: row[column] for row in file_stats} for column in (1, 2)
    )
    old_layout = [
        [path for path in files if path in file_bytes] for files in old_layout
    ]

    sizes = [sum(file_bytes[path] for path in files) for files in old_layout]
    bounds = [
        sum(sizes) * cumulative_capacity // sum(capacities)
        for cumulative_capacity in accumulate(capacities, initial=0)
    ]
    transfers = plan_transfers(sizes, [end - start for start, end in pairwise(bounds)])
    pieces = [
        piece
        for shard, files in enumerate(old_layout)
        for piece in _pieces(
            shard, [(path, file_bytes[path]) for path in files], transfers
        )
    ]

    affected_paths = {path for path, *_ in pieces}
    new_layout = [
        [path for path in files if path not in affected_paths]
        for files in old_layout[: len(capacities)]
    ]
    new_layout += [[] for _ in range(len(capacities) - len(new_layout))]
    for piece_id, path in _rewrite_splits(spark, pieces, file_rows, target_dir, schema):
        new_layout[pieces[piece_id][-1]].append(path)
    return new_layout


def read_shards(
    spark: SparkSession, layout: ShardLayout, schema: StructType
) -> DataFrame:
    """Read a layout, adding `shard` and `slot`. Slots are derived from file order and row index to avoid a sort."""
    layout = [[_normalize_uri(path) for path in files] for files in layout]
    rows = _rows(spark, _all_files(layout), schema)
    row_counts = dict(rows.groupBy("path").count().collect())
    file_offsets = [
        (path, shard, first_slot)
        for shard, files in enumerate(layout)
        for path, first_slot in zip(
            files, accumulate((row_counts.get(path, 0) for path in files), initial=0)
        )
    ]
    sharded = rows.join(
        _create_file_lookup(
            spark, file_offsets, "path string, shard int, first_slot long"
        ),
        "path",
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in schema.names
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *passthrough_columns, "shard", (col("first_slot") + col("index")).alias("slot")
    )


def plan_transfers(
    sizes: Sequence[int], capacities: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the bytes to move per (source shard, target shard), minimizing the total subject to `capacities`.

    Moving a byte costs one and leaving it in place costs zero. Transfers are routed through a hub node,
    so the network has a few edges per shard instead of one per pair.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards cannot hold the old ones")
    edges = [
        (("old", shard), ("new", shard), size, 0)
        for shard, size in enumerate(sizes[: len(capacities)])
    ]
    for shard, size in enumerate(sizes):
        edges += [("source", ("old", shard), size, 0), (("old", shard), "hub", size, 1)]
    for shard, capacity in enumerate(capacities):
        edges += [
            ("hub", ("new", shard), capacity, 0),
            (("new", shard), "sink", capacity, 0),
        ]
    flow = min_cost_flow(edges, "source", "sink")

    transfers = {}
    targets = deque(
        [shard, flow["hub", ("new", shard)]] for shard in range(len(capacities))
    )
    for source_shard in range(len(sizes)):
        surplus = flow[("old", source_shard), "hub"]
        while surplus:
            target_shard, demand = targets.popleft()
            if amount := min(surplus, demand):
                transfers[source_shard, target_shard] = amount
                surplus -= amount
                targets.appendleft([target_shard, demand - amount])
    return transfers


def min_cost_flow(
    edges: Sequence[tuple[Hashable, Hashable, int, int]],
    source: Hashable,
    sink: Hashable,
) -> dict[tuple[Hashable, Hashable], int]:
    """Compute the min-cost max flow over directed edges (tail, head, capacity, cost) by successive shortest paths."""
    residual, costs = {}, defaultdict(dict)
    for tail, head, capacity, cost in edges:
        residual[tail, head], residual[head, tail] = capacity, 0
        costs[tail][head], costs[head][tail] = cost, -cost
    while True:
        distance = {source: 0}
        predecessor = {}
        queue = deque([source])
        while queue:
            tail = queue.popleft()
            for head, cost in costs[tail].items():
                if residual[tail, head] and (
                    head not in distance or distance[tail] + cost < distance[head]
                ):
                    distance[head], predecessor[head] = distance[tail] + cost, tail
                    queue.append(head)
        if sink not in distance:
            return {(tail, head): residual[head, tail] for tail, head, _, _ in edges}
        path = [sink]
        while path[-1] != source:
            path.append(predecessor[path[-1]])
        bottleneck = min(residual[tail, head] for head, tail in pairwise(path))
        for head, tail in pairwise(path):
            residual[tail, head] -= bottleneck
            residual[head, tail] += bottleneck


def _pieces(
    shard: int,
    files: Sequence[tuple[str, int]],
    transfers: Mapping[tuple[int, int], int],
) -> Iterable[tuple[str, int, int, int]]:
    """Yield (path, start byte, end byte, target shard) for the pieces of each file in `shard` that loses bytes."""
    outgoing = {
        target: amount
        for (source, target), amount in transfers.items()
        if source == shard
    }
    retained_bytes = sum(size for _, size in files) - sum(outgoing.values())
    byte_ranges = list(
        zip(
            [shard, *outgoing],
            pairwise(accumulate([retained_bytes, *outgoing.values()], initial=0)),
        )
    )
    for (path, size), offset in zip(
        files, accumulate((size for _, size in files), initial=0)
    ):
        if offset + size > retained_bytes:
            for target_shard, (start, end) in byte_ranges:
                if max(start, offset) < min(end, offset + size):
                    yield path, max(start - offset, 0), min(
                        end - offset, size
                    ), target_shard


def _rewrite_splits(
    spark: SparkSession,
    pieces: Sequence[tuple[str, int, int, int]],
    file_rows: Mapping[str, int],
    target_dir: str,
    schema: StructType,
) -> list[tuple[int, str]]:
    """Write each piece's rows in their original order, and return (piece id, new file) pairs in that order."""
    if not pieces:
        return []
    file_boundaries = {}
    for piece_id, (path, _, end, _) in enumerate(pieces):
        file_boundaries.setdefault(
            path, (path, -(-file_rows[path] // BLOCKS_PER_FILE), piece_id, [])
        )[-1].append(end)
    file_lookup = _create_file_lookup(
        spark,
        list(file_boundaries.values()),
        "path string, block_rows long, first_piece int, ends array<long>",
    )
    rows = _rows(spark, list(file_boundaries), schema)

    # Assign each block to the piece containing its midpoint byte, then keep only each piece's first row index.
    first_row = (col("index") - col("index") % col("block_rows")).alias("first_row")
    blocks = (
        rows.join(file_lookup, "path")
        .groupBy("path", first_row)
        .agg(F.sum("size").alias("size"))
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("path").orderBy("first_row"))
        - col("size") / 2
    )
    piece = col("first_piece") + F.size(
        F.filter("ends", lambda end: end <= col("middle"))
    )
    assigned_blocks = (
        blocks.withColumn("middle", midpoint)
        .join(file_lookup, "path")
        .withColumn("piece", piece)
    )
    starts = assigned_blocks.groupBy("path", "piece").agg(
        F.min("first_row").alias("first_row")
    )
    starts = starts.groupBy("path").agg(
        collect_list(struct("first_row", "piece")).alias("starts")
    )
    starts = corpus.materialize_lookup(
        starts, octet_length("path") + 32 * F.size("starts")
    )

    preceding_starts = F.filter(
        "starts", lambda start: start["first_row"] <= col("index")
    )
    assigned_rows = rows.join(starts, "path").withColumn(
        "piece", array_max(preceding_starts["piece"])
    )
    # Partition column names must not collide with any column of the table.
    suffix = "_" * max(name.count("_") + 1 for name in schema.names)
    partition_columns = {f"piece{suffix}": "piece", f"split{suffix}": "split"}
    sorted_rows = assigned_rows.sortWithinPartitions("piece", "split", "index")
    output = sorted_rows.select(
        "row.*",
        *(col(column).alias(alias) for alias, column in partition_columns.items()),
    )
    output.write.partitionBy(*partition_columns).parquet(target_dir)

    partition_pattern = re.compile(r"/piece_+=(\d+)/split_+=(\d+)/[^/]+$")
    output_files = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(target_dir)
        .inputFiles()
    )
    sorted_files = sorted(
        (*map(int, partition_pattern.search(path).groups()), _normalize_uri(path))
        for path in output_files
    )
    return [(piece_id, path) for piece_id, _, path in sorted_files]


def _rows(spark: SparkSession, files: Sequence[str], schema: StructType) -> DataFrame:
    """Read each `row` as a struct, with its `size`, file `path`, input `split` and `index` within the file."""
    table = spark.read.schema(schema).parquet(
        *(escape_glob(unquote(uri)) for uri in files)
    )
    metadata = table.metadataColumn("_metadata")
    return table.select(
        struct("*").alias("row"),
        row_size().alias("size"),
        replace(metadata["file_path"], lit(":///"), lit(":/")).alias("path"),
        metadata["file_block_start"].alias("split"),
        metadata["row_index"].alias("index"),
    )


def _create_file_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    table = corpus.create_small_dataframe(spark, rows, schema)
    return (
        broadcast(table)
        if sum(len(repr(row)) for row in rows) <= corpus.MAX_BROADCAST_BYTES
        else table
    )


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/")


def _all_files(layout: ShardLayout) -> list[str]:
    return [path for files in layout for path in files]


def _is_parquet_table(df: DataFrame) -> bool:
    """Return whether `df` is a plain scan of unpartitioned Parquet files, with no transformations applied."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return plan.relation().partitionSchema().isEmpty()
