"""Helpers for running streaming queries that process all available data and then stop (`availableNow`)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tellerlake.sources.change_tables import ChangeTable
from tellerlake.sources.scratch import persisted
from tellerlake.sources.tables import Table
from tellerlake.sources.versioned import VersionedTable

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


def for_each_batch(
    stream: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each available micro-batch, with a label that is stable across replays.

    The label includes the query ID because batch IDs reset if the checkpoint is lost.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = target.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_with_label).trigger(
        availableNow=True
    )
    with _use_rocksdb_state_store(target.spark):
        query = writer.start(
            outputMode=output_mode, checkpointLocation=target.checkpoint_dir
        )
    query.awaitTermination()


def merge_stream(changes: DataFrame, target: ChangeTable) -> None:
    """Merge the available changes into an SCD type 1 or type 2 table."""
    target.declare(changes)

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        with persisted(batch_df):
            target.merge(batch_df, batch_label)

    for_each_batch(changes, target.store, merge_batch)


def append_stream(stream: DataFrame, target: VersionedTable) -> None:
    """Append the available rows to `target`, committing each micro-batch exactly once."""
    target.declare(stream.schema)
    for_each_batch(stream, target, target.append)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to all items concurrently. Errors are raised after all threads finish, so none outlives the call."""
    with ThreadPoolExecutor(len(items)) as pool:
        # Each thread needs its own copy of the caller's job group, scheduler pool and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this context. Session settings take precedence."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        for key, value in _ROCKSDB_STATE_CONFIG.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
