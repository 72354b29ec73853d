"""Streaming readers for the landed input tables, used by jobs that maintain a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.clock import REPORTING_CLOCK, Clock
from tellerlake.layers.feed import Feed
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.sources.parquet import stream_input

# Number of micro-batches a stateful job uses to process a backlog.
DEFAULT_NUM_BATCHES = 3


def read_landed_stream(
    lake: Lakehouse, data_dir: str, feed: Feed, batches: int = 1
) -> DataFrame:
    """Stream the feed's landed rows that the consuming table in `lake` has not yet processed."""
    return stream_input(
        lake.spark,
        data_dir,
        feed.landed_input,
        feed.landing_schema,
        f"{lake.root}/staging",
        batches,
    )


def read_cleaned_stream(
    lake: Lakehouse,
    data_dir: str,
    feed: Feed,
    batches: int,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Stream and clean the feed's newly landed rows in approximately `batches` micro-batches."""
    return feed.clean(read_landed_stream(lake, data_dir, feed, batches), clock)


def read_valid_stream(
    lake: Lakehouse,
    data_dir: str,
    feed: Feed,
    batches: int,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Filter `read_cleaned_stream` to rows that pass the feed's rules. Violating a fail rule stops the stream."""
    return feed.rules.enforce(read_cleaned_stream(lake, data_dir, feed, batches, clock))
