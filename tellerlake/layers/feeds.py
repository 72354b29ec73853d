"""The feed registry and a helper for combining results across feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.feed import Feed
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators.reshape import union_with_label

FEEDS = (CUSTOMERS, TRANSACTIONS)


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the DataFrames built for each feed, labeled by a leading `feed` column."""
    return union_with_label("feed", {feed.name: build_df(feed) for feed in FEEDS})
