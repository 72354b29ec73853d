"""Exact next-byte counts for each context, and the per-bit log-odds derived from them.

An n-gram packs the history into its low bytes, followed by the target byte. A key packs, from most to
least significant, the context order, that many bytes of history and the target byte. Keys never collide
across contexts, and within a context, target bytes that share a bit prefix form a contiguous key range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    log2,
    shiftright,
    size,
)

from tellerlake.sources.scratch import materialize

CONTEXT_ORDERS = (1, 2, 3, 4)
MAX_CONTEXT_ORDER = max(CONTEXT_ORDERS)
REQUEST_SCHEMA = "block long, key long"
_PRIOR = np.float32(0.2)


class ContextCounts(NamedTuple):
    """All sorted `keys` for a set of contexts, with the prefix sums of their counts, starting at 0, in `totals`."""

    keys: np.ndarray
    totals: np.ndarray

    def log_odds(self, keys: np.ndarray, leave_out: bool) -> np.ndarray:
        """Return the log-odds of each key's eight bits, or 0 if unseen. `leave_out` excludes one count of the key."""
        odds = np.empty((len(keys), 8), np.float32)
        low, high = (
            self._total_before(((keys >> 8) + offset) << 8) for offset in (0, 1)
        )
        for bit_index, shift in enumerate(range(7, -1, -1)):
            is_one = (keys >> shift & 1).astype(bool)
            middle = self._total_before((keys >> shift | 1) << shift)
            zeros, ones = middle - low, high - middle
            if leave_out:
                zeros = np.maximum(zeros - ~is_one, 0)
                ones = np.maximum(ones - is_one, 0)
            odds[:, bit_index] = np.log(
                (ones.astype(np.float32) + _PRIOR) / (zeros.astype(np.float32) + _PRIOR)
            )
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return odds

    def requests(self, block_id: int, ngrams: np.ndarray) -> pa.Table:
        """Return lookup requests for the keys of a block's distinct `ngrams` whose contexts are not stored here."""
        keys, _ = _get_context_keys(ngrams)
        start, end = (
            np.searchsorted(self.keys, ((keys >> 8) + offset) << 8) for offset in (0, 1)
        )
        missing_keys = keys[start == end]
        return pa.table(
            {
                "block": np.full(len(missing_keys), block_id, np.int64),
                "key": missing_keys,
            }
        )

    def inputs(
        self, ngrams: np.ndarray, rare_odds: pa.Table | None, leave_out: bool
    ) -> np.ndarray:
        """Return one row per n-gram with eight log-odds per order. `rare_odds` holds the results of `requests`."""
        keys, key_indices = _get_context_keys(ngrams)
        odds = self.log_odds(keys, leave_out)
        if rare_odds is not None:
            for batch in rare_odds.to_batches():
                odds[np.searchsorted(keys, batch["key"].to_numpy())] = (
                    batch["odds"].flatten().to_numpy().reshape(-1, 8)
                )
        return odds.take(key_indices, axis=0).reshape(len(ngrams), -1)

    def _total_before(self, keys: np.ndarray) -> np.ndarray:
        return self.totals[np.searchsorted(self.keys, keys)]


def count_contexts(
    ngram_counts: DataFrame, max_keys: int
) -> tuple[ContextCounts, DataFrame | None]:
    """Return counts for the most frequent contexts, up to `max_keys` keys, and a DataFrame of the rest, if any."""
    history = col("gram").bitwiseAND(256**MAX_CONTEXT_ORDER - 1)
    context_exprs = (
        shiftright(history, 8 * (MAX_CONTEXT_ORDER - order))
        + (order << 8 * MAX_CONTEXT_ORDER)
        for order in CONTEXT_ORDERS
    )
    target_byte = shiftright("gram", 8 * MAX_CONTEXT_ORDER).alias("byte")
    pairs = ngram_counts.select(
        explode(array(*context_exprs)).alias("context"), target_byte, "n"
    )
    pairs = pairs.groupBy("context", "byte").agg(F.sum("n").alias("n"))
    packed_counts = collect_list(col("n") * 256 + col("byte")).alias("followers")
    contexts = materialize(
        pairs.groupBy("context").agg(
            packed_counts, floor(8 * log2(F.sum("n"))).alias("level")
        )
    )

    total_keys, cutoff_level = 0, -1
    for level, n_keys in sorted(
        contexts.groupBy("level").agg(F.sum(size("followers"))).collect(), reverse=True
    ):
        if (total_keys := total_keys + n_keys) > max_keys:
            cutoff_level = level
            break
    is_common = col("level") > cutoff_level
    rare_contexts = (
        contexts.filter(~is_common).drop("level") if cutoff_level >= 0 else None
    )
    return (
        _collect_context_counts(contexts.filter(is_common).drop("level").toArrow()),
        rare_contexts,
    )


def join_rare_contexts(
    requests: DataFrame, rare_contexts: DataFrame, leave_out: bool
) -> DataFrame:
    """Inner join `requests` to `rare_contexts` and add the log-odds of each key's eight bits as `odds`."""

    def compute_log_odds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, unique_indices = np.unique(
                batch["context"].to_numpy(), return_index=True
            )
            odds = _collect_context_counts(
                pa.table(batch.take(unique_indices))
            ).log_odds(batch["key"].to_numpy(), leave_out)
            odds_lists = pa.ListArray.from_arrays(
                np.arange(0, odds.size + 1, 8, dtype=np.int32), odds.ravel()
            )
            yield pa.record_batch(
                [batch["block"], batch["key"], odds_lists], ["block", "key", "odds"]
            )

    # Force a sort-merge join: packed counts are far larger in memory than on disk, so auto-broadcast is unsafe.
    joined = requests.withColumn("context", shiftright("key", 8)).join(
        rare_contexts.hint("merge"), "context"
    )
    return joined.mapInArrow(compute_log_odds, f"{REQUEST_SCHEMA}, odds array<float>")


def _collect_context_counts(contexts: pa.Table) -> ContextCounts:
    count_lists = contexts["followers"].combine_chunks()
    packed_counts = count_lists.flatten().to_numpy()
    keys = (
        np.repeat(
            contexts["context"].to_numpy(), count_lists.value_lengths().to_numpy()
        )
        << 8
        | packed_counts & 255
    )
    sort_order = np.argsort(keys)
    return ContextCounts(
        keys[sort_order], np.append(0, np.cumsum(packed_counts[sort_order] >> 8))
    )


def _get_context_keys(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of `ngrams` and the key index for each n-gram and context order."""
    history = ngrams & 256**MAX_CONTEXT_ORDER - 1
    target_bytes = ngrams >> 8 * MAX_CONTEXT_ORDER
    keys = []
    key_indices = np.empty((len(ngrams), len(CONTEXT_ORDERS)), np.intp)
    for i, order in enumerate(CONTEXT_ORDERS):
        context = (
            history >> 8 * (MAX_CONTEXT_ORDER - order) | order << 8 * MAX_CONTEXT_ORDER
        )
        unique_keys, inverse = np.unique(
            context << 8 | target_bytes, return_inverse=True
        )
        key_indices[:, i] = inverse + sum(map(len, keys))
        keys.append(unique_keys)
    return np.concatenate(keys), key_indices
