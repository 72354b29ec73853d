"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted from contexts of the previous one to four bytes. Each predictor supplies
the bit's log-odds over the training corpus. These inputs are combined in a weighted sum, with weights
selected by bit position, then adjusted by a refinement table indexed by that sum and the byte's preceding
bits. The weights and the table are learned by online gradient descent on the training corpus. During
scoring, each text gets its own copy of the weights, which keeps adapting to the bytes read so far.

ASCII letters are case-insensitive. Every text is terminated by a byte that never occurs in UTF-8, so the
probabilities of all texts sum to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tellerlake.llm import arrays
from tellerlake.llm.context_counts import (
    MAX_CONTEXT_ORDER,
    CONTEXT_ORDERS,
    REQUEST_SCHEMA,
    ContextCounts,
    count_contexts,
    join_rare_contexts,
)
from tellerlake.sources.scratch import materialize

_END_BYTE = 0xFF
# Lookup tables by byte and bit position: the preceding bits prefixed with a 1, and the bit encoded as +1 or -1.
_BIT_TREE_NODES = ((np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)).astype(
    np.int32
)
_BIT_SIGNS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1) * 2 - 1).astype(
    np.float32
)
# Maps each n-gram input to its bit position, so one mixing step for a text is a single matrix multiplication.
_BIT_POSITION_ONE_HOT = np.tile(np.eye(8, dtype=np.float32), (len(CONTEXT_ORDERS), 1))
_REFINEMENT_LEVELS = 32
# Broadcasting 2 ** TABLE_BITS counts takes 64 MB.
TABLE_BITS = 22

_COUNT_BATCH_BYTES = 8 << 20
_BLOCK_BYTES = 2 << 20
_GRAMS_PER_STEP = 1024
_MIN_TRAINING_STEPS = 256
_TRAINING_LEARNING_RATE = 0.05
# Each text's weights are updated every _BYTES_PER_STEP bytes; _LANES texts are scored together to exploit SIMD.
_BYTES_PER_STEP = 128
_LANES = 32
_SCORING_LEARNING_RATE = np.float32(0.0005)


class MixingModel(NamedTuple):
    """A trained model: `weights` per predictor and bit position, `refinement` per node and level, and context counts.

    `keys` and `totals` form the `ContextCounts` of the frequent contexts. The `rare` DataFrame holds the rest, if any.
    """

    keys: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    refinement: np.ndarray
    rare: DataFrame | None

    @property
    def common(self) -> ContextCounts:
        return ContextCounts(self.keys, self.totals)

    def code_lengths(
        self, texts: pa.Array, rare_odds: pa.Table | None = None
    ) -> np.ndarray:
        """Return each text's code length in bits, including its terminator. Texts are scored independently.

        `rare_odds` holds the log-odds for the rare contexts that occur in `texts`.
        """
        if self.rare is not None and rare_odds is None:
            raise ValueError(
                "this model has rare contexts to join; score with map_code_lengths"
            )
        ngrams, ngram_ids, offsets = _index_grams(texts)
        ngram_inputs = self.common.inputs(ngrams, rare_odds, leave_out=False)
        ngram_targets = (ngrams >> 8 * MAX_CONTEXT_ORDER).astype(np.uint8)
        windows = sliding_window_view(ngram_ids, _BYTES_PER_STEP)
        lengths = np.diff(offsets) - MAX_CONTEXT_ORDER
        nats = np.zeros(len(texts))
        longest_first = np.argsort(-lengths, kind="stable")
        for start in range(0, len(texts), _LANES):
            active = longest_first[start : start + _LANES]
            weights = np.tile(
                self.weights.reshape(-1, 1) * _BIT_POSITION_ONE_HOT, (len(active), 1, 1)
            )
            for position in range(0, lengths[active[0]], _BYTES_PER_STEP):
                if lengths[active[-1]] <= position:
                    active = active[lengths[active] > position]
                    weights = weights[: len(active)]
                step_ids = windows[offsets[active] + position].astype(np.intp)
                target_bytes = ngram_targets.take(step_ids, mode="wrap").astype(np.intp)
                inputs = ngram_inputs.take(step_ids, axis=0, mode="wrap")
                signs = _BIT_SIGNS.take(target_bytes, axis=0, mode="wrap")
                logits = inputs @ weights
                logits += self.refinement.take(
                    _get_refinement_indices(target_bytes, logits), mode="wrap"
                )
                odds_against = _odds_against(logits, signs)
                if lengths[active[-1]] < position + _BYTES_PER_STEP:
                    odds_against[
                        np.arange(position, position + _BYTES_PER_STEP)
                        >= lengths[active, None]
                    ] = 0
                inverse_probability = odds_against + 1
                # Take one logarithm per 16 bits. The odds are clipped, so their product cannot overflow a float64.
                products = inverse_probability.reshape(len(active), 16, -1).prod(
                    axis=1, dtype=np.float64
                )
                nats[active] += np.log(products).sum(axis=1)
                errors = signs * odds_against / inverse_probability
                weights += (
                    inputs.mT
                    @ errors
                    * (_SCORING_LEARNING_RATE * _BIT_POSITION_ONE_HOT)
                )
        return nats / np.log(2)


def fit_mixing_model(texts: DataFrame, table_bits: int = TABLE_BITS) -> MixingModel:
    """Fit the model on every byte of the non-null `text` column.

    Counts are exact for every context. Up to `2 ** table_bits` counts, from the most frequent contexts,
    are broadcast and the rest are looked up with a join. This split does not affect the result.

    The predictors depend only on the current byte and the previous four, so the corpus is first
    aggregated into n-gram counts. Each task trains the mixer on one shard of the n-grams, and the
    resulting parameters are averaged, weighted by the number of bytes each shard represents.
    """
    partial_counts = texts.select("text").mapInArrow(_count_grams, "gram long, n long")
    ngram_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    num_ngrams = ngram_counts.count()
    common_counts, rare_contexts = count_contexts(ngram_counts, 1 << table_bits)
    # Hash into shards of roughly fixed size, independent of the session's partitioning, for reproducible training.
    shard_id = pmod(
        xxhash64("gram"), lit(1 + num_ngrams // (_GRAMS_PER_STEP * _MIN_TRAINING_STEPS))
    )
    shards = ngram_counts.withColumn("block", shard_id).groupBy("block")
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(tuple(common_counts))

    def build_requests(shard: pa.Table) -> pa.Table:
        return ContextCounts(*broadcast_counts.value).requests(
            shard["block"][0].as_py(), shard["gram"].to_numpy()
        )

    def train_shard(shard: pa.Table, rare_odds: pa.Table | None) -> pa.Table:
        return _train_mixer(shard, ContextCounts(*broadcast_counts.value), rare_odds)

    schema = "at int, value double, n long"
    if rare_contexts is None:
        shard_parameters = shards.applyInArrow(
            lambda shard: train_shard(shard, None), schema
        )
    else:
        rare_odds_df = join_rare_contexts(
            shards.applyInArrow(build_requests, REQUEST_SCHEMA),
            rare_contexts,
            leave_out=True,
        )
        shard_parameters = shards.cogroup(rare_odds_df.groupBy("block")).applyInArrow(
            train_shard, schema
        )
    means = (
        shard_parameters.groupBy("at")
        .agg((F.sum(col("value") * col("n")) / F.sum("n")).alias("value"))
        .toArrow()
    )
    broadcast_counts.unpersist()
    parameters = _initial_parameters()
    parameters[means["at"].to_numpy()] = means["value"].to_numpy()
    return MixingModel(*common_counts, *_unpack_parameters(parameters), rare_contexts)


def map_code_lengths(
    model: MixingModel,
    texts: DataFrame,
    build_output: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Score the non-null `text` column, calling `build_output(batch, code_lengths)` to produce rows of `schema`.

    If the model has rare contexts, the texts are materialized in blocks of bounded size, and each block is
    joined to the log-odds it needs. Lookup keys are deduplicated within each block.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        tuple(model._replace(rare=None))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _BLOCK_BYTES):
            yield build_output(
                batch, MixingModel(*broadcast_model.value).code_lengths(batch["text"])
            )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in pc.unique(batch["block"]):
                ngrams, _, _ = _index_grams(
                    batch["text"].filter(pc.equal(batch["block"], block_id))
                )
                yield from MixingModel(*broadcast_model.value).common.requests(
                    block_id.as_py(), ngrams
                ).to_batches()

    def score_block(block: pa.Table, rare_odds: pa.Table) -> pa.Table:
        batch = pa.concat_batches(block.drop_columns("block").to_batches())
        return pa.table(
            build_output(
                batch,
                MixingModel(*broadcast_model.value).code_lengths(
                    batch["text"], rare_odds
                ),
            )
        )

    if model.rare is None:
        return texts.mapInArrow(score_batches, schema)
    blocks = materialize(
        texts.mapInArrow(_assign_block_ids, f"{texts.schema.toDDL()}, block long")
    )
    rare_odds_df = join_rare_contexts(
        blocks.select("block", "text").mapInArrow(build_requests, REQUEST_SCHEMA),
        model.rare,
        leave_out=False,
    )
    return (
        blocks.groupBy("block")
        .cogroup(rare_odds_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _assign_block_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        arrays.split_batches(batches, "text", _BLOCK_BYTES), first_block_id
    ):
        yield batch.append_column(
            "block", pa.array(np.full(len(batch), block_id, np.int64))
        )


def _index_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the framed texts, the n-gram index at each position, and the frame offsets."""
    data, offsets = _frame_texts(texts)
    encoded = pc.dictionary_encode(
        sliding_window_view(data, 8).view("<i8")[:, 0]
        & (256 ** (MAX_CONTEXT_ORDER + 1) - 1)
    )
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", _COUNT_BATCH_BYTES):
        data, offsets = _frame_texts(batch["text"])
        ngrams = sliding_window_view(data, 8).view("<i8")[: offsets[-1], 0] & (
            256 ** (MAX_CONTEXT_ORDER + 1) - 1
        )
        # Exclude n-grams whose target byte is the padding before the next text.
        ngrams[(offsets[1:, None] - np.arange(1, MAX_CONTEXT_ORDER + 1)).ravel()] = -1
        ngrams.sort()
        ngrams = ngrams[MAX_CONTEXT_ORDER * len(batch) :]
        bounds = np.flatnonzero(
            np.concatenate(([True], ngrams[1:] != ngrams[:-1], [True]))
        )
        yield pa.record_batch([ngrams[bounds[:-1]], np.diff(bounds)], ["gram", "n"])


def _train_mixer(
    shard: pa.Table, common_counts: ContextCounts, rare_odds: pa.Table | None
) -> pa.Table:
    """Train the mixer on one shard with AdaGrad. Small shards are trained for multiple epochs."""
    parameters = _initial_parameters()
    weights, refinement = _unpack_parameters(parameters)
    ngrams = shard["gram"].to_numpy()
    counts = shard["n"].to_numpy()
    squared_gradient_sum = np.ones(len(parameters))
    minibatches = _make_minibatches(ngrams)
    mean_count = counts.mean()
    # Use leave-one-out counts so the mixer does not overfit to contexts seen only once.
    ngram_inputs = common_counts.inputs(ngrams, rare_odds, leave_out=True).reshape(
        len(ngrams), *weights.shape
    )
    for batch_indices in minibatches * max(_MIN_TRAINING_STEPS // len(minibatches), 1):
        target_bytes = ngrams[batch_indices] >> 8 * MAX_CONTEXT_ORDER
        inputs = ngram_inputs[batch_indices]
        signs = _BIT_SIGNS[target_bytes]
        logits = (weights * inputs).sum(axis=1)
        refinement_indices = _get_refinement_indices(target_bytes, logits)
        odds_against = _odds_against(logits + refinement[refinement_indices], signs)
        errors = (
            signs
            * odds_against
            / (odds_against + 1)
            * (counts[batch_indices, None] / mean_count).astype(np.float32)
        )
        weight_gradient = (inputs * errors[:, None]).sum(axis=0)
        gradient = np.append(
            weight_gradient,
            np.bincount(refinement_indices.ravel(), errors.ravel(), len(refinement)),
        )
        squared_gradient_sum += gradient**2
        parameters += _TRAINING_LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    parameter_indices = np.arange(len(parameters), dtype=np.int32)
    return pa.table(
        {
            "at": parameter_indices,
            "value": parameters.astype(float),
            "n": np.full(len(parameter_indices), counts.sum()),
        }
    )


def _make_minibatches(ngrams: np.ndarray) -> list[np.ndarray]:
    """Split the n-gram indices into minibatches, shuffled by hash so that batching is independent of input order."""
    return np.array_split(
        np.argsort(arrays.mix_hashes(ngrams.view(np.uint64))),
        -(-len(ngrams) // _GRAMS_PER_STEP),
    )


def _frame_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each with leading context padding and a terminator. Return the bytes and frame offsets."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    padding = np.full(len(offsets), MAX_CONTEXT_ORDER + 1)
    padding[0], padding[-1] = MAX_CONTEXT_ORDER, 1 + _BYTES_PER_STEP + 8
    return np.insert(data, np.repeat(offsets, padding), _END_BYTE), offsets + (
        MAX_CONTEXT_ORDER + 1
    ) * np.arange(len(offsets))


def _get_refinement_indices(target_bytes: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return each bit's index into the refinement table, based on its quantized logit and bit-tree node."""
    level = 2 * logits
    level += _REFINEMENT_LEVELS / 2
    indices = level.clip(0, _REFINEMENT_LEVELS - 1, out=level).astype(np.int32)
    indices <<= 8
    indices += _BIT_TREE_NODES.take(target_bytes, axis=0, mode="wrap")
    return indices


def _odds_against(logits: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the odds against each observed bit, clipped to keep them finite."""
    odds = signs * logits
    return np.exp(np.negative(odds, out=odds).clip(-30, 30, out=odds), out=odds)


def _initial_parameters() -> np.ndarray:
    return np.append(
        np.full(8 * len(CONTEXT_ORDERS), 1 / len(CONTEXT_ORDERS)),
        np.zeros(256 * _REFINEMENT_LEVELS),
    ).astype(np.float32)


def _unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        parameters[: 8 * len(CONTEXT_ORDERS)].reshape(len(CONTEXT_ORDERS), 8),
        parameters[8 * len(CONTEXT_ORDERS) :],
    )
