"""Score texts with a context-mixing language model of the corpus and an add-one smoothed unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tellerlake.llm import arrays, corpus
from tellerlake.llm.context_mixing import TABLE_BITS, fit_mixing_model, map_code_lengths
from tellerlake.sources.scratch import materialize

_COUNT_BATCH_BYTES = 32 << 20
_MAX_COMMON_WORD_BYTES = 32


def score_texts(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = TABLE_BITS,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Score each row of `docs` with two models trained on all rows that are not `held_out`.

    `score` is the log10 probability of the text under the mixing model, and `bits_per_byte` is its code
    length per byte, counting the end-of-sequence (EOS) token as one byte. `base_score` is the log10
    probability of its `n_tokens` tokens (words plus EOS) under the add-one unigram model, `n_known` is how
    many of them were seen in training, and `train_tokens` is the size of the training data. Both models
    ignore ASCII case. Up to `max_broadcast_words` word counts and `2 ** table_bits` context counts are
    broadcast and the rest are joined; these limits do not affect the result.

    A null or empty text is scored as EOS alone, and long texts are not truncated. A null `held_out` is
    treated as false. Duplicate rows each count in training and get the same scores, regardless of id.
    Other columns are ignored. Without training rows, `base_score` is 0 and a byte costs about eight bits.
    Empty input returns an empty result.
    """
    texts = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        corpus.or_empty("text").alias("text"),
    )
    train_texts = texts.filter("NOT held_out").select("text")
    partial_counts = train_texts.mapInArrow(_count_words, "word string, n long")
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, n_distinct = vocabulary.agg(
        coalesce(F.sum("n"), lit(0)), F.count("*")
    ).first()
    n_eos = train_texts.count()
    train_tokens = n_words + n_eos
    distinct_tokens = n_distinct + (n_eos > 0)

    model = fit_mixing_model(train_texts, table_bits)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _get_most_frequent_words(vocabulary, max_broadcast_words)
    )

    def compute_batch_stats(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
        columns = {name: batch[name] for name in ("doc_id", "held_out")}
        columns |= {"n_bytes": pc.binary_length(batch["text"]), "bits": bits}
        return pa.record_batch(
            columns | _look_up_words(batch["text"], broadcast_vocab.value)
        )

    schema = texts.drop("text").schema.toDDL() + (
        ", n_bytes int, bits double, n_words long, n_common long, common_logs double, rare array<string>"
    )
    doc_stats = map_code_lengths(model, texts, compute_batch_stats, schema)
    scored = materialize(doc_stats.withColumn("row", monotonically_increasing_id()))
    rare_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs")
    )

    n_tokens = col("n_words") + 1
    log_numerator = (
        col("common_logs") + coalesce("rare_logs", lit(0.0)) + math.log10(n_eos + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_common") + coalesce("n_rare", lit(0)) + int(n_eos > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_numerator - n_tokens * math.log10(train_tokens + distinct_tokens + 1)
        ).alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` frequent short words. The cutoff uses a small histogram to avoid sorting the vocabulary."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    frequency_bin = floor(8 * log2("n"))
    cumulative_count, cutoff_bin = 0, -1
    for bin_index, count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) > limit:
            cutoff_bin = bin_index
            break
    return short_words.filter(frequency_bin > cutoff_bin).toArrow().combine_chunks()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in `texts` and the row index of each word."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        token_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", _COUNT_BATCH_BYTES):
        word_chunks = [
            _tokenize(chunk["text"])[0]
            for chunk in arrays.split_batches([batch], "text", 1 << 20)
        ]
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(word_chunks)).flatten(), ["word", "n"]
        )


def _look_up_words(
    texts: pa.Array, common_vocab: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's word count, the count and summed log frequency of its common words, and its other words."""
    words, row_indices = _tokenize(texts)
    # Build the hash table from the batch, which has far fewer distinct words than `common_vocab`.
    encoded = words.dictionary_encode()
    vocab_to_batch = (
        pc.index_in(common_vocab["word"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    batch_to_vocab = np.full(len(encoded.dictionary), -1)
    batch_to_vocab[vocab_to_batch[vocab_to_batch >= 0]] = np.flatnonzero(
        vocab_to_batch >= 0
    )
    vocab_indices = batch_to_vocab[encoded.indices.to_numpy()]
    is_common = vocab_indices >= 0
    n_words, n_common = (
        np.bincount(indices, minlength=len(texts))
        for indices in (row_indices, row_indices[is_common])
    )
    log_counts = np.log10(common_vocab["n"].to_numpy() + 1.0)[vocab_indices[is_common]]
    rare_offsets = np.append(0, np.cumsum(n_words - n_common)).astype(np.int32)
    return {
        "n_words": n_words,
        "n_common": n_common,
        "common_logs": np.bincount(
            row_indices[is_common], log_counts, len(texts)
        ).astype(float),
        "rare": pa.ListArray.from_arrays(rare_offsets, words.filter(~is_common)),
    }
