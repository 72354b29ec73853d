from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tellerlake.llm import context_mixing
from tellerlake.llm.lm_scoring import score_texts
from tests.llm.support import (
    ascii_lower,
    documents,
    odd_rows,
    generate_text,
    records,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

TRAINING_ROWS = [(i, generate_text(300, i), "s") for i in range(1, 150)]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.fit_mixing_model(
        documents(spark, TRAINING_ROWS), table_bits=20
    )


def count_bits(rows):
    """Count occurrences of each bit, keyed by its context and the preceding bits of its byte."""
    counts = Counter()
    for _, text, _ in rows:
        data = b"\xff" * 4 + ascii_lower(text).encode() + b"\xff"
        for pos in range(4, len(data)):
            for order in context_mixing.CONTEXT_ORDERS:
                counts.update(
                    (data[pos - order : pos], (256 + data[pos]) >> shift)
                    for shift in range(8)
                )
    return counts


def reference_score(model, counts, text):
    """Return the code length of `text` using a bit-by-bit reference implementation of the model."""
    history, weights, total_bits = b"\xff" * 4, model.weights.astype(float), 0.0
    gradient = np.zeros_like(weights)
    for byte_count, byte in enumerate(ascii_lower(text).encode() + b"\xff", start=1):
        contexts, node = [
            history[-order:] for order in context_mixing.CONTEXT_ORDERS
        ], 1
        for bit_index in range(8):
            bit = byte >> (7 - bit_index) & 1
            inputs = np.log(
                [
                    (counts[ctx, 2 * node + 1] + 0.2) / (counts[ctx, 2 * node] + 0.2)
                    for ctx in contexts
                ]
            )
            logit = weights[:, bit_index] @ inputs
            p_one = 1 / (
                1
                + math.exp(
                    -logit
                    - model.refinement[
                        int(min(max(2 * logit + 16, 0), 31)) * 256 + node
                    ]
                )
            )
            total_bits -= math.log2(p_one if bit else 1 - p_one)
            gradient[:, bit_index] += (bit - p_one) * inputs
            node = 2 * node + bit
        if byte_count % context_mixing._BYTES_PER_STEP == 0:
            weights, gradient = (
                weights + context_mixing._SCORING_LEARNING_RATE * gradient,
                np.zeros_like(weights),
            )
        history += bytes([byte])
    return total_bits


def test_vectorized_scoring_matches_reference(model):
    texts = [
        "",
        "A",
        "😀" * 40,
        *(generate_text(length, "test") for length in range(1, 120, 3)),
    ]
    counts = count_bits(TRAINING_ROWS)
    expected = [reference_score(model, counts, text) for text in texts]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_contexts_outside_broadcast_table_use_exact_counts(spark):
    rng = random.Random(2)
    # Synthetic noise mixing several Unicode scripts.
    noise = [
        (i, "".join(rng.choices("abcdef0123456789 жщяλξ漢字😀", k=150)), "s")
        for i in range(30)
    ]
    rows = [
        *TRAINING_ROWS[:8],
        *noise,
        noise[9],
        (0, "", "s"),
        (1, "quite unseen", "s"),
    ]
    train_rows = [row for row in rows if row[0] >= 5]

    def collect_scores(table_bits):
        return collect_sorted_tuples(
            score_texts(documents(spark, rows), col("doc_id") < 5, table_bits),
            "doc_id",
            "score",
        )

    broadcast_scores = collect_scores(20)
    assert (
        collect_scores(10) == broadcast_scores and collect_scores(0) == broadcast_scores
    )
    full_model = context_mixing.fit_mixing_model(documents(spark, train_rows))
    counts = count_bits(train_rows)
    expected = sorted(
        (i, -math.log10(2) * reference_score(full_model, counts, text))
        for i, text, _ in rows
    )
    assert np.array(sorted(broadcast_scores)) == pytest.approx(
        np.array(expected), rel=1e-3
    )


def test_broadcast_table_is_bounded_and_partial_model_rejects_direct_scoring(spark):
    fitted = context_mixing.fit_mixing_model(
        documents(spark, TRAINING_ROWS[:20]), table_bits=10
    )
    assert 0 < len(fitted.keys) <= 1 << 10
    with pytest.raises(ValueError, match="rare contexts"):
        fitted.code_lengths(pa.array(["a"]))


def test_held_out_text_has_shorter_code_length_than_deflate_and_noise(model):
    text = generate_text(3000, "held out")
    # Shuffle the text to get noise with the same character distribution.
    noise = "".join(random.Random(0).sample(text, len(text)))
    text_bits, noise_bits = model.code_lengths(pa.array([text, noise]))
    assert (
        text_bits < 0.75 * 8 * len(zlib.compress(text.encode(), 9))
        and noise_bits > 1.5 * text_bits
    )


def test_random_text_code_length_is_close_to_entropy(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcd", k=5000)) for _ in range(21)]
    fitted = context_mixing.fit_mixing_model(
        documents(spark, [(0, text, "s") for text in texts[1:]]), 20
    )
    assert 1.99 < fitted.code_lengths(pa.array(texts[:1]))[0] / 5000 < 2.05


def test_context_table_grows_with_corpus_size(spark):
    small, large = (
        context_mixing.fit_mixing_model(documents(spark, TRAINING_ROWS[:count]))
        for count in (1, 60)
    )
    assert len(large.keys) > 4 * len(small.keys)


@pytest.mark.parametrize("common_words", [0, 300])
def test_unigram_baseline_matches_brute_force(spark, common_words, without_broadcasts):
    rows = [
        *TRAINING_ROWS[:30],
        *odd_rows(),
        (-1, "BA Ke unseen " + "x" * 100, "s"),
        (50, "x" * 100, "s"),
    ]
    result = score_texts(
        with_clashing_columns(documents(spark, rows)),
        col("doc_id") < 5,
        16,
        common_words,
    )

    tokenized = [
        (i, i is not None and i < 5, [*split_words(ascii_lower(text)), ""])
        for i, text, _ in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (i, held_out, len(tokens), sum(token in counts for token in tokens), total)
        + (
            round(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                ),
                4,
            ),
        )
        for i, held_out, tokens in tokenized
    ]
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("base_score", 4),
    )
    assert Counter(collect_sorted_tuples(result, *columns)) == Counter(expected)
    assert all(-math.inf < row["score"] < 0 for row in records(result))


def test_scores_are_independent_of_held_out_rows_and_partitioning(spark):
    def collect_scores(rows, num_partitions):
        result = score_texts(
            documents(spark, rows).repartition(num_partitions), col("doc_id") < 5, 16
        )
        return collect_sorted_tuples(result.filter("doc_id > 0"), "doc_id", "score")

    assert collect_scores(TRAINING_ROWS[:20], 1) == collect_scores(
        [*TRAINING_ROWS[:20], (0, "held out " * 500, "s")], 3
    )


def test_empty_training_set(spark):
    (row,) = records(score_texts(documents(spark, [(1, "a b", "s")]), lit(True), 16))
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["bits_per_byte"] == pytest.approx(8)
    assert score_texts(documents(spark, []), lit(False), 16).count() == 0
