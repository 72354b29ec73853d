from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tellerlake.llm.curriculum import (
    schedule_inverse_cdf,
    assign_training_positions,
    assign_round_robin_schedules,
    sort_for_training,
)
from tests.llm.support import (
    documents,
    odd_rows,
    generate_text,
    records,
    split_words,
    with_clashing_columns,
)
from tests.support import create_df, physical_plan, collect_sorted_tuples

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def capped_shares(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        remaining_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                3 * size
                if s in capped
                else remaining_budget * weights[s] / remaining_weight
            )
            for s, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_sampled_word_counts_match_capped_targets(spark, without_broadcasts):
    doc_counts = {"Z": 300, "a": 2, "c": 150, "d": 70, "😀": 200, "～": 1}
    rows = [
        (1000 * source_idx + i, generate_text(20 + i % 9, i), s)
        for source_idx, (s, n) in enumerate(doc_counts.items())
        for i in range(n)
    ]
    rows += [*odd_rows(), (8000, "", "wordless")]
    docs = with_clashing_columns(documents(spark, rows))
    positions_df = assign_training_positions(docs, assign_round_robin_schedules(docs))
    assert "Python" not in physical_plan(positions_df)
    result = records(positions_df)

    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in result:
        assert row["size"] == len(split_words(row["text"])) and len(
            row["positions"]
        ) <= (3 if row["size"] else 0)
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["size"] * len(row["positions"])
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = capped_shares(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    assert len(result) == len(rows) and {row["lane"] for row in result} == {"extra"}
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    assert all(row["source_size"] == sizes[row["source"]] for row in result)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_source_mix_follows_schedules_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (i, generate_text(10, i), ("early", "late", "unlisted")[i % 3])
            for i in range(1500)
        ],
    )
    schedules = create_df(
        spark, SCHEDULES_SCHEMA, [("early", [1.0, 0.0]), ("late", [0.0, 1.0])]
    )
    ordered = records(sort_for_training(assign_training_positions(docs, schedules)))
    late_shares = (
        np.array([row["source"] == "late" for row in ordered])
        .reshape(5, -1)
        .mean(axis=1)
    )
    assert late_shares == pytest.approx([0.1, 0.3, 0.5, 0.7, 0.9], abs=0.01)
    assert {row["source"] for row in ordered} == {"early", "late"}

    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert (
            records(
                sort_for_training(
                    assign_training_positions(docs.repartition(5), schedules)
                )
            )
            == ordered
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_inverse_cdf_matches_numerical_integration(spark):
    schedule = [0.0, 0.0, 2.0, 2.0, 0.5, 3.0, 0.0]
    probabilities = np.linspace(0.01, 1, 40)
    df = create_df(
        spark,
        "schedule array<double>, share double",
        [(schedule, p) for p in probabilities],
    )
    positions = [
        position
        for (position,) in collect_sorted_tuples(
            df.select(schedule_inverse_cdf(col("schedule"), col("share")))
        )
    ]
    grid = np.linspace(0, 1, 100_001)
    cumulative_weights = np.cumsum(
        np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
    )
    assert np.interp(
        positions, grid, cumulative_weights / cumulative_weights[-1]
    ) == pytest.approx(probabilities, abs=1e-3)


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="none negative"):
        assign_training_positions(
            documents(spark, [(1, "a b", "s")]),
            create_df(spark, SCHEDULES_SCHEMA, [("s", [1.0, -1.0])]),
        )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        sort_for_training(
            assign_training_positions(empty_df, assign_round_robin_schedules(empty_df))
        ).count()
        == 0
    )
