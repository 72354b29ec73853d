from __future__ import annotations

import pytest
from pyspark.sql.functions import col, xxhash64

from tellerlake.llm import corpus
from tests.llm.support import documents, sort_rows, odd_rows, with_clashing_columns
from tests.support import create_df, planning_for_large_tables, collect_sorted_tuples

LIMITS_BY_STRATEGY = {
    "broadcast": {},
    "sieve": {"MAX_BROADCAST_BYTES": -1},
    "crowded sieve": {"MAX_BROADCAST_BYTES": -1, "SIEVE_CELLS": 7},
    "shuffle": {"MAX_BROADCAST_BYTES": -1, "SIEVE_CELLS": 1},
}


@pytest.mark.parametrize("plan", LIMITS_BY_STRATEGY)
def test_semi_and_anti_join_results_match_across_strategies(spark, monkeypatch, plan):
    for name, value in LIMITS_BY_STRATEGY[plan].items():
        monkeypatch.setattr(corpus, name, value)
    rows = [*odd_rows(), *((i, f"text {i % 300}", "s") for i in range(600))]
    matching_keys = {"", *(f"text {i}" for i in range(0, 300, 3))}
    keys = create_df(
        spark,
        "text string",
        [(text,) for text in [*matching_keys, "text 0", "absent", None]],
    )
    docs = with_clashing_columns(documents(spark, rows))
    with planning_for_large_tables(spark):
        for key_filter, should_match in (
            (corpus.with_keys, True),
            (corpus.without_keys, False),
        ):
            filtered_df = key_filter(docs, docs["text"], keys)
            assert filtered_df.columns == docs.columns
            expected = [
                row for row in rows if (row[1] in matching_keys) == should_match
            ]
            assert sort_rows(
                collect_sorted_tuples(filtered_df, "doc_id", "text", "source")
            ) == sort_rows(expected)
        assert corpus.without_keys(docs, docs["text"], keys.limit(0)).count() == len(
            rows
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "SIEVE_CELLS", 1000)
    flagged_df = corpus.with_bloom_match(
        spark.range(104_000), spark.range(4000), xxhash64("id")
    )
    match_counts = dict(
        collect_sorted_tuples(
            flagged_df.filter("may_match").groupBy(col("id") < 4000).count()
        )
    )
    assert match_counts[True] == 4000 and match_counts[False] < 2000


def test_bloom_filter_matches_keys_of_different_integer_type(spark, without_broadcasts):
    unmatched_df = corpus.without_keys(
        spark.range(3), col("id"), create_df(spark, "id int", [(1,)])
    )
    assert collect_sorted_tuples(unmatched_df) == [(0,), (2,)]
