from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tellerlake.llm import corpus, winnowing
from tellerlake.llm.winnowing import drop_contaminated, find_overlaps
from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    records,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_matches(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for pos in range(max(len(words) - 9, 1)):
                ngram_index[words[pos : pos + 10]].add(
                    "" if item_id is None else str(item_id)
                )
    for doc_id, text, _ in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in range(1, 11):
            for pos in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[pos : pos + length]):
                    hit_positions.update(range(pos, pos + length))
                    item_ids |= matched_ids
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "hit_words": sorted(hit_positions),
            "item_ids": sorted(item_ids),
        }


@pytest.mark.parametrize("lengths", [range(10, 30), [2, 4, 7, 8, 9, 10, 25]])
def test_tiny_vocabulary_with_many_tied_hashes(spark, lengths):
    rng = random.Random(len(lengths))
    items = [
        (i, " ".join(rng.choices("abc"[: 2 + (n < 10)], k=n)))
        for i, n in enumerate(lengths)
    ]
    rows = [
        (i, " ".join(rng.choices("aAbBc", [9, 9, 9, 9, 1], k=i)), "s")
        for i in range(120)
    ]
    result = records(
        find_overlaps(documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items))
    )
    assert any(row["hit_words"] for row in result)
    assert sort_rows(result) == sort_rows(reference_matches(rows, items))


def test_finds_matches_across_chunk_boundaries_with_saturated_prefilter(
    spark, monkeypatch
):
    monkeypatch.setattr(winnowing, "_PIECE_WORDS", 16)
    monkeypatch.setattr(corpus, "SIEVE_CELLS", 1)
    items = [(n, generate_text(n, "item")[::-1]) for n in (3, 7, 10, 40, 900)]
    rows = [
        (i, f"{generate_text(i, i)} {text} {generate_text(i % 3, 'end')}", "s")
        for i in range(34)
        for _, text in items[:4]
    ]
    result = records(
        find_overlaps(documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items))
    )
    assert all(row["hit_words"] for row in result)
    assert sort_rows(result) == sort_rows(reference_matches(rows, items))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, without_broadcasts):
    suffix = " ".join(generate_text(30_000, "long").split()[-10:])
    question = generate_text(30, "question").split()
    items = [
        (1, None),
        (2, "?!"),
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (None, generate_text(60, "repeated")),
    ]
    items += [(3, " ".join(question)), (4, "ünï cödé"), (5, "kK"), (6, "kk")]
    rows = [
        *odd_rows(),
        (1, "; ".join(question[5:15]), "s"),
        (2, " ".join(question[5:14]), "s"),
    ]
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)),
    )
    expected = list(reference_matches(rows, items))
    assert sort_rows(records(find_overlaps(docs, benchmark))) == sort_rows(expected)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    uncontaminated_rows = [
        row for row, overlap in zip(rows, expected) if not overlap["hit_words"]
    ]
    assert sort_rows(
        collect_sorted_tuples(clean_df, "doc_id", "text", "source")
    ) == sort_rows(uncontaminated_rows)


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        find_overlaps(
            documents(spark, [(1, "a b", "s")]), create_df(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(1, 2, [], [])]
    assert (
        find_overlaps(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
