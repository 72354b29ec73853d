from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm.corpus import read_table
from tellerlake.llm.substring_dedup import (
    _find_repeated_runs,
    remove_duplicate_substrings,
)
from tellerlake.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    records,
    with_clashing_columns,
)
from tests.support import create_df, shared_data_dir, collect_sorted_tuples


def reference_dedup(rows, length):
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": removed_spans,
            "kept": retained_bytes,
        }


def assert_matches_reference(spark, rows, length=200, **options):
    result = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows)), length, **options
    )
    assert sort_rows(records(result)) == sort_rows(reference_dedup(rows, length))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
def test_suffix_arrays_match_naive_sort_per_text(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        start + i
        for text, start in zip(texts, offsets)
        for i in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_handles_boundaries_overlaps_and_edge_case_rows(spark, without_broadcasts):
    exact, short, split = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    texts = [
        f"A{exact}B",
        f"C{exact}D",
        f"A{short[1:]}B",
        f"C{short[1:]}D",
        split[:90],
        split[90:],
        split,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "ab" * 5000,
        f"é{exact[::-1]}é",
        f"©{exact[::-1]}è",
        exact + exact[::-1],
    ]
    texts += [f"{generate_text(80, 'twice')} between {generate_text(80, 'twice')}"]
    assert_matches_reference(
        spark, [*odd_rows(), *((i, text, "s") for i, text in enumerate(texts))]
    )


def test_splitting_skewed_buckets_preserves_all_matches(spark):
    passage = generate_text(45, "passage")
    rows = [
        (i, generate_text(30, i) + passage[i % 40 :] + generate_text(30, -i), "s")
        for i in range(300)
    ]
    assert_matches_reference(spark, rows, max_bucket_segments=3)


@pytest.mark.parametrize("length", [1, 14])
def test_short_windows_with_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 90))), "s") for i in range(80)
    ]
    assert_matches_reference(spark, [*rows, (99, "xyz", "s")], length)


def test_sample_documents_match_reference(spark):
    docs = read_table(spark, shared_data_dir("sf0.001"), "documents")
    assert_matches_reference(
        spark, collect_sorted_tuples(docs, "doc_id", "text", "source")
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_runs_report_each_position_once_with_exact_and_near_duplicates(spark):
    passage = generate_text(120, "passage").encode()
    near_duplicates = [
        passage[:pos] + b"#" + passage[pos + 1 :] for pos in range(0, len(passage), 40)
    ]
    rows = [
        (i, bytes([i]), text) for i, text in enumerate([passage] * 20 + near_duplicates)
    ]
    runs = _find_repeated_runs(
        create_df(spark, "route long, owner binary, bytes binary", rows), 200, 120, 48
    )
    position_counts = Counter(
        (doc_key, pos)
        for doc_key, first, last in collect_sorted_tuples(runs)
        for pos in range(first, last + 1)
    )
    assert set(position_counts.values()) == {1}
    assert all(
        (bytes([i]), pos) in position_counts
        for i in range(20)
        for pos in range(len(passage) - 199)
    )
