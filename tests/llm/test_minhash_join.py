from __future__ import annotations

from itertools import combinations

import pytest

from tellerlake.llm.corpus import read_table
from tellerlake.llm.minhash_join import (
    JoinSettings,
    deduplicate_by_similarity,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import shared_data_dir, collect_sorted_tuples


def reference_clusters(rows):
    tokenized = [split_words(ascii_lower(text)) for _, text, _ in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    degrees = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for row, members, degree in zip(rows, clusters, degrees):
        yield row[0], min({rows[i][0] for i in members} - {None}, default=None), len(
            members
        ), degree


def make_mixed_rows():
    base_words = generate_text(200, "base").split()
    chain_words = generate_text(400, "chain").split()
    edited_texts = [
        " ".join(
            f"e{i}" if pos % 67 == i % 67 and pos < 3 * i else word
            for pos, word in enumerate(base_words)
        )
        for i in range(90)
    ]
    texts = [
        *edited_texts,
        *(" ".join(chain_words[8 * i :][:104]) for i in range(12)),
        *["one copied text"] * 20,
    ]
    texts += ["ONE  copied\ntext", "another short text"]
    return [*odd_rows(), *((500 - i, text, "s") for i, text in enumerate(texts))]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_lsh_banding_meets_target_recall(threshold, recall):
    bands, rows_per_band = JoinSettings(threshold=threshold, recall=recall).banding()
    assert (
        bands * rows_per_band <= 192
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )


def test_clusters_and_degrees_match_reference_across_many_blocks(
    spark, without_broadcasts
):
    rows = make_mixed_rows()
    result = cluster_near_duplicates(
        with_clashing_columns(documents(spark, rows)), JoinSettings(block_texts=16)
    )
    assert sort_rows(collect_sorted_tuples(result)) == sort_rows(
        reference_clusters(rows)
    )


def test_sample_documents_match_reference(spark):
    docs = read_table(spark, shared_data_dir("sf0.01"), "documents")
    expected = reference_clusters(
        collect_sorted_tuples(docs, "doc_id", "text", "source")
    )
    assert sort_rows(collect_sorted_tuples(cluster_near_duplicates(docs))) == sort_rows(
        expected
    )


def test_dedup_keeps_one_row_per_cluster_when_large_groups_are_preclustered(spark):
    rows = make_mixed_rows()
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = deduplicate_by_similarity(docs, JoinSettings(block_texts=8))
    clusters = {
        (cluster_id, size) for _, cluster_id, size, _ in reference_clusters(rows)
    }
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(collect_sorted_tuples(deduplicated_df, "doc_id")) == sort_rows(
        (cluster_id,) for cluster_id, _ in clusters
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    docs = documents(
        spark,
        [
            (1, " ".join(words), "s"),
            (2, " ".join(words[:84]), "s"),
            (3, " ".join(words[21:]), "s"),
        ],
    )
    assert collect_sorted_tuples(find_similar_pairs(docs)) == [(1, 2, 0.8)]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
