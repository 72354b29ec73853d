from __future__ import annotations

import random
from itertools import combinations_with_replacement

import pytest

from tellerlake.operators.similarity import find_similar_texts
from tests.support import create_df, collect_sorted_tuples


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "𝔸"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 2), (1, 6), (2, 0), (2, 2), (2, 200), (3, 1)]
)
def test_similar_pairs_match_brute_force_comparison(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    base_texts = ["".join(rng.choices("abcdé𝔸", k=length)) for length in range(20)]
    texts = sorted(
        {add_typos(base_text, rng) for base_text in base_texts for _ in range(12)}
    )
    distances = (
        (*pair, edit_distance(*pair))
        for pair in combinations_with_replacement(texts, 2)
    )
    expected = [row for row in distances if row[2] <= max_distance]

    df = create_df(spark, "block int, name string", [(1, text) for text in texts * 2])
    actual = collect_sorted_tuples(
        find_similar_texts(df, ["block"], "name", max_distance, crowd)
    )
    assert (
        sorted((*sorted(pair), distance) for _, *pair, distance in actual) == expected
    )


def test_long_texts_are_compared_in_full_and_only_within_their_block(spark):
    base_text = "ab" * 2000
    rows = [
        (1, base_text),
        (1, base_text + "xy"),
        (1, base_text[:-3] + "zzz"),
        (2, base_text + "x"),
    ]
    matches_df = find_similar_texts(
        create_df(spark, "block int, name string", rows), ["block"], "name", 2
    )
    assert collect_sorted_tuples(matches_df.filter("distance > 0")) == [
        (1, base_text, base_text + "xy", 2)
    ]
