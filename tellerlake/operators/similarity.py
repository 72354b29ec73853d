"""Find all texts within a small edit distance of each other, without comparing all pairs.

The shorter text of a pair is split into segments. Each edit affects at most one segment, so all but
`max_distance` of them appear unchanged in the other text, shifted only by preceding edits. Texts are
joined on signatures (hashes of the unchanged segments), and edit distance is computed only for these
candidate pairs. This extends the filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011).

Finer segments give more selective signatures but require more per text. The search therefore starts
coarse, and texts in oversized signature buckets are searched again with twice as many segments.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, combinations, product
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from tellerlake.operators.joins import blocked_join
from tellerlake.sources.scratch import materialize

# Maximum number of texts that can share a signature before they are searched with finer segments instead.
LARGE_BUCKET_THRESHOLD = 200
# Stop refining segments when the number of edited-segment combinations would exceed this.
_MAX_COMBINATIONS = 256

# A probe lists the spans of unchanged segments, each as (first segment, exclusive end segment, shift).
_Probe = tuple[tuple[int, int, int], ...]


def find_similar_texts(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    max_distance: int,
    max_bucket_size: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find the distinct pairs of texts with equal `blocking_keys` and an edit distance of at most `max_distance`.

    Returns the blocking keys, `text`, `other_text` and `distance`. Each pair appears once, and self-pairs
    are included. Distances are measured in code points over the whole text. `max_bucket_size` affects
    only performance: the finest pass uses a blocked join on every signature, regardless of frequency.
    """
    join_keys = [*blocking_keys, "signature"]
    texts = df.select(*blocking_keys, col(text_col).alias("text")).dropna().distinct()
    *coarse_counts, finest_count = _segment_counts(max_distance)
    candidates = []
    for segment_count in coarse_counts:
        shorter, longer = _build_signature_tables(texts, segment_count, max_distance)
        large_buckets = materialize(
            shorter.groupBy(*join_keys).count().filter(col("count") > max_bucket_size)
        )
        candidates.append(
            shorter.join(large_buckets, join_keys, "left_anti").join(
                longer.join(large_buckets, join_keys, "left_anti"), join_keys
            )
        )
        if large_buckets.isEmpty():
            break
        large_bucket_texts = longer.join(large_buckets, join_keys, "left_semi")
        texts = materialize(
            large_bucket_texts.select(
                *blocking_keys, col("other_text").alias("text")
            ).distinct()
        )
    else:
        shorter, longer = _build_signature_tables(texts, finest_count, max_distance)
        candidates.append(blocked_join(shorter, longer, join_keys))
    return _filter_by_edit_distance(
        reduce(DataFrame.unionByName, candidates).drop("signature"), max_distance
    )


def _segment_counts(max_distance: int) -> list[int]:
    """Return the segment count for each pass. The first allows edits in every segment, so it filters only by length."""
    if max_distance == 0:
        return [1]
    counts = [max_distance, max_distance + 2]
    while comb(2 * counts[-1], max_distance) <= _MAX_COMBINATIONS:
        counts.append(2 * counts[-1])
    return counts


def _filter_by_edit_distance(candidates: DataFrame, max_distance: int) -> DataFrame:
    text, other = col("text"), col("other_text")
    is_canonical_order = (length(text) < length(other)) | (
        (length(text) == length(other)) & (text <= other)
    )
    distance = when(text == other, 0).otherwise(levenshtein(text, other, max_distance))
    return (
        candidates.filter(is_canonical_order)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _build_signature_tables(
    texts: DataFrame, segment_count: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Build signatures for each text as the shorter (`text`) and the longer (`other_text`) side of a pair."""
    probes = _generate_probes(segment_count, max_distance)
    unshifted_probes = [
        probe for probe in probes if not any(shift for _, _, shift in probe)
    ]
    return _with_signatures(texts, unshifted_probes, segment_count), _with_signatures(
        texts, probes, segment_count
    ).withColumnRenamed("text", "other_text")


def _generate_probes(segment_count: int, max_distance: int) -> list[_Probe]:
    """Generate a probe for each combination of edited segments and length changes within `max_distance`."""
    all_deltas = product(range(-max_distance, max_distance + 1), repeat=max_distance)
    valid_deltas = [
        deltas
        for deltas in all_deltas
        if sum(deltas) >= 0 and sum(map(abs, deltas)) <= max_distance
    ]
    probes = set()
    for edited_segments, deltas in product(
        combinations(range(segment_count), max_distance), valid_deltas
    ):
        span_starts = [0, *(segment + 1 for segment in edited_segments)]
        *leading_spans, last_span = zip(
            span_starts,
            [*edited_segments, segment_count],
            accumulate(deltas, initial=0),
        )
        # The last span's shift is also the length difference. The shift of any other empty span is irrelevant.
        probes.add(
            (
                *(
                    (start, end, shift if end > start else 0)
                    for start, end, shift in leading_spans
                ),
                last_span,
            )
        )
    return sorted(probes)


def _with_signatures(
    texts: DataFrame, probes: Sequence[_Probe], segment_count: int
) -> DataFrame:
    """Return one row per text and probe, with a `signature` hashed from the probe's spans."""
    exploded = texts.withColumn(
        "probe", explode(from_json(lit(json.dumps(probes)), "array<array<array<int>>>"))
    )
    spans = [col("probe")[index] for index in range(len(probes[0]))]
    shorter_length = length("text") - spans[-1][2]

    def get_segment_offset(segment: Column) -> Column:
        return (shorter_length * segment / segment_count).cast("int")

    def hash_span(span: Column) -> Column:
        start = get_segment_offset(span[0])
        end = get_segment_offset(span[1])
        return xxhash64(span[0], substring("text", start + span[2] + 1, end - start))

    signature = xxhash64(shorter_length, *map(hash_span, spans))
    return exploded.filter(shorter_length >= 0).select(
        *texts.columns, signature.alias("signature")
    )
