"""Remove duplicate substrings across a corpus using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so sliding windows are bucketed by content.
A window's bucket is its minimizer: the minimum hash of the shorter substrings (anchors) it contains.
Equal windows always share a bucket. Adjacent windows usually do, so they are shuffled together as a
segment. Segments with no possible match in their bucket are skipped, and identical segments are
deduplicated. A suffix array over each bucket's distinct segments makes equal windows adjacent.
Oversized buckets are repartitioned with longer anchors, up to the full window, so none is truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from tellerlake.llm import arrays, corpus
from tellerlake.llm.suffix_array import build_suffix_arrays
from tellerlake.sources.scratch import materialize

_SEGMENT_SCHEMA = (
    "owner binary, start int, bucket long, is_periodic boolean, bytes binary"
)
# Batch sizes for hashing (small enough to fit in the CPU cache) and for suffix sorting.
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, max_bucket_segments: int = 48
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` byte ranges and the `kept` bytes for each row of `docs`.

    A byte of the UTF-8 text is removed if it lies in a window of `length` bytes that also occurs
    elsewhere, in the same text or another. All occurrences are removed, and matching uses the original
    input. `removed` holds the `start` and exclusive `end` of each maximal run. A run may end inside a
    character, so `kept` is binary. `max_bucket_segments` limits the size of each suffix array and does
    not affect the result.

    Null text is treated as empty, text shorter than `length` is kept, and long text is searched in full.
    Rows with identical text count as duplicates regardless of their ids, including null ids. Other
    columns are ignored, and empty input returns an empty result.
    """
    if length < 1 or max_bucket_segments < 1:
        raise ValueError("length and max_bucket_segments must be positive")
    content = corpus.or_empty("text").cast("binary")
    texts = docs.select(
        "doc_id",
        # Join key for the second pass only. Collisions are harmless: they just add extra candidates.
        coalesce(col("doc_id").try_cast("long"), xxhash64(content)).alias("route"),
        corpus.content_key(content).alias("owner"),
        content.alias("bytes"),
    )
    runs = _find_repeated_runs(
        texts, length, max(length * 3 // 5, 1), max_bucket_segments
    )
    covered_span = _span(col("first"), col("last") + length)
    spans = runs.groupBy("owner").agg(collect_set(covered_span).alias("covered"))
    spans = spans.select("owner", _merged(col("covered")).alias("removed"))

    annotated = texts.join(
        corpus.materialize_lookup(spans, 32 * size("removed")), "owner", "left"
    )
    annotated = annotated.withColumn("removed", coalesce("removed", array()))
    kept_bytes = _remove_spans(col("bytes"), col("removed"))
    return annotated.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


def _find_candidate_segments(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Find segments that may contain a duplicate using only bucket metadata, then extract their bytes."""

    def compute_segment_metadata(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes", _SORT_BATCH_BYTES):
            row, start, _, bucket, is_periodic = split_into_segments(
                batch["bytes"], length, choices
            )
            columns = [
                batch["route"].take(row),
                start.astype(np.int32),
                bucket,
                is_periodic,
            ]
            yield pa.record_batch(columns, ["route", "start", "bucket", "is_periodic"])

    schema = "route long, start int, bucket long, is_periodic boolean"
    segment_metadata = materialize(
        texts.select("route", "bytes").mapInArrow(compute_segment_metadata, schema)
    )
    candidate_buckets = (
        segment_metadata.groupBy("bucket")
        .agg(F.sum(1 + col("is_periodic").cast("int")).alias("n"))
        .filter("n > 1")
    )
    candidates = segment_metadata.join(
        materialize(candidate_buckets.select("bucket")), "bucket", "left_semi"
    )
    candidates = candidates.groupBy("route").agg(collect_set("start").alias("starts"))
    candidate_texts = texts.join(
        corpus.materialize_lookup(candidates, 4 * size("starts")), "route"
    ).select("owner", "bytes", "starts")
    return candidate_texts.mapInArrow(
        partial(_extract_segments, length=length, choices=choices), _SEGMENT_SCHEMA
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, choices: int, max_segments: int
) -> DataFrame:
    """Return the `owner` and the `first` and `last` window offsets of each run of duplicate windows in `bytes`."""
    segments = _find_candidate_segments(texts, length, choices)
    segments = materialize(
        segments.withColumn("variant", corpus.content_key(col("bytes")))
    )
    last_window_start = (F.length("bytes") - length).alias("final")
    variants = materialize(
        segments.groupBy("bucket", "variant", "is_periodic", last_window_start).count()
    )
    buckets = variants.groupBy("bucket").agg(
        count("*").alias("n"), bool_or("is_periodic").alias("is_periodic")
    )
    is_oversized = ((col("n") > max_segments) & lit(choices > 1)).alias("is_crowded")
    buckets_to_sort = corpus.materialize_lookup(
        buckets.filter("n > 1 OR is_periodic").select("bucket", is_oversized)
    )

    contents = segments.join(
        buckets_to_sort.filter("NOT is_crowded"), "bucket"
    ).groupBy("bucket")
    contents = contents.agg(
        collect_set(struct("variant", "bytes")).alias("variants")
    ).select("variants")
    matches = contents.mapInArrow(
        partial(_find_adjacent_suffix_matches, length=length),
        "variant binary, first int, last int",
    )
    if not (oversized_buckets := buckets_to_sort.filter("is_crowded")).isEmpty():
        overflow_segments = (
            segments.join(oversized_buckets, "bucket")
            .select(col("variant").alias("owner"), "bytes")
            .distinct()
        )
        overflow_segments = materialize(
            overflow_segments.withColumn("route", xxhash64("owner"))
        )
        matches = matches.union(
            _find_repeated_runs(
                overflow_segments, length, max(choices // 11, 1), max_segments
            )
        )

    # A segment with exact duplicates becomes one full-length run, which avoids joining each copy to every inner run.
    exact_duplicates = variants.filter("count > 1").select("variant", lit(0), "final")
    windows = collect_set(_span(col("first"), col("last") + 1)).alias("runs")
    runs = (
        matches.union(exact_duplicates)
        .groupBy("variant")
        .agg(windows)
        .withColumn("runs", _merged(col("runs")))
    )
    segment_runs = segments.join(materialize(runs), "variant").select(
        "owner", "start", explode("runs").alias("run")
    )
    start, run = col("start"), col("run")
    return segment_runs.select(
        "owner",
        (start + run["start"]).alias("first"),
        (start + run["end"] - 1).alias("last"),
    )


def split_into_segments(
    texts: pa.Array, length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start, window count, bucket, and whether two of its windows may be equal.

    Each window contains `choices` anchors. A segment is up to that many consecutive windows in the same bucket.
    """
    data, offsets = arrays.flatten_bytes(texts)
    num_windows = max(len(data) - length + 1, 0)
    buckets = np.empty(num_windows, np.uint64)
    starts_with_minimizer = np.empty(num_windows, bool)
    for batch_start in range(0, num_windows, _HASH_BATCH_BYTES):
        anchors = _anchor_hashes(
            data[batch_start : batch_start + _HASH_BATCH_BYTES + length - 1],
            length - choices + 1,
        )
        minimizers = buckets[batch_start : batch_start + _HASH_BATCH_BYTES] = (
            _aggregate_windows_by_doubling(anchors, 1, choices, np.minimum)
        )
        starts_with_minimizer[batch_start : batch_start + _HASH_BATCH_BYTES] = (
            anchors[: len(minimizers)] == minimizers
        )

    # Find runs of equal buckets, splitting at the start of each text and after its last window.
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:num_windows] = buckets[1:] != buckets[:-1]
    is_run_start[offsets] = is_run_start[ends] = True
    bounds = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    segment_counts = np.where(
        bounds[:-1] < ends[rows], -(-np.diff(bounds) // choices), 0
    )
    run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = bounds[run_ids] + choices * arrays.ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    window_counts = np.minimum(bounds[run_ids + 1] - starts, choices)

    # Equal windows within a segment require its minimizer to occur twice, so a window before the last starts with it.
    minimizer_positions = np.flatnonzero(starts_with_minimizer)
    is_periodic = np.searchsorted(minimizer_positions, starts) < np.searchsorted(
        minimizer_positions, starts + window_counts - 1
    )
    return (
        rows[run_ids],
        starts - offsets[rows[run_ids]],
        window_counts,
        buckets[starts].view(np.int64),
        is_periodic,
    )


def _anchor_hashes(data: np.ndarray, width: int) -> np.ndarray:
    word_size = 8 if width >= 8 else 1
    packed = (
        sliding_window_view(data, word_size)
        .view(f"<u{word_size}")[:, 0]
        .astype(np.uint64)
    )
    return arrays.mix_hashes(
        _aggregate_windows_by_doubling(
            packed,
            word_size,
            width,
            lambda left, right: arrays.mix_hashes(left) + right,
        )
    )


def _aggregate_windows_by_doubling(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by combining pairs that may overlap."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of each row (`owner`, `bytes`) that begin at an offset in its `starts`."""
    for batch in arrays.split_batches(batches, "bytes", _SORT_BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        row, start, window_counts, bucket, is_periodic = split_into_segments(
            batch["bytes"], length, choices
        )
        flat_starts = offsets[row] + start
        row_offsets = np.repeat(
            offsets[:-1], batch["starts"].value_lengths().to_numpy()
        )
        selected = np.flatnonzero(
            np.isin(flat_starts, row_offsets + batch["starts"].flatten().to_numpy())
        )
        content, flat_ends = data.tobytes(), flat_starts + window_counts + length - 1
        for chunk in np.array_split(
            selected, 1 + len(selected) * length // (8 * _SORT_BATCH_BYTES)
        ):
            segment_bytes = pa.array(
                (
                    content[a:b]
                    for a, b in zip(
                        flat_starts[chunk].tolist(), flat_ends[chunk].tolist()
                    )
                ),
                pa.binary(),
            )
            columns = [
                batch["owner"].take(row[chunk]),
                start[chunk].astype(np.int32),
                bucket[chunk],
                is_periodic[chunk],
            ]
            yield pa.record_batch(
                [*columns, segment_bytes],
                ["owner", "start", "bucket", "is_periodic", "bytes"],
            )


def _find_adjacent_suffix_matches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array for each bucket and yield the runs of windows that match an adjacent entry."""
    for buckets in _batch_buckets_by_size(batches):
        variants = buckets.flatten()
        data, offsets = arrays.flatten_bytes(variants.field("bytes"))
        suffix_order = build_suffix_arrays(data, offsets[buckets.offsets.to_numpy()])

        is_window_start = np.zeros(len(data), bool)
        is_window_start[arrays.ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
            True
        )
        suffix_order = suffix_order[is_window_start[suffix_order]]
        is_repeated = np.zeros(len(data), bool)
        windows = sliding_window_view(data, length)
        step = 1 + _SORT_BATCH_BYTES // length
        for chunk_start in range(0, len(suffix_order), step):
            chunk = suffix_order[chunk_start : chunk_start + step + 1]
            sorted_windows = windows[chunk]
            matches_next = (sorted_windows[1:] == sorted_windows[:-1]).all(axis=1)
            is_repeated[chunk[1:][matches_next]] = is_repeated[
                chunk[:-1][matches_next]
            ] = True

        repeat_positions = np.flatnonzero(is_repeated)
        variant_indices = np.searchsorted(offsets, repeat_positions, "right") - 1
        is_run_start = np.diff(repeat_positions + variant_indices, prepend=-2) > 1
        local_offsets = (repeat_positions - offsets[variant_indices]).astype(np.int32)
        columns = [
            variants.field("variant").take(variant_indices[is_run_start]),
            local_offsets[is_run_start],
            local_offsets[np.roll(is_run_start, -1)],
        ]
        yield pa.record_batch(columns, ["variant", "first", "last"])


def _batch_buckets_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Batch buckets of similar size, since the largest in a batch determines the number of sort steps."""
    for batch in batches:
        buckets = batch["variants"]
        _, offsets = arrays.flatten_bytes(buckets.flatten().field("bytes"))
        sizes = np.diff(
            offsets[buckets.offsets.to_numpy() - buckets.offsets[0].as_py()]
        )
        size_order = np.argsort(-sizes)
        batch_ids = np.cumsum(sizes[size_order]) // _SORT_BATCH_BYTES
        for bucket_indices in np.split(
            size_order, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            if len(bucket_indices):
                yield buckets.take(bucket_indices)


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Sorting starts and ends separately removes nesting and preserves coverage."""

    def merge_sorted(sorted_spans: Column) -> Column:
        last_index = size(sorted_spans) - 1
        opening_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0)
            | (span["start"] > get(sorted_spans, i - 1)["end"]),
        )
        closing_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == last_index)
            | (span["end"] < get(sorted_spans, i + 1)["start"]),
        )
        return zip_with(opening_spans["start"], closing_spans["end"], _span)

    return corpus.let(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), _span),
        merge_sorted,
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    # Casting between binary and string preserves the bytes, and only strings can be concatenated in linear time.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
