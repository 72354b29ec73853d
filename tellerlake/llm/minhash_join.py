"""Jaccard similarity self-join on word n-grams, using MinHash LSH to generate candidates.

Exact duplicates are collapsed first. Each distinct text gets one hash per band, and texts are shuffled
on those hashes to find buckets with multiple members. Pairs are never enumerated per bucket. Instead,
each candidate is assigned to one bounded-size block, grouped with other texts around a large bucket, and
two blocks that share any bucket form a tile. Each task takes a tile, finds the pairs that share a band
and verifies them on their full n-gram sets. Each pair belongs to exactly one tile, so link counts are
exact, and a very large near-duplicate cluster is spread over as many tasks as it has tiles. When only
cluster membership is needed, such a cluster is first connected through one of its blocks, in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tellerlake.llm import arrays, corpus
from tellerlake.operators.graph import connected_components
from tellerlake.sources.scratch import materialize

_LINK_SCHEMA = "node long, root long, links long"
_SIGNATURE_BATCH_BYTES = 1 << 20
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the MinHash similarity join.

    Texts are linked if the Jaccard similarity of their word n-gram sets (n = `ngram`) is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. `block_texts` and `block_bytes` control the block size and do not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0
    block_texts: int = 512
    block_bytes: int = 2 << 20

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) with the most rows per band, and so the fewest false positives, that meets `recall`."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            n_bands = (
                1
                if collision_prob >= 1
                else math.log1p(-self.recall) / math.log1p(-max(collision_prob, 1e-12))
            )
            if math.ceil(n_bands) * rows_per_band <= self.max_hashes:
                return math.ceil(n_bands), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `n_links` for each row of `docs`.

    A cluster contains the documents that are linked directly or transitively, and `class_id` is its minimum
    id. `n_links` counts the other rows directly linked to the document, including exact duplicates.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text with fewer than `ngram` words is
    a single n-gram, so all texts without words, including nulls, match. Long texts are compared in full,
    and the threshold is inclusive. Repeated rows count as exact duplicates. A cluster with only null ids
    has a null id. Other columns are ignored, and empty input returns an empty result.
    """
    texts = _get_distinct_texts(docs)
    doc_keys = docs.select("doc_id", corpus.text_key(docs).alias("key"))
    clusters = _assign_clusters(texts, _find_candidates(docs, texts, settings).links())
    return doc_keys.join(corpus.materialize_lookup(clusters), "key", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def deduplicate_by_similarity(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns. If rows tie, only one is kept.

    Rows are selected using only keys and ids. The selection is applied to the texts in a single join, whose key
    includes the id to avoid skew from exact duplicates.
    """
    texts = _get_distinct_texts(docs)
    clusters = corpus.materialize_lookup(
        _assign_clusters(texts, _find_candidates(docs, texts, settings).connections())
    )
    join_key = struct(corpus.text_key(docs).alias("key"), docs["doc_id"])
    members = docs.select(corpus.text_key(docs).alias("key"), "doc_id").join(
        clusters, "key"
    )
    is_canonical = col("is_first") & col("doc_id").eqNullSafe(col("class_id"))
    key_counts = members.groupBy(
        struct("key", "doc_id").alias("name"), is_canonical.alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT stays"))

    unique_docs = corpus.without_keys(docs, join_key, duplicate_keys.select("name"))
    if (tied_keys := duplicate_keys.filter("stays").select("name")).isEmpty():
        return unique_docs
    keyed_docs = docs.select(join_key.alias("name"), struct("*").alias("row"))
    deduplicated_ties = (
        corpus.with_keys(keyed_docs, keyed_docs["name"], tied_keys)
        .groupBy("name")
        .agg(first("row").alias("row"))
    )
    return unique_docs.union(deduplicated_ties.select("row.*"))


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for each linked pair of distinct texts, identified by minimum id."""
    texts = _get_distinct_texts(docs)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _verify_pairs(tile, settings)
        return pa.table(
            {
                "one": tile["node"].take(left),
                "other": tile["node"].take(right),
                "jaccard": jaccard,
            }
        )

    pairs = _find_candidates(docs, texts, settings).for_each_tile(
        find_tile_pairs, "one long, other long, jaccard double"
    )
    ids = texts.select("node", "first_id")
    pairs_with_ids = pairs.join(ids.toDF("one", "a"), "one").join(
        ids.toDF("other", "b"), "other"
    )
    return pairs_with_ids.select(
        least("a", "b").alias("doc_id"), greatest("a", "b").alias("other_id"), "jaccard"
    )


def ngram_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit n-gram hashes and the n-gram count of each text, which is at least one."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    n_words = token_lists.value_lengths().to_numpy().astype(np.int64)
    padded_lengths = np.maximum(n_words, ngram_size)
    word_hashes = np.insert(
        word_hashes, np.repeat(np.cumsum(n_words), padded_lengths - n_words), 0
    )
    hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes = arrays.mix_hashes(hashes + word_hashes[offset : offset + len(hashes)])
    counts = padded_lengths - ngram_size + 1
    return (
        hashes[arrays.ranges(np.cumsum(padded_lengths) - padded_lengths, counts)],
        counts,
    )


def band_hashes(texts: pa.Array, settings: JoinSettings) -> np.ndarray:
    """Return a row of LSH band hashes per text. Bands use different permutations, so a hash is specific to its band."""
    n_bands, rows_per_band = settings.banding()
    hashes, counts = ngram_hashes(texts, settings.ngram)
    values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    starts = np.cumsum(counts) - counts
    permuted = np.empty_like(values)
    result = np.zeros((n_bands, len(texts)), np.uint64)
    for i in range(n_bands * rows_per_band):
        # Multiplying by an odd number permutes the odd 32-bit values.
        np.multiply(
            values,
            np.uint32(xxhash.xxh32_intdigest(b"%d" % i, settings.seed) | 1),
            out=permuted,
        )
        result[i // rows_per_band] = arrays.mix_hashes(
            result[i // rows_per_band] + np.minimum.reduceat(permuted, starts)
        )
    return result.view(np.int64).T


def _get_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct text's `key`, `first_id`, `copies` and compact `node` id, materialized for stable ids."""
    by_text = docs.groupBy(corpus.text_key(docs).alias("key"))
    texts = by_text.agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _assign_clusters(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `key`, `class_id`, `class_size`, `n_links` and `is_first` for each text with a duplicate or a link."""
    edges = materialize(edges)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("node", "root")).select(
        "node", "component"
    )
    members = materialize(
        texts.join(link_counts.join(components, "node"), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("node", struct(isnull("first_id"), "first_id", "key")).alias(
            "first_node"
        ),
    )
    return members.join(corpus.materialize_lookup(clusters), "component").select(
        "key",
        "class_id",
        "class_size",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        (col("node") == col("first_node")).alias("is_first"),
    )


@dataclass(frozen=True)
class _Candidates:
    """Texts that share an LSH bucket with at least one other text.

    `members` holds each text's `node`, `key`, `copies`, `bytes`, `bands` and blocking key (`home`).
    A negative blocking key groups texts already known to be connected. `entries` holds (`bucket`, `node`)
    pairs, and `contents` holds (`key`, `text`) pairs.
    """

    members: DataFrame
    entries: DataFrame
    contents: DataFrame
    settings: JoinSettings

    def links(self) -> DataFrame:
        """Return one row per tile and linked `node`, with its count of `links` in that tile and a connected `root`."""
        return self.for_each_tile(
            partial(_summarize_tile_links, settings=self.settings), _LINK_SCHEMA
        )

    def connections(self) -> DataFrame:
        """Return edges with the same connected components as `links`, avoiding all-pairs comparison in large groups."""
        large_groups = materialize(self._in_blocks().filter("blocks > 2"))
        if large_groups.isEmpty():
            return self.links()
        first_block = xxhash64("home", lit(0).cast("long"))
        tiles = large_groups.select(
            least("block", first_block).alias("low"),
            greatest("block", first_block).alias("high"),
        )
        edges = self._apply(
            partial(_summarize_tile_links, settings=self.settings),
            _LINK_SCHEMA,
            large_groups,
            tiles,
        )
        components = materialize(
            connected_components(edges.select("node", "root")).select(
                "node", "component"
            )
        )
        rekeyed_members = self.members.join(components, "node", "left").withColumn(
            "home", expr("coalesce(-1 - component, home)")
        )
        return (
            replace(self, members=rekeyed_members)
            .links()
            .union(components.withColumn("links", lit(0)))
        )

    def for_each_tile(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the rows of each pair of blocks that share a bucket."""
        block_members = materialize(self._in_blocks())
        bucket_blocks = materialize(
            self.entries.join(block_members, "node")
            .select("bucket", "home", "block")
            .distinct()
        )
        blocking_keys = bucket_blocks.select(
            "bucket", col("home").alias("other_home")
        ).distinct()
        blocks_to_compare = (
            bucket_blocks.toDF("bucket", "home", "low")
            .join(blocking_keys, "bucket")
            .filter("home >= 0 OR home <> other_home")
        )
        tiles = blocks_to_compare.join(
            bucket_blocks.toDF("bucket", "other_home", "high"), ["bucket", "other_home"]
        )
        return self._apply(func, schema, block_members, tiles.filter("low <= high"))

    def _in_blocks(self) -> DataFrame:
        """Return the members with their assigned `block` and the number of `blocks` for their blocking key."""
        required_blocks = greatest(
            count("*") / self.settings.block_texts,
            F.sum("bytes") / self.settings.block_bytes,
        )
        large_groups = (
            self.members.groupBy("home")
            .agg(ceil(required_blocks).alias("blocks"))
            .filter("blocks > 1")
        )
        with_block_counts = self.members.join(
            corpus.materialize_lookup(large_groups), "home", "left"
        ).fillna({"blocks": 1})
        return with_block_counts.withColumn(
            "block", xxhash64("home", pmod(xxhash64("node"), "blocks"))
        )

    def _apply(
        self,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        block_members: DataFrame,
        tiles: DataFrame,
    ) -> DataFrame:
        block_ids = explode(array_distinct(array("low", "high")))
        tile_blocks = corpus.materialize_lookup(
            tiles.select("low", "high").distinct().withColumn("block", block_ids)
        )
        tile_rows = self.contents.join(block_members, "key").join(tile_blocks, "block")
        by_tile = tile_rows.select(
            "low", "high", "block", "node", "copies", "bands", "text"
        ).groupBy("low", "high")
        return by_tile.applyInArrow(lambda tile: func(tile), schema)


def _find_candidates(
    docs: DataFrame, texts: DataFrame, settings: JoinSettings
) -> _Candidates:
    keyed_texts = docs.select(
        corpus.text_key(docs).alias("key"), corpus.or_empty("text").alias("text")
    )

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
            bands = pa.array(
                list(np.ascontiguousarray(band_hashes(batch["text"], settings)))
            )
            yield pa.record_batch(
                [batch["key"], pc.binary_length(batch["text"]), bands],
                ["key", "bytes", "bands"],
            )

    signatures = keyed_texts.mapInArrow(
        compute_signatures, "key binary, bytes int, bands array<long>"
    ).distinct()
    node_signatures = materialize(signatures.join(texts.drop("first_id"), "key"))
    entries = node_signatures.select("node", explode("bands").alias("bucket"))
    buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("node").alias("leader"))
        .filter("size > 1")
    )
    entries = materialize(entries.join(materialize(buckets), "bucket"))

    members = materialize(node_signatures.join(_assign_blocking_keys(entries), "node"))
    contents = corpus.with_keys(
        keyed_texts, keyed_texts["key"], members.select("key")
    ).distinct()
    return _Candidates(members, entries, contents, settings)


def _assign_blocking_keys(entries: DataFrame) -> DataFrame:
    """Set each `node`'s blocking key (`home`) to the minimum node of the largest bucket containing it or a neighbor.

    Including one-hop neighbors groups overlapping buckets under one key. Otherwise they would form many small
    groups that all pair with each other, and every pairing would shuffle their texts again.
    """
    largest_by_node = entries.groupBy("node").agg(
        F.max(struct("size", (-col("leader")).alias("rank"))).alias("largest")
    )
    largest_by_bucket = materialize(
        entries.join(largest_by_node, "node")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    return (
        entries.join(largest_by_bucket, "bucket")
        .groupBy("node")
        .agg((-F.max("largest")["rank"]).alias("home"))
    )


def _summarize_tile_links(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    left, right, _ = _verify_pairs(tile, settings)
    src = np.append(left, right)
    dst = np.append(right, left)
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    roots = _find_component_roots(len(tile), src, dst)
    return pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _verify_pairs(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each linked pair with one text from each block of the tile."""
    block_ids = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_candidate = np.zeros((len(low_rows), len(high_rows)), bool)
    for band in (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_candidate |= band[low_rows, None] == band[high_rows]
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if len(low_rows) == len(tile) else is_candidate
    )
    if not len(left):
        return left, right, np.zeros(0)

    set_sizes, overlaps = _count_ngram_overlaps(
        tile["text"].combine_chunks(), low_rows, high_rows, settings.ngram
    )
    overlaps = overlaps[left, right]
    left = low_rows[left]
    right = high_rows[right]
    jaccard = overlaps / (set_sizes[left] + set_sizes[right] - overlaps)
    is_link = jaccard >= settings.threshold
    return left[is_link], right[is_link], jaccard[is_link]


def _count_ngram_overlaps(
    texts: pa.Array, low_rows: np.ndarray, high_rows: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the pairwise intersection sizes of `low_rows` and `high_rows`.

    Intersection sizes are only valid for pairs of different rows.
    """
    hashes, counts = ngram_hashes(texts, ngram_size)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    flat_indices = np.sort(
        codes * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    ngram_ids, text_indices = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_indices)

    # Only n-grams shared by multiple texts get a column in the incidence matrix, which is built in column chunks.
    is_shared = np.bincount(ngram_ids) > 1
    column_indices = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_indices = text_indices[is_shared[ngram_ids]]
    overlaps = np.zeros((len(low_rows), len(high_rows)))
    n_columns = is_shared.sum()
    chunk_width = _MATRIX_CELLS // len(texts)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(column_indices, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(texts), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[text_indices[chunk], column_indices[chunk] - start] = 1
        overlaps += incidence[low_rows] @ incidence[high_rows].T
    return set_sizes, overlaps


def _find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each tile row's component, so that one edge per row preserves connectivity."""
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
