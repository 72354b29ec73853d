"""Shared corpus helpers: input tables, tokenization, content hashes, size-aware lookup tables and key filters."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.operators import joins
from tellerlake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 48 << 20
_ROW_BYTES = 64
SIEVE_CELLS = 1 << 19
# At this load the Bloom filter's false positive rate is about 1 in 6. Far above it, the filter is not worth its cost.
_MAX_KEYS_PER_BLOOM_BLOCK = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, which avoids starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_key(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column.

    Results are joined back to documents on this key, so null or duplicate ids need no special handling.
    """
    return unhex(substring(sha2(content, 256), 1, 32))


def text_key(docs: DataFrame) -> Column:
    return content_key(or_empty(docs["text"]))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Catalyst may otherwise inline it and recompute it per element."""
    return transform(array(value), body)[0]


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the zero-based start offset of each sliding window of `width` array elements."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def window_hashes(items: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of `width` items. If `items` is expensive, bind it with `let`."""
    return transform(
        window_starts(items, width),
        lambda start: xxhash64(*(items[start + i] for i in range(width))),
    )


def window_text(items: Column, start: Column, width: Column | int) -> Column:
    return array_join(F.slice(items, start + 1, width), " ")


def materialize_lookup(rows: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize a lookup table and broadcast it if its estimated size is at most `MAX_BROADCAST_BYTES`.

    `extra_bytes` is the size of a row's variable-length columns. A larger table is shuffled; because it is
    read directly from storage, adaptive query execution can still split skewed keys on the other side of the join.
    """
    lookup_df = materialize(rows)
    row_bytes = (
        lit(_ROW_BYTES)
        if extra_bytes is None
        else extra_bytes.cast("long") + _ROW_BYTES
    )
    total_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(lookup_df) if total_bytes <= MAX_BROADCAST_BYTES else lookup_df


def with_keys(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Semi join `rows` to the single column of `wanted` on `key`, which should be short. Null keys never match."""
    return _filter_by_keys(rows, key, wanted, "left_semi")


def without_keys(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Anti join `rows` to `unwanted` on `key`, returning the complement of `with_keys`."""
    return _filter_by_keys(rows, key, unwanted, "left_anti")


def with_bloom_match(rows: DataFrame, wanted: DataFrame, key_hash: Column) -> DataFrame:
    """Add the `may_match` flag via `joins.sifted`, using a Bloom filter of at most `SIEVE_CELLS` blocks."""
    return joins.sifted(rows, wanted, key_hash, SIEVE_CELLS)


def _filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Run a semi or anti join, choosing among equivalent strategies by key count to minimize shuffled text.

    Small key sets are broadcast. Larger ones use a broadcast Bloom filter so only candidate rows are shuffled.
    Key sets that would saturate the filter fall back to a regular join.
    """
    keyed = rows.select(key.alias("key"), struct("*").alias("row"))
    # Cast the keys, since equal values only produce the same hash if their types match.
    keys = materialize(
        keys.select(keys[0].try_cast(dict(keyed.dtypes)["key"]).alias("key")).distinct()
    )
    key_count = keys.count()
    if key_count * _ROW_BYTES <= MAX_BROADCAST_BYTES:
        return keyed.join(broadcast(keys), "key", how).select("row.*")
    if key_count > _MAX_KEYS_PER_BLOOM_BLOCK * SIEVE_CELLS:
        return keyed.join(keys, "key", how).select("row.*")
    flagged = with_bloom_match(keyed, keys, xxhash64("key"))
    joined = flagged.where("may_match").join(keys, "key", how).select("row.*")
    return (
        joined.union(flagged.where("NOT may_match").select("row.*"))
        if how == "left_anti"
        else joined
    )
