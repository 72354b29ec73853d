"""Join strategies that Spark lacks: salted and blocked joins for skew, Bloom filter joins and an as-of join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tellerlake.operators.partitioning import get_bucket_count
from tellerlake.operators.reshape import union_with_label
from tellerlake.sources.scratch import materialize

# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 4096
ROWS_PER_SALT_BUCKET = 50_000
BLOCK_ROWS = 256
# Gives a false positive rate of about 1 in 30. Exceeding the filter's capacity only raises that rate.
KEYS_PER_BLOOM_BLOCK = 8
MAX_BLOOM_BLOCKS = 1 << 21
MAX_BROADCAST_KEYS = 500_000


def find_skewed_keys(
    rows: DataFrame, key: str, rows_per_piece: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the most frequent values of `key`, each with its salt bucket count in `pieces`."""
    counts = rows.groupBy(key).count().filter(col("count") > rows_per_piece)
    bucket_count = least(
        ceil(col("count") / rows_per_piece), lit(get_bucket_count(rows))
    ).cast("int")
    return (
        counts.orderBy(desc("count"), key)
        .limit(MAX_SKEWED_KEYS)
        .select(key, bucket_count.alias("pieces"))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    skewed_keys: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to `lookup` on `key`, salting skewed keys. The result matches a regular join.

    Fact rows for `skewed_keys` (see `find_skewed_keys`) are salted with a hash of `spread_by`, and only
    those keys' lookup rows are replicated. AQE cannot handle skew when one side comes directly from
    an aggregation, or in a stateful stream. `skewed_keys` affects only performance, so it can be
    computed from any table with a similar key distribution, such as the raw input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    skewed_keys = broadcast(
        skewed_keys.select(key, col("pieces").alias("_pieces")).limit(MAX_SKEWED_KEYS)
    )
    bucket_count = coalesce("_pieces", lit(1))
    salted_facts = facts.join(skewed_keys, key, "left").select(
        *facts.columns, pmod(F.hash(spread_by), bucket_count).alias("_salt")
    )
    all_salts = explode(sequence(lit(0), bucket_count - 1))
    replicated_lookup = lookup.join(skewed_keys, key, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def blocked_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where salting one side is not enough.

    On each side, a key's rows are hashed into blocks of about `block_rows`, and the block pairs are
    distributed across tasks. Both inputs are read twice, so materialize any that are expensive to compute.
    """
    inputs = {"_left": left, "_right": right}
    block_counts = union_with_label(
        "_side", {side: df.select(*keys) for side, df in inputs.items()}
    ).groupBy(*keys)
    block_counts = block_counts.agg(
        *(
            ceil(count_if(col("_side") == side) / block_rows).alias(side)
            for side in inputs
        )
    )
    skewed_keys = materialize(block_counts.filter("_left * _right > 1"))

    def partition_by_block(side: str, other_side: str) -> DataFrame:
        block_count, other_block_count = (
            coalesce(name, lit(1)) for name in (side, other_side)
        )
        block_id = pmod(xxhash64(*inputs[side].columns), block_count)
        df = inputs[side].join(skewed_keys, list(keys), "left")
        df = df.withColumns(
            {
                side: block_id,
                other_side: explode(sequence(lit(0), other_block_count - 1)),
            }
        )
        # Set the partition count explicitly, or AQE would coalesce the partitions because their input is small.
        return df.repartition(get_bucket_count(df), *keys, *inputs)

    return (
        partition_by_block("_left", "_right")
        .join(partition_by_block("_right", "_left"), [*keys, *inputs])
        .drop(*inputs)
    )


def as_of_join(
    events: DataFrame, states: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each event to the latest state for its key at or before the event's `time_col`.

    Both sides are unioned and sorted to avoid pairing each event with every state. A key must have at most
    one state per timestamp. Pre-aggregate the events by key and time if a key can have a very large number.
    """
    value_cols = [name for name in states.columns if name not in (*keys, time_col)]
    state_structs = states.select(*keys, time_col, struct(*value_cols).alias("_state"))
    combined = events.unionByName(state_structs, allowMissingColumns=True).withColumn(
        "_is_event", col("_state").isNull()
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn(
        "_state", last("_state", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter("_is_event").select(*events.columns, "_state.*")


def sifted(
    rows: DataFrame, lookup: DataFrame, key_hash: Column, block_count: int
) -> DataFrame:
    """Add `may_match`, which is true if `lookup` has the same 64-bit `key_hash`, and for a few false positives.

    Uses a blocked Bloom filter of at most `block_count` rows. The filter can be broadcast regardless
    of the size of `lookup`, so `rows` is not shuffled.
    """
    block_id = pmod(shiftright(key_hash, 26), lit(block_count))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (8, 14, 20)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup.groupBy(block_id.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_cell", block_id).join(
        broadcast(bloom_filter), "_cell", "left"
    )
    return joined.select(
        *rows.columns, col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("may_match")
    )


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter `rows` by about `key_count` integer `keys` without shuffling them. May keep false positives."""
    return (
        _with_bloom_key_match(rows, keys, key_count)
        .filter("may_match")
        .drop("may_match")
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on materialized, distinct integer `keys`, shuffling only the rows that may match."""
    # Use an inner join because the optimizer would push a semi join below the Bloom filter.
    return (
        bloom_filter_by_keys(rows, keys, keys.count())
        .join(keys, keys.columns)
        .select(*rows.columns)
    )


def bloom_anti_join(rows: DataFrame, key_tables: Sequence[DataFrame]) -> DataFrame:
    """Anti join `rows` against materialized tables of integer keys, shuffling only the rows that may match."""

    def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(keys, keys.columns, "left_anti").select(*rows.columns)

    key_counts = [keys.count() for keys in key_tables]
    if sum(key_counts) <= MAX_BROADCAST_KEYS:
        return reduce(anti_join, map(broadcast, key_tables), rows)
    flagged = rows.withColumn("_suspect", lit(False))
    for keys, key_count in zip(key_tables, key_counts):
        flagged = _with_bloom_key_match(flagged, keys, key_count)
        flagged = flagged.withColumn(
            "_suspect", col("_suspect") | col("may_match")
        ).drop("may_match")
    # Materialize, or the optimizer would push the anti joins below the Bloom filters.
    candidates = materialize(flagged.filter("_suspect"))
    return (
        flagged.filter("NOT _suspect")
        .drop("_suspect")
        .unionByName(reduce(anti_join, key_tables, candidates))
    )


def _with_bloom_key_match(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> DataFrame:
    # Cast to long because equal values have equal hashes only if their types match.
    key_hash = xxhash64(*(col(name).cast("long") for name in keys.columns))
    return sifted(
        rows,
        keys,
        key_hash,
        min(key_count // KEYS_PER_BLOOM_BLOCK + 64, MAX_BLOOM_BLOCKS),
    )
