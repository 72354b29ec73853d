"""Deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows from each stratum, or all if it has fewer, uniformly without replacement.

    Adds `draw_no` and `stratum_rows`. Each row gets a pseudorandom exponential sort key, and the lowest
    are selected. Sort keys are derived from content hashes, so the sample is unaffected by partitioning
    or task retries. For n duplicate rows, only the first `size` order statistics are needed, and they
    are generated directly: the spacing before the j-th is exponential with rate n - j + 1.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    candidates = row_counts.withColumn(
        "_copy", explode(sequence(lit(1), least("_copies", lit(size))))
    )

    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), "_copy", to_json(struct(*df.columns))), 12
    )
    spacing = -log((hash_bits + 0.5) / 2.0**52) / (col("_copies") - col("_copy") + 1)
    with_sort_key = candidates.withColumn(
        "_wait", F.sum(spacing).over(Window.partitionBy(*df.columns).orderBy("_copy"))
    )

    # Spark applies the per-stratum limit within each task before shuffling for this window.
    stratum_window = Window.partitionBy(*strata).orderBy("_wait", *df.columns)
    sampled = with_sort_key.withColumn(
        "draw_no", row_number().over(stratum_window)
    ).filter(col("draw_no") <= size)
    stratum_counts = row_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    return sampled.join(stratum_counts, list(strata)).select(
        *df.columns, "draw_no", "stratum_rows"
    )
