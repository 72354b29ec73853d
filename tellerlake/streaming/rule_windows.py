"""Failure rate of each transaction validation rule over a sliding window of export dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, sequence

from tellerlake.functions.dates import utc_date
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.streaming.landed import DEFAULT_NUM_BATCHES, read_cleaned_stream
from tellerlake.streaming.runner import for_each_batch


def stream_rule_failure_windows(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    window_days: int = 7,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain and return each rule's failure rate over windows of `window_days` days starting at each UTC midnight.

    The stream keeps one row of counts per export day, without a watermark, so late files are still
    counted. Windows are summed from those daily counts to avoid duplicating each input row per window.
    """
    lake = Lakehouse(spark, lake_dir)
    cleaned = read_cleaned_stream(lake, data_dir, TRANSACTIONS, batches)
    daily_counts = cleaned.groupBy(utc_date("exported_at").alias("day")).agg(
        count("*").alias("row_count"), *TRANSACTIONS.rules.violation_counts()
    )
    metrics = lake.versioned_table(
        "monitors/rule_failure_windows", "Rule failures per sliding window of exports"
    )
    metrics.declare(_compute_window_failure_rates(daily_counts, window_days).schema)

    def process_batch(all_daily_counts: DataFrame, batch_label: str) -> None:
        # Spark commits a batch's state only when its rows are consumed, so a replay must not be skipped.
        metrics.replace(_compute_window_failure_rates(all_daily_counts, window_days))

    for_each_batch(daily_counts, metrics, process_batch, output_mode="complete")
    return metrics.read()


def _compute_window_failure_rates(
    daily_counts: DataFrame, window_days: int
) -> DataFrame:
    rule_names = [rule.name for rule in TRANSACTIONS.rules]
    exploded = daily_counts.withColumn(
        "days_in", explode(sequence(lit(0), lit(window_days - 1)))
    )
    window_counts = exploded.groupBy(
        date_sub("day", "days_in").alias("window_start")
    ).agg(*(F.sum(name).alias(name) for name in ("row_count", *rule_names)))
    failures = window_counts.unpivot(
        ["window_start", "row_count"], rule_names, "rule", "failed"
    ).filter("failed > 0")
    failure_rate = col("failed") / col("row_count")
    return failures.select(
        "window_start",
        "rule",
        "row_count",
        "failed",
        failure_rate.alias("failure_rate"),
    )
