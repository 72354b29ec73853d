"""File- and column-level profiling of the raw feeds before validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StringType, StructType

from tellerlake.functions.dates import utc_date
from tellerlake.functions.logic import all_of, any_of
from tellerlake.functions.text import is_blank, is_padded
from tellerlake.layers.books import open_layers
from tellerlake.layers.feeds import union_feeds
from tellerlake.sources.csv_files import has_content, split_fields, typed
from tellerlake.sources.delivery import LINES_SCHEMA
from tellerlake.sources.parquet import read_input
from tellerlake.sources.scratch import materialize

# Low-cardinality categorical columns in each feed.
CATEGORIES = {
    "customers": (
        "gender",
        "status",
        "preferred_channel",
        "income_range",
        "risk_segment",
    ),
    "transactions": ("account_type", "txn_type", "txn_channel"),
}


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pending file for header, field count and type errors, which ingestion turns into nulls."""
    return union_feeds(
        lambda feed: audit_files(
            read_input(spark, data_dir, feed.waiting_input, LINES_SCHEMA), feed.fields
        )
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in each raw column to help define validation rules."""
    layers = open_layers(spark, data_dir)
    return union_feeds(
        lambda feed: profile_columns(layers.landed(feed).select(*feed.fields.names))
    )


def feed_drift(
    spark: SparkSession,
    data_dir: str,
    monitored_columns: Mapping[str, Sequence[str]] = CATEGORIES,
) -> DataFrame:
    """Measure drift in the raw value distribution of each monitored column between consecutive export months.

    `drift` is the total variation distance, from 0 to 1: the share of rows that would have to change
    value to restore the previous distribution. It detects changes to a source's codes even when all
    rows pass validation. Null counts as a value, and a month is omitted if the previous one had no exports.
    """
    layers = open_layers(spark, data_dir)
    month = trunc(utc_date("exported_at"), "month").alias("month_start")
    unpivoted_df = union_feeds(
        lambda feed: layers.landed(feed).unpivot(
            [month], list(monitored_columns[feed.name]), "column_name", "value"
        )
    )
    group_columns = ["feed", "column_name", "month_start"]
    counts_df = materialize(unpivoted_df.groupBy(*group_columns, "value").count())
    totals_df = counts_df.groupBy(*group_columns).agg(F.sum("count").alias("total"))
    shares_df = counts_df.join(totals_df, group_columns).select(
        *group_columns, "value", (col("count") / col("total")).alias("now")
    )
    previous_shares_df = shares_df.withColumn(
        "month_start", add_months("month_start", 1)
    ).withColumnRenamed("now", "before")

    combined_df = shares_df.unionByName(
        previous_shares_df, allowMissingColumns=True
    ).fillna(0.0)
    comparison_df = combined_df.groupBy(*group_columns, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    drift_df = comparison_df.groupBy(*group_columns).agg(
        (F.sum(F.abs(col("now") - col("before"))) / 2).alias("drift"),
        count_if(col("before") == 0).alias("new_values"),
        count_if(col("now") == 0).alias("vanished_values"),
        ((F.max("now") > 0) & (F.max("before") > 0)).alias("comparable"),
    )
    return drift_df.filter("comparable").drop("comparable")


def audit_files(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Check CSV lines against `schema` in a single aggregation, returning one row per file.

    Every line is checked both as a header and as a record. The header line is only identified during
    aggregation, where its contribution is subtracted from each count.
    """
    line = col("line")
    parsed_df = lines_df.select(
        "file_id",
        when(has_content(line), col("line_no")).alias("position"),
        split_fields(line).alias("texts"),
    )
    raw_values = {name: get("texts", index) for index, name in enumerate(schema.names)}
    field_count = size("texts")
    position = col("position")
    header_checks = [lower(raw_values[name]) == name for name in schema.names]
    parse_failures = [
        (raw_values[field.name] != "")
        & typed(raw_values[field.name], field.dataType).isNull()
        for field in schema
        if field.dataType != StringType()
    ]
    flagged_df = parsed_df.withColumn("unparsable", any_of(parse_failures))

    def header_satisfies(condition: Column) -> Column:
        return (F.min(when(condition, position)) == F.min(position)).eqNullSafe(True)

    def count_records(condition: Column) -> Column:
        return count(when(condition, position)) - header_satisfies(condition).cast(
            "long"
        )

    return flagged_df.groupBy("file_id").agg(
        header_satisfies(all_of([field_count == len(schema), *header_checks])).alias(
            "header_matches"
        ),
        count_records(lit(True)).alias("record_count"),
        count_records(field_count < len(schema)).alias("short_records"),
        count_records(field_count > len(schema)).alias("long_records"),
        count_records(col("unparsable")).alias("unparsable_records"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile `df` in a single scan, returning one row per column even for empty input.

    Values are counted before metrics are computed, so low-cardinality columns shuffle very little
    data. Each data type gets its own struct field, which avoids casting numbers and dates to strings.
    """
    data_types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    slot_types = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }
    value_structs = [
        struct(
            lit(index).alias("number"),
            *(
                (
                    col(field.name)
                    if field.dataType == data_type
                    else lit(None).cast(data_type)
                ).alias(slot)
                for slot, data_type in slot_types.items()
            ),
        )
        for index, field in enumerate(df.schema)
    ]
    value_counts_df = (
        df.select(inline(array(*value_structs))).groupBy("number", *slot_types).count()
    )

    is_null = all_of(map(isnull, slot_types))
    string_value = col("slot_0")
    value_count = col("count")
    metrics_df = value_counts_df.groupBy("number").agg(
        F.sum(value_count).alias("row_count"),
        F.sum(when(is_null, value_count)).alias("null_count"),
        F.sum(when(is_blank(string_value), value_count)).alias("blank_count"),
        F.sum(when(is_padded(string_value), value_count)).alias("padded_count"),
        count_if(~is_null).alias("distinct_count"),
    )
    column_names_df = df.sparkSession.range(1).select(
        posexplode(lit(df.columns)).alias("number", "column_name")
    )
    return column_names_df.join(metrics_df, "number", "left").drop("number").fillna(0)
