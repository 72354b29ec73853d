"""Point-in-time snapshots and change history reports."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from tellerlake.clock import REPORTING_DATE
from tellerlake.functions.dates import utc_date
from tellerlake.functions.money import to_decimal, round_to_cents
from tellerlake.functions.text import join_true_flag_names
from tellerlake.layers import gold
from tellerlake.layers.books import NO_SEGMENT, open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.feed import SEQUENCE_COLUMN, Feed, drop_ingestion_metadata
from tellerlake.layers.flows import (
    MONEY_FLOW_COLUMNS,
    flow_rollup_aggregates,
    flow_aggregates,
    with_rounded_flows,
)
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators.joins import as_of_join
from tellerlake.operators.scd import (
    END,
    START_AT_COLUMN,
    latest_per_view,
    get_current_versions,
)
from tellerlake.sources.scratch import materialize

# Default cutoff timestamps for `summary_as_of` and `summary_changes`, respectively.
YEAR_AGO = datetime(2025, 3, 27, tzinfo=UTC)
LAST_PUBLISHED = datetime(2026, 2, 1, tzinfo=UTC)


def scd2_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's current SCD2 version and its start time, even if the customer is unknown."""
    return get_current_versions(
        open_layers(spark, data_dir).transaction_history()
    ).drop(END)


def summary_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_AGO
) -> DataFrame:
    """Rebuild the customer summary as of `cutoff` for auditing, with age and tenure computed for that date.

    The version in effect is the latest row exported by the cutoff, so no SCD2 history needs to be built.
    """
    layers = open_layers(spark, data_dir)
    exported_by_cutoff = col(SEQUENCE_COLUMN) <= lit(cutoff)
    as_of = cutoff.astimezone(UTC).date()
    transactions_df = TRANSACTIONS.current(
        layers.valid(TRANSACTIONS).filter(exported_by_cutoff), as_of
    )
    return gold.summarize_customers(
        transactions_df,
        CUSTOMERS.current(layers.valid(CUSTOMERS).filter(exported_by_cutoff), as_of),
    )


def summary_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_PUBLISHED,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the summary rows inserted, updated or deleted by exports at or after `since`, with their deltas."""
    layers = open_layers(spark, data_dir)
    view_filters = {"old": col(SEQUENCE_COLUMN) < lit(since), "new": lit(True)}

    def get_latest_records(feed: Feed) -> DataFrame:
        return feed.derive(
            latest_per_view(
                drop_ingestion_metadata(layers.valid(feed)),
                [feed.key],
                SEQUENCE_COLUMN,
                view_filters,
            ),
            as_of,
        )

    def compute_amount_delta(measure: str) -> Column:
        new_amount, old_amount = (
            to_decimal(coalesce(col(name)[measure], lit(0.0)))
            for name in ("new", "old")
        )
        return round_to_cents(new_amount - old_amount)

    summaries_df = gold.summarize_customers(
        get_latest_records(TRANSACTIONS),
        get_latest_records(CUSTOMERS),
        keys=["customer_id", "view"],
    )
    summary_struct = struct(*gold.PROFILE_COLUMNS, *gold.ACTIVITY_COLUMNS)
    comparison_df = summaries_df.groupBy("customer_id").agg(
        *(
            F.max(when(col("view") == name, summary_struct)).alias(name)
            for name in view_filters
        )
    )
    return comparison_df.filter("old IS DISTINCT FROM new").select(
        "customer_id",
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .otherwise("update")
        .alias("change_type"),
        expr("coalesce(new.txn_count, 0) - coalesce(old.txn_count, 0)").alias(
            "txn_count_delta"
        ),
        compute_amount_delta("total_credit").alias("credit_delta"),
        compute_amount_delta("total_debit").alias("debit_delta"),
    )


def transaction_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transaction correction, its changed columns, amount delta and whether it reverts the previous one."""
    compared_columns = [
        name for name in TRANSACTIONS.fields.names if name != TRANSACTIONS.key
    ]
    version_window = Window.partitionBy("txn_id").orderBy(START_AT_COLUMN)
    current_values = struct(*compared_columns)
    history_df = open_layers(spark, data_dir).transaction_history()
    corrections_df = history_df.withColumns(
        {
            "version_no": row_number().over(version_window),
            "previous": lag(current_values).over(version_window),
            "is_revert": current_values.eqNullSafe(
                lag(current_values, 2).over(version_window)
            ),
        }
    ).filter("version_no > 1")
    previous_values = col("previous")
    return corrections_df.select(
        "txn_id",
        col(START_AT_COLUMN).alias("changed_at"),
        "version_no",
        join_true_flag_names(
            {name: col(name) != previous_values[name] for name in compared_columns}
        ).alias("changed_columns"),
        round_to_cents(
            to_decimal(col("txn_amount")) - to_decimal(previous_values["txn_amount"])
        ).alias("amount_delta"),
        "is_revert",
    )


def risk_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly transition matrix of customer counts by start-of-year and end-of-year risk segment."""
    history_df = open_layers(spark, data_dir).customer_history()
    with_years_df = history_df.withColumns(
        {"from_year": year(utc_date(START_AT_COLUMN)), "end_year": year(utc_date(END))}
    )
    # Only versions in effect at a year end matter. Aggregating by year range reduces them to a few rows.
    year_end_df = with_years_df.filter("end_year IS NULL OR end_year > from_year")
    previous_segment = lag("risk_segment", 1, NO_SEGMENT).over(
        Window.partitionBy("customer_id").orderBy(START_AT_COLUMN)
    )
    year_end_df = year_end_df.select(
        "from_year",
        "end_year",
        previous_segment.alias("before"),
        col("risk_segment").alias("to_segment"),
    )
    year_ranges_df = materialize(year_end_df.groupBy(*year_end_df.columns).count())

    last_year = coalesce(
        col("end_year") - 1, year_ranges_df.agg(F.max("from_year")).scalar()
    )
    report_years = explode(sequence("from_year", "last_year"))
    yearly_df = year_ranges_df.withColumn("last_year", last_year).withColumn(
        "report_year", report_years
    )
    from_segment = when(
        col("report_year") == col("from_year"), col("before")
    ).otherwise(col("to_segment"))
    transitions_df = yearly_df.groupBy(
        "report_year", from_segment.alias("from_segment"), "to_segment"
    ).agg(F.sum("count").alias("customer_count"))
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("report_year", "from_segment")
    )
    return transitions_df.withColumn(
        "share", col("customer_count") / from_segment_total
    )


def point_in_time_risk_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credits and debits by each customer's risk segment as of the transaction date."""
    layers = open_layers(spark, data_dir)
    daily_df = (
        layers.transactions().groupBy("customer_id", "txn_date").agg(*flow_aggregates())
    )
    end_of_day_df = layers.customer_history().filter(
        col(END).isNull() | (utc_date(END) > utc_date(START_AT_COLUMN))
    )
    segments_df = end_of_day_df.select(
        "customer_id", utc_date(START_AT_COLUMN).alias("txn_date"), "risk_segment"
    )
    with_segment_df = as_of_join(
        daily_df, segments_df, ["customer_id"], "txn_date"
    ).fillna({"risk_segment": NO_SEGMENT})
    monthly_df = with_segment_df.groupBy(
        trunc("txn_date", "month").alias("txn_month_start"), "risk_segment"
    ).agg(
        *flow_rollup_aggregates(), count_distinct("customer_id").alias("customer_count")
    )
    return with_rounded_flows(monthly_df).select(
        "txn_month_start",
        "risk_segment",
        "txn_count",
        "customer_count",
        *MONEY_FLOW_COLUMNS,
    )
