"""Queries for the customer dashboard, covering customers with at least one transaction.

Every widget query accepts `choices`, the dashboard's global filters: one exact-match value for any
of `FILTER_FIELDS`. Matching is case- and whitespace-sensitive.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from tellerlake.functions.logic import all_of
from tellerlake.functions.money import added, exact_sum, round_to_cents, rounded_sum
from tellerlake.layers.books import open_layers
from tellerlake.layers.feed import UNKNOWN
from tellerlake.layers.flows import MONEY_FLOW_COLUMNS
from tellerlake.operators.ordered import with_running_total
from tellerlake.operators.reshape import union_with_label
from tellerlake.sources.parquet import read_input
from tellerlake.sources.scratch import materialize

FilterValues = Mapping[str, str | None]

FILTER_FIELDS = ("gender", "name", "status", "risk_segment", "income_range", "city")
CUBE_FIELDS = ("gender", "status", "risk_segment", "income_range", "city")
DETAIL_FIELDS = ("name", "gender", "city", "status", "income_range", "risk_segment")
PAGE_SIZE = 25

# Statuses counted by the active and inactive KPIs. Others, such as PENDING, are excluded from both.
ACTIVE_STATUSES = ("ACTIVE", UNKNOWN)
INACTIVE_STATUSES = ("INACTIVE",)

NO_FILTERS: FilterValues = MappingProxyType({})
DEFAULT_FILTERS: FilterValues = MappingProxyType(
    {"gender": "FEMALE", "status": "ACTIVE", "risk_segment": "HIGH"}
)

_COUNT_COLUMNS = ("total_customers", "active_customers", "inactive_customers")
_SELECTIONS_SCHEMA = "selection_id bigint, " + ", ".join(
    f"{field} string" for field in FILTER_FIELDS
)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the six KPIs in one row: total, active and inactive customers, credit, debit and average age."""
    return _finalize_kpis(
        _load_filtered_summary(spark, data_dir, choices, "status", "customer_age").agg(
            *_kpi_partial_aggregates()
        )
    )


def kpi_total_customers(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the total number of customers."""
    return dashboard_kpis(spark, data_dir, choices).select("total_customers")


def kpi_active_customers(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the number of customers whose status is active or unknown."""
    return dashboard_kpis(spark, data_dir, choices).select("active_customers")


def kpi_inactive_customers(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the number of inactive customers."""
    return dashboard_kpis(spark, data_dir, choices).select("inactive_customers")


def kpi_total_credit(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the total credit amount."""
    return dashboard_kpis(spark, data_dir, choices).select("total_credit")


def kpi_total_debit(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the total debit amount."""
    return dashboard_kpis(spark, data_dir, choices).select("total_debit")


def kpi_average_age(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the average age, including customers with implausible birth dates."""
    return dashboard_kpis(spark, data_dir, choices).select("avg_age")


def customers_by_gender(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Count customers by gender for the gender chart."""
    return (
        _load_filtered_summary(spark, data_dir, choices, "gender")
        .groupBy("gender")
        .agg(count("*").alias("customer_count"))
    )


def customers_by_risk_segment(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Count customers by risk segment for the risk chart."""
    filtered_df = _load_filtered_summary(spark, data_dir, choices, "risk_segment")
    return filtered_df.groupBy("risk_segment").agg(count("*").alias("customer_count"))


def credit_by_year(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return each customer's lifetime credit and last transaction year for the credit chart."""
    return _select_yearly_points(_load_filtered_summary(spark, data_dir, choices)).drop(
        "total_debit"
    )


def debit_by_year(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return each customer's lifetime debit and last transaction year for the debit chart."""
    return _select_yearly_points(_load_filtered_summary(spark, data_dir, choices)).drop(
        "total_credit"
    )


def credit_debit_by_year(
    spark: SparkSession, data_dir: str, choices: FilterValues = NO_FILTERS
) -> DataFrame:
    """Return the per-customer data points for both yearly charts, joined to the yearly totals.

    Lifetime amounts are attributed to a single year; see `accounts.cash_flow_by_period` for actual flows over time.
    """
    points_df = materialize(
        _select_yearly_points(_load_filtered_summary(spark, data_dir, choices))
    )
    yearly_totals_df = points_df.groupBy("last_txn_year").agg(
        rounded_sum(col("total_credit")).alias("year_credit"),
        rounded_sum(col("total_debit")).alias("year_debit"),
    )
    # Safe to broadcast: one row per calendar year, regardless of the number of customers.
    return points_df.join(broadcast(yearly_totals_df), "last_txn_year").select(
        *points_df.columns, "year_credit", "year_debit"
    )


def customer_detail(
    spark: SparkSession,
    data_dir: str,
    choices: FilterValues = NO_FILTERS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return all pages of the customer detail table, paginated in `customer_id` order."""
    filtered_df = _load_filtered_summary(spark, data_dir, choices, *DETAIL_FIELDS)
    return _paginate(
        materialize(filtered_df.select("customer_id", *DETAIL_FIELDS)), page_size
    )


def filter_options(
    spark: SparkSession, data_dir: str, choices: FilterValues = DEFAULT_FILTERS
) -> DataFrame:
    """Return facet counts: every value of each filter, with its customer count under the other filters."""
    options = [
        struct(
            lit(field).alias("field"),
            col(field).alias("value"),
            matches_filters({**choices, field: None}).alias("shown"),
        )
        for field in FILTER_FIELDS
    ]
    options_df = (
        open_layers(spark, data_dir).customer_summary().select(inline(array(*options)))
    )
    return options_df.groupBy("field", "value").agg(
        count_if("shown").alias("customer_count")
    )


def global_filters(
    spark: SparkSession, data_dir: str, selections_df: DataFrame | None = None
) -> DataFrame:
    """Compute the six KPIs for each saved filter selection, including selections that match no customers."""
    if selections_df is None:
        selections_df = _read_saved_selections(spark, data_dir)
    kpis_df = _finalize_kpis(
        _aggregate_by_selection(
            open_layers(spark, data_dir).customer_summary(), selections_df
        )
    )
    return (
        selections_df.select("selection_id")
        .join(kpis_df, "selection_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )


def global_filter_charts(
    spark: SparkSession, data_dir: str, selections_df: DataFrame | None = None
) -> DataFrame:
    """Compute the gender, risk and yearly chart totals for each saved filter selection."""
    if selections_df is None:
        selections_df = _read_saved_selections(spark, data_dir)
    summary_df = open_layers(spark, data_dir).customer_summary()
    dimensions = ["gender", "risk_segment", "last_txn_year"]
    with_year_df = summary_df.withColumn(
        "last_txn_year", F.year("last_txn_date").cast("string")
    )
    partial_df = _aggregate_by_selection(with_year_df, selections_df, *dimensions)
    unpivoted_df = partial_df.unpivot(
        partial_df.drop(*dimensions).columns, dimensions, "chart", "label"
    )
    return unpivoted_df.groupBy("selection_id", "chart", "label").agg(
        F.sum("total_customers").alias("customer_count"),
        round_to_cents(added("total_credit")).alias("total_credit"),
        round_to_cents(added("total_debit")).alias("total_debit"),
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs for every combination of `CUBE_FIELDS`, where null means all values.

    Customers are pre-aggregated at the finest grain, so the cube's 32x expansion applies only to aggregated rows.
    """
    partial_df = (
        open_layers(spark, data_dir)
        .customer_summary()
        .groupBy(*CUBE_FIELDS)
        .agg(*_kpi_partial_aggregates())
    )
    sum_exprs = [
        (added if name in MONEY_FLOW_COLUMNS else F.sum)(name).alias(name)
        for name in partial_df.drop(*CUBE_FIELDS).columns
    ]
    return _finalize_kpis(partial_df.cube(*CUBE_FIELDS).agg(*sum_exprs))


def build_widget_rows(summary_df: DataFrame) -> DataFrame:
    """Build the `widget`, `label` and `value` rows for the whole dashboard from a stored summary.

    KPI rows have an empty label. The detail table has one row per customer, with the customer ID as
    the label and the page number as the value; only these rows populate `DETAIL_FIELDS`.
    """
    kpis_df = _finalize_kpis(summary_df.agg(*_kpi_partial_aggregates()))
    kpis_df = kpis_df.unpivot([], None, "widget", "value").select(
        "widget", lit("").alias("label"), "value"
    )

    def aggregate_chart(label: Column, value: Column) -> DataFrame:
        return summary_df.groupBy(label.cast("string").alias("label")).agg(
            value.cast("double").alias("value")
        )

    charts = {
        f"customers_by_{field}": aggregate_chart(col(field), count("*"))
        for field in ("gender", "risk_segment")
    }
    for flow in ("credit", "debit"):
        charts[f"{flow}_by_year"] = aggregate_chart(
            F.year("last_txn_date"), rounded_sum(col(f"total_{flow}"))
        )
    detail_df = _paginate(summary_df, PAGE_SIZE).select(
        lit("customer_detail").alias("widget"),
        col("customer_id").cast("string").alias("label"),
        col("page_no").cast("double").alias("value"),
        *DETAIL_FIELDS,
    )
    return kpis_df.union(union_with_label("widget", charts)).unionByName(
        detail_df, allowMissingColumns=True
    )


def matches_filters(choices: FilterValues) -> Column:
    """Build a predicate for summary rows that match all filters in `choices`. None values are ignored."""
    if unknown_fields := set(choices) - set(FILTER_FIELDS):
        raise ValueError(
            f"cannot filter on {sorted(unknown_fields)}; the filters are {FILTER_FIELDS}"
        )
    return all_of(
        col(field) == value for field, value in choices.items() if value is not None
    )


def _load_filtered_summary(
    spark: SparkSession, data_dir: str, choices: FilterValues, *profile_columns: str
) -> DataFrame:
    """Load the summary rows matching `choices`, with only the profile columns that the filters and widget need."""
    predicate = matches_filters(choices)
    return (
        open_layers(spark, data_dir)
        .customer_summary([*profile_columns, *choices])
        .filter(predicate)
    )


def _read_saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_selections", _SELECTIONS_SCHEMA)


def _select_yearly_points(summary_df: DataFrame) -> DataFrame:
    year = trunc("last_txn_date", "year").alias("last_txn_year")
    return summary_df.select("customer_id", year, "total_credit", "total_debit")


def _kpi_partial_aggregates() -> list[Column]:
    """Return additive aggregates over summary rows, which can be rolled up further before `_finalize_kpis`."""
    return [
        count("*").alias("total_customers"),
        count_if(col("status").isin(*ACTIVE_STATUSES)).alias("active_customers"),
        count_if(col("status").isin(*INACTIVE_STATUSES)).alias("inactive_customers"),
        exact_sum(col("total_credit")).alias("total_credit"),
        exact_sum(col("total_debit")).alias("total_debit"),
        F.sum("customer_age").alias("total_age"),
    ]


def _finalize_kpis(partial_df: DataFrame) -> DataFrame:
    mean_age = try_divide("total_age", "total_customers")
    rounded_amounts = {
        name: when(col("total_customers") > 0, round_to_cents(name))
        for name in MONEY_FLOW_COLUMNS
    }
    return partial_df.withColumns(rounded_amounts | {"avg_age": mean_age}).drop(
        "total_age"
    )


def _paginate(customers_df: DataFrame, page_size: int) -> DataFrame:
    row_offset = col("total_before")
    return with_running_total(customers_df, [], ["customer_id"], lit(1)).select(
        "customer_id",
        (floor(row_offset / page_size) + 1).alias("page_no"),
        (row_offset % page_size + 1).cast("int").alias("row_no"),
        *DETAIL_FIELDS,
    )


def _aggregate_by_selection(
    summary_df: DataFrame, selections_df: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute `_kpi_partial_aggregates` over the summary rows matching each `selection_id`, by `group_columns`.

    A selection's filter mask marks the fields it filters on. There are at most 64 masks regardless of
    the number of selections, and each customer gets one join key per mask in use. Customers are
    aggregated before the join, so even a selection that matches all of them joins only a few rows.
    """
    filter_mask = array(*(isnotnull(field) for field in FILTER_FIELDS))
    distinct_masks = selections_df.agg(collect_set(filter_mask)).scalar()
    exploded_df = summary_df.withColumn("patterns", distinct_masks).withColumn(
        "pattern", explode("patterns")
    )
    masked_values = (
        when(col("pattern")[index], col(field))
        for index, field in enumerate(FILTER_FIELDS)
    )
    selection_keys_df = selections_df.select(
        "selection_id", array(*FILTER_FIELDS).alias("chosen")
    )
    partial_df = exploded_df.groupBy(
        array(*masked_values).alias("chosen"), *group_columns
    ).agg(*_kpi_partial_aggregates())
    return selection_keys_df.join(partial_df, "chosen").drop("chosen")
