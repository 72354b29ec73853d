"""Jobs that publish a single table for downstream teams, one per table read or write pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.clock import REPORTING_CLOCK, Clock
from tellerlake.layers.books import open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.feed import drop_ingestion_metadata
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.plans.dashboard import segment_cube
from tellerlake.streaming.landed import read_landed_stream


def streaming_table_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append newly landed customer rows to the lakehouse landing table exactly once and return the table."""
    lake = Lakehouse(spark, lake_dir)
    table = lake.landing(CUSTOMERS)
    table.append(read_landed_stream(lake, data_dir, CUSTOMERS))
    return table.read()


def stream_table_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the customer landing table into a log of contact details and return the log."""
    lake = Lakehouse(spark, lake_dir)
    streaming_table_sink(spark, data_dir, lake.root)
    cleaned = CUSTOMERS.normalize(lake.landing(CUSTOMERS).stream())
    contacts = lake.append_table(
        "extracts/contact_log", "Every email and phone number received, cleaned"
    )
    contacts.append(
        cleaned.select("customer_id", "email", "phone_number", "exported_at")
    )
    return contacts.read()


def batch_table_scan(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Load the current customer table in one batch, and read it back by its layer and name."""
    lake = Lakehouse(spark, lake_dir)
    lake.customers().merge(
        drop_ingestion_metadata(open_layers(spark, data_dir, clock).enriched(CUSTOMERS))
    )
    return lake.read("silver", "customers_current")


def materialized_view_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the materialized segment cube, which serves dashboard filters as lookups."""
    view = Lakehouse(spark, lake_dir).versioned_table(
        "extracts/segment_cube", "Counters for every filter choice"
    )
    view.replace(segment_cube(spark, data_dir))
    return view.read()
