"""The source feed definition shared by all layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tellerlake.clock import Clock
from tellerlake.operators import scd
from tellerlake.operators.expectations import RuleSet

# The placeholder for a missing category. The misspelling matches the published tables.
UNKNOWN = "UNKNOW"

# The column that orders the change records for each key.
SEQUENCE_COLUMN = "exported_at"


@dataclass(frozen=True)
class Feed:
    """A feed's schema, record key, quality rules and two row-level transformations.

    `landed_input` names the input table of rows already loaded. `waiting_input` names the input
    table of raw lines from files pending ingestion.
    """

    name: str
    fields: StructType
    key: str
    rules: RuleSet
    normalize: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame, date], DataFrame]
    landed_input: str
    waiting_input: str

    @property
    def landing_schema(self) -> StructType:
        return StructType(
            [
                *self.fields,
                StructField("file_id", LongType()),
                StructField(SEQUENCE_COLUMN, TimestampType()),
            ]
        )

    def clean(self, landed_df: DataFrame, clock: Clock) -> DataFrame:
        """Normalize values and add `inserted_at` (landing to bronze, before validation)."""
        return self.normalize(landed_df).withColumn("inserted_at", lit(clock.run_time))

    def enrich(self, valid_df: DataFrame, clock: Clock) -> DataFrame:
        """Add derived columns and `transformation_date` (bronze to silver)."""
        return self.derive(valid_df, clock.as_of).withColumn(
            "transformation_date", lit(clock.run_time)
        )

    def current(self, valid_df: DataFrame, as_of: date) -> DataFrame:
        """Return the latest valid row per key. Columns are derived after deduplication to reduce shuffle size."""
        return self.derive(
            scd.latest(
                drop_ingestion_metadata(valid_df), [self.key], SEQUENCE_COLUMN
            ).drop(SEQUENCE_COLUMN),
            as_of,
        )


def drop_ingestion_metadata(df: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns from a bronze or silver DataFrame."""
    return df.drop("file_id", "inserted_at", "transformation_date")
