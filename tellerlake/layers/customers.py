"""The customer feed: its schema, cleaning, quality rules and derived columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, length, lit, lower, upper
from pyspark.sql.types import StructType

from tellerlake.functions.dates import completed_years, months_until
from tellerlake.functions.emails import LINEAR_VALIDATION_PATTERN
from tellerlake.functions.evaluation import evaluate_once
from tellerlake.functions.text import default_if_blank, strip_phone_formatting, recode
from tellerlake.layers.feed import UNKNOWN, Feed
from tellerlake.operators.expectations import (
    Action,
    Rule,
    RuleSet,
    matching,
    one_of,
    required,
)

SCHEMA = (
    StructType()
    .add("customer_id", "long")
    .add("name", "string")
    .add("dob", "date")
    .add("gender", "string")
    .add("city", "string")
    .add("join_date", "date")
    .add("status", "string")
    .add("email", "string")
    .add("phone_number", "string")
    .add("preferred_channel", "string")
    .add("occupation", "string")
    .add("income_range", "string")
    .add("risk_segment", "string")
)

# The bank's allowed values and limits for cleaned data.
GENDERS = {"M": "MALE", "F": "FEMALE"}
CHANNELS = ("ONLINE", "MOBILE", "BRANCH", "ATM")
INCOME_RANGES = ("HIGH", "MEDIUM", "LOW", "VERY_HIGH")
RISK_SEGMENTS = ("LOW", "MEDIUM", "HIGH", UNKNOWN)
PHONE_LENGTH = 13
MIN_BIRTH_DATE = date(1900, 1, 1)

UPPERCASE_COLUMNS = (
    "name",
    "city",
    "status",
    "preferred_channel",
    "income_range",
    "risk_segment",
)

# The columns tracked in the SCD Type 2 customer history.
TRACKED_COLUMNS = ("city", "status", "income_range", "risk_segment")

# The columns that `derive` reads.
DERIVATION_INPUT_COLUMNS = ("dob", "join_date")


def normalize_case(rows: DataFrame) -> DataFrame:
    """Uppercase names and categories and lowercase the email. Values are not trimmed."""
    return rows.withColumns(
        {name: upper(name) for name in UPPERCASE_COLUMNS} | {"email": lower("email")}
    )


def normalize(rows: DataFrame) -> DataFrame:
    """Normalize case, gender, status and phone number, and add `phone_number_length`."""
    normalized_df = normalize_case(rows).withColumns(
        {
            "gender": recode(col("gender"), GENDERS, otherwise=UNKNOWN),
            "status": default_if_blank(col("status"), UNKNOWN),
            "phone_number": evaluate_once(strip_phone_formatting(col("phone_number"))),
        }
    )
    return normalized_df.withColumn("phone_number_length", length("phone_number"))


def customer_rules(
    channels: Sequence[str] = CHANNELS,
    income_ranges: Sequence[str] = INCOME_RANGES,
    risk_segments: Sequence[str] = RISK_SEGMENTS,
    phone_length: int = PHONE_LENGTH,
) -> RuleSet:
    """Build the quality rules for cleaned customer rows. Rule names are published, so their spelling must not change."""
    return RuleSet(
        Rule("valid_customer_id", required("customer_id"), Action.FAIL),
        Rule("valid_customer_name", required("name")),
        Rule("valid_dob", required("dob")),
        Rule("valid_city", required("city")),
        Rule("valid_join_date", required("join_date")),
        Rule("valid_email", matching("email", LINEAR_VALIDATION_PATTERN)),
        Rule("valid_phone", required("phone_number")),
        Rule("valid_channel", one_of("preferred_channel", channels)),
        Rule("valid_occupation", required("occupation")),
        Rule("valid_income_range", one_of("income_range", income_ranges)),
        Rule("valid_risk_segment", one_of("risk_segment", risk_segments)),
        Rule("valid_gender", required("gender"), Action.WARN),
        Rule("valid_status", required("status"), Action.WARN),
        Rule("valid_phone_number_lenght", f"phone_number_length = {phone_length:d}"),
    )


def derive(rows: DataFrame, as_of: date) -> DataFrame:
    """Add age and tenure at the `as_of` date and flag out-of-range birth dates. Age is floored; tenure is rounded."""
    tenure_months = months_until("join_date", as_of)
    return rows.withColumns(
        {
            "customer_age": completed_years("dob", as_of),
            "tenure_days": datediff(lit(as_of), "join_date"),
            "tenure_months": F.round(tenure_months),
            "tenure_years": F.round(tenure_months / 12),
            "dof_out_of_range_date_flag": ~col("dob").between(MIN_BIRTH_DATE, as_of),
        }
    )


CUSTOMERS = Feed(
    name="customers",
    fields=SCHEMA,
    key="customer_id",
    rules=customer_rules(),
    normalize=normalize,
    derive=derive,
    landed_input="landing_customers",
    waiting_input="customer_csv",
)
