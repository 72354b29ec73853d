"""Schema, normalization, data quality rules and derived columns for the account and transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, day, month, upper, year
from pyspark.sql.types import StructType

from tellerlake.functions.evaluation import evaluate_once
from tellerlake.functions.text import default_if_blank, recode
from tellerlake.layers.feed import UNKNOWN, Feed
from tellerlake.operators.expectations import Action, Rule, RuleSet, one_of, required

SCHEMA = (
    StructType()
    .add("account_id", "long")
    .add("customer_id", "long")
    .add("account_type", "string")
    .add("balance", "double")
    .add("txn_id", "long")
    .add("txn_date", "date")
    .add("txn_type", "string")
    .add("txn_amount", "double")
    .add("txn_channel", "string")
)

# Valid transaction types, their known misspellings, and the channels classified as physical.
DEBIT = "DEBIT"
CREDIT = "CREDIT"
MISSPELLED_TYPES = {"DEBITT": DEBIT, "CREDIIT": CREDIT}
PHYSICAL_CHANNELS = ("ATM", "BRANCH")
PHYSICAL = "PHYSICAL"
DIGITAL = "DIGITAL"

UPPER_CASED = ("account_type", "txn_type", "txn_channel")
_REQUIRED_COLUMNS = (
    "customer_id",
    "account_type",
    "balance",
    "txn_id",
    "txn_date",
    "txn_amount",
    "txn_channel",
)

RULES = RuleSet(
    Rule("valid_account_id", required("account_id"), Action.FAIL),
    *(Rule(f"valid_{column}", required(column)) for column in _REQUIRED_COLUMNS),
    Rule("valid_txn_type", one_of("txn_type", (DEBIT, CREDIT))),
    Rule(
        "valid_transaction",
        "(txn_type = 'DEBIT' AND txn_amount < 0) OR (txn_type = 'CREDIT' AND txn_amount > 0)",
    ),
)


def normalize_case(rows: DataFrame) -> DataFrame:
    """Uppercase the three categorical columns without trimming whitespace."""
    return rows.withColumns({name: upper(name) for name in UPPER_CASED})


def normalize(rows: DataFrame) -> DataFrame:
    """Normalize case, correct misspelled transaction types and default missing channels to `UNKNOWN`."""
    return normalize_case(rows).withColumns(
        {
            "txn_type": evaluate_once(recode(col("txn_type"), MISSPELLED_TYPES)),
            "txn_channel": default_if_blank(col("txn_channel"), UNKNOWN),
        }
    )


def derive(rows: DataFrame) -> DataFrame:
    """Add the channel type, transaction date parts and transaction direction."""
    return rows.withColumns(
        {
            "channel_type": recode(
                col("txn_channel"), dict.fromkeys(PHYSICAL_CHANNELS, PHYSICAL), DIGITAL
            ),
            "txn_year": year("txn_date"),
            "txn_month": month("txn_date"),
            "txn_day": day("txn_date"),
            "txn_direction": recode(col("txn_type"), {DEBIT: "OUT"}, "IN"),
        }
    )


TRANSACTIONS = Feed(
    name="transactions",
    fields=SCHEMA,
    key="txn_id",
    rules=RULES,
    normalize=normalize,
    derive=lambda rows, _as_of: derive(rows),
    landed_input="landing_transactions",
    waiting_input="transaction_csv",
)
