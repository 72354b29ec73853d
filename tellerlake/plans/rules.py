"""Apply data quality rules and report the results."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
)

from tellerlake.functions.emails import is_well_formed
from tellerlake.functions.text import join_true_flag_names
from tellerlake.layers.books import Layers, open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.feed import Feed
from tellerlake.layers.feeds import union_feeds
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators.expectations import Action, Rule, RuleSet

logger = logging.getLogger(__name__)

# Range checks on cleaned transactions, as (name, predicate, action). The second predicate compares
# midnight UTC on the transaction date with the export time, regardless of the session time zone.
RANGE_RULES = (
    ("amount_in_range", "abs(txn_amount) <= 10000", "drop"),
    (
        "not_future_dated",
        "unix_date(txn_date) * 86400L <= unix_seconds(exported_at)",
        "drop",
    ),
    ("known_channel", "txn_channel <> 'UNKNOW'", "warn"),
    ("not_overdrawn", "balance >= 0", "warn"),
)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that pass and fail each rule in both feeds. A null result counts as a failure."""
    layers = open_layers(spark, data_dir)
    return union_feeds(lambda feed: feed.rules.metrics(layers.cleaned(feed)))


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer row with the warn rules it fails before missing values are filled, and log counts."""
    rules = CUSTOMERS.rules.only(Action.WARN)
    raw_customers = open_layers(spark, data_dir).landed(CUSTOMERS)
    for rule, violations in (
        raw_customers.agg(*rules.violation_counts()).first().asDict().items()
    ):
        logger.log(
            logging.WARNING if violations else logging.INFO,
            "%d raw customer rows violate %s",
            violations,
            rule,
        )
    warnings = join_true_flag_names(rules.failures(include_undecided=True))
    return raw_customers.select(
        "customer_id", "file_id", "gender", "status", warnings.alias("warnings")
    )


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the drop rules keep and remove for each source file."""
    layers = open_layers(spark, data_dir)
    flagged = union_feeds(
        lambda feed: layers.cleaned(feed).select(
            "file_id", feed.rules.violates(Action.DROP).alias("dropped")
        )
    )
    is_dropped = col("dropped")
    return flagged.groupBy("feed", "file_id").agg(
        count_if(~is_dropped).alias("kept_rows"),
        count_if(is_dropped).alias("dropped_rows"),
    )


def custom_rule_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Iterable[tuple[str, str, str]] = RANGE_RULES,
) -> DataFrame:
    """Validate cleaned transactions against custom `rules` instead of the built-in ones.

    Writes the rows that pass, then quarantines and returns those for which a rule is false or null, so
    that a null cannot exclude a row from both tables. A row that fails only warn rules appears in both.
    """
    rule_set = RuleSet(*(Rule(*rule) for rule in rules))
    cleaned = open_layers(spark, data_dir).cleaned(TRANSACTIONS)
    lake = Lakehouse(spark, lake_dir)
    valid_table = lake.versioned_table(
        "custom/transactions_cleaned", "Rows that meet custom rules"
    )
    valid_table.replace(rule_set.enforce(cleaned))

    quarantined = rule_set.quarantine(cleaned, include_undecided=True).select(
        *TRANSACTIONS.fields.names,
        "file_id",
        join_true_flag_names(rule_set.failures()).alias("failed_rules"),
        join_true_flag_names(
            {rule.name: rule.verdict().isNull() for rule in rule_set}
        ).alias("undecided_rules"),
        rule_set.passes().alias("kept"),
    )
    quarantine_table = lake.versioned_table(
        "custom/transactions_quarantine", "Rows that do not meet custom rules"
    )
    quarantine_table.replace(quarantined)
    return quarantine_table.read()


def is_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw email with its format check and quality rule results. Either can pass while the other fails."""
    raw_customers = open_layers(spark, data_dir).landed(CUSTOMERS)
    return CUSTOMERS.normalize(
        raw_customers.withColumn("raw_email", col("email"))
    ).select(
        "customer_id",
        "file_id",
        col("raw_email").alias("email"),
        is_well_formed(col("raw_email")).alias("is_valid"),
        CUSTOMERS.rules["valid_email"].verdict().alias("passes_rule"),
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ID, record ID and failed rules of every quarantined row in both feeds."""
    quarantined = _get_quarantined_rows(open_layers(spark, data_dir))
    return quarantined.withColumn("failed_rules", array_join("failed_rules", ","))


def failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined rows that failed each rule, and those that failed only that rule."""
    failures = _get_quarantined_rows(open_layers(spark, data_dir)).withColumn(
        "rule", explode("failed_rules")
    )
    return failures.groupBy("feed", "rule").agg(
        count("*").alias("row_count"),
        count_if(size("failed_rules") == 1).alias("sole_cause_count"),
    )


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that remain after cleaning in each column of both feeds."""
    layers = open_layers(spark, data_dir)

    def count_nulls(feed: Feed) -> DataFrame:
        counts = layers.cleaned(feed).agg(
            *(count_if(isnull(name)).alias(name) for name in feed.fields.names)
        )
        return counts.unpivot([], None, "column_name", "row_count")

    return union_feeds(count_nulls)


def rule_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail the email rule, by email address."""
    return _count_rejected_values(
        open_layers(spark, data_dir), CUSTOMERS, {"valid_email": "email"}
    )


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each allowed-values rule, by rejected value."""
    layers = open_layers(spark, data_dir)
    column_by_rule = {
        "valid_channel": "preferred_channel",
        "valid_income_range": "income_range",
        "valid_risk_segment": "risk_segment",
    }
    return _count_rejected_values(layers, CUSTOMERS, column_by_rule).unionByName(
        _count_rejected_values(layers, TRANSACTIONS, {"valid_txn_type": "txn_type"})
    )


def rule_phone_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose cleaned phone number has an invalid length, by length."""
    return _count_rejected_values(
        open_layers(spark, data_dir),
        CUSTOMERS,
        {"valid_phone_number_lenght": "phone_number_length"},
    )


def rule_amount_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail the amount sign rule, by transaction type."""
    return _count_rejected_values(
        open_layers(spark, data_dir), TRANSACTIONS, {"valid_transaction": "txn_type"}
    )


def _get_quarantined_rows(layers: Layers) -> DataFrame:
    return union_feeds(
        lambda feed: layers.quarantined(feed).select(
            "file_id", col(feed.key).alias("record_id"), "failed_rules"
        )
    )


def _count_rejected_values(
    layers: Layers, feed: Feed, column_by_rule: dict[str, str]
) -> DataFrame:
    rule_results = [
        struct(
            lit(rule).alias("rule"),
            col(column).cast("string").alias("value"),
            feed.rules[rule].violated().alias("violated"),
        )
        for rule, column in column_by_rule.items()
    ]
    violations = (
        layers.cleaned(feed).select(inline(array(*rule_results))).filter("violated")
    )
    return violations.groupBy("rule", "value").agg(count("*").alias("row_count"))
