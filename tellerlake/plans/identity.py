"""Entity resolution and link analysis: duplicate customers and customers who share accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    trim,
)

from tellerlake.layers.books import open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.operators.graph import connected_components, find_nearest_sources
from tellerlake.operators.joins import blocked_join, find_skewed_keys, salted_join
from tellerlake.operators.similarity import find_similar_texts
from tellerlake.sources.scratch import materialize


def duplicate_customer_candidates(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find all customer pairs with the same birth date and a name edit distance of at most `max_distance`."""
    customers_df = open_layers(spark, data_dir).customers()
    names_df = materialize(
        customers_df.select("customer_id", "dob", trim("name").alias("text")).filter(
            "text <> ''"
        )
    )
    other_names_df = names_df.toDF("other_id", "dob", "other_text")
    similar_names_df = find_similar_texts(names_df, ["dob"], "text", max_distance)
    pairs_df = blocked_join(
        materialize(similar_names_df.join(names_df, ["dob", "text"])),
        other_names_df,
        ["dob", "other_text"],
    )
    return pairs_df.filter("distance > 0 OR customer_id < other_id").select(
        least("customer_id", "other_id").alias("customer_id"),
        greatest("customer_id", "other_id").alias("other_customer_id"),
        "dob",
        col("distance").alias("name_distance"),
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, max_customers_per_contact: int = 20
) -> DataFrame:
    """Cluster customers linked, directly or transitively, by a current or past email or phone number.

    A contact shared by more than `max_customers_per_contact` customers is treated as a placeholder
    and creates no links. Each cluster's ID is its minimum `customer_id`.
    """
    valid_df = open_layers(spark, data_dir).valid(CUSTOMERS)
    # Valid emails contain "@" and phone numbers do not, so they can share a column without collisions.
    exploded_df = valid_df.select(
        "customer_id", explode(array("email", "phone_number")).alias("contact")
    )
    contacts_df = materialize(exploded_df.distinct())
    contact_stats_df = contacts_df.groupBy("contact").agg(
        count("*").alias("sharers"), F.min("customer_id").alias("first_sharer")
    )
    shared_contacts_df = contact_stats_df.filter(
        col("sharers").between(2, max_customers_per_contact)
    )
    # Link each customer only to the contact's minimum ID, which connects them all without generating every pair.
    edges_df = salted_join(
        contacts_df,
        shared_contacts_df,
        "contact",
        find_skewed_keys(contacts_df, "contact"),
        spread_by="customer_id",
    )

    components_df = connected_components(edges_df.select("customer_id", "first_sharer"))
    clusters_df = components_df.toDF("customer_id", "cluster_id", "cluster_size")
    all_customers_df = (
        contacts_df.select("customer_id")
        .distinct()
        .join(clusters_df, "customer_id", "left")
    )
    return all_customers_df.select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def risk_proximity(
    spark: SparkSession, data_dir: str, source_segment: str = "HIGH"
) -> DataFrame:
    """Find customers reachable from `source_segment` via shared accounts, with the nearest source and hop count."""
    transactions_df = open_layers(spark, data_dir).customer_transactions()
    account_holders_df = materialize(
        transactions_df.select("customer_id", "account_id", "risk_segment").distinct()
    )
    customers_df = account_holders_df.select("customer_id", "risk_segment").distinct()
    sources_df = account_holders_df.filter(
        col("risk_segment") == source_segment
    ).select("customer_id")
    reachable_df = find_nearest_sources(
        account_holders_df.select("customer_id", "account_id"), sources_df
    )
    return customers_df.join(
        reachable_df.toDF("customer_id", "hops", "source_customer_id"), "customer_id"
    )
