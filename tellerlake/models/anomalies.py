"""Unsupervised anomaly scoring of transactions against per-customer baselines.

A baseline consists of additive statistics: moments of the log amount and booking day, separately
for debits and credits, and counts per channel and weekday. These are smoothed toward the customer's
peer group to stabilize short histories. Scoring is leave-one-out: each transaction is first
subtracted from the customer's own statistics, so an outlier cannot mask itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    struct,
    unix_date,
    weekday,
    when,
)

from tellerlake.layers.books import open_layers
from tellerlake.layers.feed import UNKNOWN
from tellerlake.layers.transactions import CREDIT
from tellerlake.operators.joins import find_skewed_keys, salted_join
from tellerlake.sources.scratch import materialize

# Minimum scale for log amounts and days, so customers with no variance are not flagged for tiny deviations.
_MIN_SCALES = {"size": 0.1, "day": 30.0}
# Log amounts and days are both heavy-tailed, so they are modelled with Student's t-distribution.
_DEGREES_OF_FREEDOM = 10


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, peer_weight: float = 5.0
) -> DataFrame:
    """Return each current transaction with its `anomaly_score` and `main_reason` (amount, channel or timing).

    The score is the sum of three surprisals. Each is the log-likelihood ratio of the customer's most
    likely value to the observed one, so 0 means completely typical. Timing covers the weekday and the
    distance from the customer's active period. Peers are customers with the same income range and
    preferred channel, and act as a prior worth `peer_weight` transactions.
    """
    if peer_weight <= 0:
        raise ValueError(f"peer_weight must be positive, not {peer_weight}")
    layers = open_layers(spark, data_dir)
    passthrough_cols = (
        "txn_id",
        "customer_id",
        "txn_date",
        "txn_amount",
        "txn_channel",
    )
    features = layers.transactions().select(
        *passthrough_cols,
        log(F.abs("txn_amount")).alias("size"),
        unix_date("txn_date").cast("double").alias("day"),
        (col("txn_type") == CREDIT).cast("int").alias("kind"),
        struct("customer_id", "txn_channel").alias("channel"),
        weekday("txn_date").alias("weekday"),
    )
    features = materialize(features)
    peer_group = concat_ws("/", "income_range", "preferred_channel")
    peer_groups = materialize(
        layers.customers().select("customer_id", peer_group.alias("group"))
    )
    enriched = layers.join_customers(
        features, _build_customer_baselines(features, peer_groups)
    )
    channel_surprisals = _compute_channel_surprisals(features, peer_groups, peer_weight)
    enriched = salted_join(
        enriched,
        channel_surprisals,
        "channel",
        find_skewed_keys(features, "channel"),
        spread_by="txn_id",
    )

    weekday_surprisal = _categorical_surprisal(
        "weekdays", col("weekday"), 7, peer_weight
    )
    surprisals = {
        "amount": _numeric_surprisal("size", peer_weight),
        "channel": col("channel_surprise"),
        "timing": weekday_surprisal + _numeric_surprisal("day", peer_weight),
    }
    scored = enriched.select(
        *passthrough_cols,
        *(
            surprisal.alias(f"{reason}_surprise")
            for reason, surprisal in surprisals.items()
        ),
    )
    components = {reason: col(f"{reason}_surprise") for reason in surprisals}
    max_component = greatest(*components.values())
    main_reason = coalesce(
        *(
            when(component == max_component, reason)
            for reason, component in components.items()
        )
    )
    return scored.withColumns(
        {"anomaly_score": sum(components.values()), "main_reason": main_reason}
    )


def _build_customer_baselines(features: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Return one row per customer with customer (`own`) and peer group (`peers`) sums, as structs of arrays."""
    # Array name -> (index column, array length, value to sum per transaction).
    agg_specs = {
        "counts": ("kind", 2, lit(1.0)),
        **{f"{feature}_sums": ("kind", 2, col(feature)) for feature in _MIN_SCALES},
        **{
            f"{feature}_squares": ("kind", 2, col(feature) * col(feature))
            for feature in _MIN_SCALES
        },
        "weekdays": ("weekday", 7, lit(1.0)),
    }
    customer_aggs, peer_aggs = [], []
    for name, (index_col, length, value) in agg_specs.items():
        sums = (
            F.sum(when(col(index_col) == i, value).otherwise(0.0))
            for i in range(length)
        )
        customer_aggs.append(array(*sums).alias(name))
        peer_aggs.append(
            array(*(F.sum(col("own")[name][i]) for i in range(length))).alias(name)
        )

    baselines = features.groupBy("customer_id").agg(struct(*customer_aggs).alias("own"))
    baselines = baselines.join(peer_groups, "customer_id", "left").fillna(
        {"group": UNKNOWN}
    )
    # Safe to broadcast: the quality rules allow four income ranges and four channels, so there are at most 17 groups.
    peer_baselines = broadcast(
        baselines.groupBy("group").agg(struct(*peer_aggs).alias("peers"))
    )
    return baselines.join(peer_baselines, "group").drop("group")


def _compute_channel_surprisals(
    features: DataFrame, peer_groups: DataFrame, peer_weight: float
) -> DataFrame:
    """Compute the equivalent of `_categorical_surprisal` per customer and channel, for any number of channels."""
    counts = features.groupBy("customer_id", "txn_channel").agg(count("*").alias("own"))
    counts = materialize(
        counts.join(peer_groups, "customer_id", "left").fillna({"group": UNKNOWN})
    )
    peer_counts = counts.groupBy("group", "txn_channel").agg(
        F.sum("own").alias("peers")
    )
    group_stats = peer_counts.groupBy("group").agg(
        F.sum("peers").alias("all_peers"), F.max("peers").alias("most_peers")
    )
    prior_scale = peer_weight / col("all_peers")
    weighted = counts.join(
        materialize(peer_counts.join(group_stats, "group")), ["group", "txn_channel"]
    ).withColumns(
        {
            "weight": col("own") + prior_scale * col("peers"),
            "peer_favourite": prior_scale * col("most_peers"),
        }
    )

    # Leave-one-out only lowers the scored transaction's channel, so the best alternative ranks first or second.
    rank_key = struct("weight", "txn_channel")
    weighted = weighted.join(
        weighted.groupBy("customer_id").agg(F.max(rank_key).alias("best")),
        "customer_id",
    )
    is_best = col("txn_channel") == col("best.txn_channel")
    second_best = (
        weighted.filter(~is_best)
        .groupBy("customer_id")
        .agg(F.max("weight").alias("second"))
    )
    max_other_weight = when(is_best, col("second")).otherwise(col("best.weight"))
    adjusted_weight = col("weight") - 1
    return weighted.join(second_best, "customer_id", "left").select(
        struct("customer_id", "txn_channel").alias("channel"),
        log(
            greatest(adjusted_weight, max_other_weight, "peer_favourite")
            / adjusted_weight
        ).alias("channel_surprise"),
    )


def _numeric_surprisal(feature: str, peer_weight: float) -> Column:
    """Return the Student's t surprisal of `feature` relative to the customer's mean for that transaction type."""
    value = col(feature)

    def estimate_moment(field: str, row_contribution: Column) -> Column:
        peer_moment = get(f"peers.{field}", "kind") / get("peers.counts", "kind")
        smoothed_sum = (
            get(f"own.{field}", "kind") - row_contribution + peer_weight * peer_moment
        )
        return smoothed_sum / (get("own.counts", "kind") - 1 + peer_weight)

    mean = estimate_moment(f"{feature}_sums", value)
    variance = greatest(
        estimate_moment(f"{feature}_squares", value * value) - mean**2,
        lit(_MIN_SCALES[feature] ** 2),
    )
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((value - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    )


def _categorical_surprisal(
    field: str, category: Column, n_categories: int, peer_weight: float
) -> Column:
    """Return the log ratio of the smoothed count of the customer's most frequent category to that of `category`."""
    customer_counts = col("own")[field]
    peer_counts = col("peers")[field]
    peer_total = col("peers.counts")[0] + col("peers.counts")[1]
    weights = [
        customer_counts[i]
        - (category == i).cast("int")
        + peer_weight * peer_counts[i] / peer_total
        for i in range(n_categories)
    ]
    return log(greatest(*weights) / get(array(*weights), category))
