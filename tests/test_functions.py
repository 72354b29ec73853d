from __future__ import annotations

import math
import random
import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tellerlake.functions import emails
from tellerlake.functions.dates import utc_date
from tellerlake.functions.money import (
    added,
    to_decimal,
    exact_sum,
    round_to_cents,
    rounded_mean,
    rounded_sum,
    multiply_exact,
)
from tests.support import at, create_df, collect_sorted_tuples


def test_exact_sum_matches_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**14), 10**14)).scaleb(-2) for _ in range(500)]
    amounts += [Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-6) for _ in range(500)]
    df = create_df(spark, "amount double", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(exact_sum(col("amount"))).first()[
            0
        ] == sum(amounts)


def test_rounded_sum_rounds_half_away_from_zero(spark):
    df = create_df(
        spark,
        "id int, amount double",
        [(1, 1.005), (2, -2.675), (3, 0.004), (3, 0.001), (4, None)],
    )
    totals_df = df.groupBy("id").agg(rounded_sum(col("amount")))
    assert collect_sorted_tuples(totals_df) == [
        (1, 1.01),
        (2, -2.68),
        (3, 0.01),
        (4, 0.0),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_extreme_and_non_finite_amounts_do_not_affect_other_groups(spark, ansi):
    groups = {
        "huge": [1e17, 1e18],
        "cancelling": [1e21, 0.01, -1e21],
        "fine": [1.0049996],
        "nan": [1.0, math.nan],
        "infinite": [-math.inf],
        "beyond": [1e300, 2.0],
        "overflowing": [9e21] * 20,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_df(
        session,
        "id string, amount double",
        [(name, amount) for name in groups for amount in groups[name]],
    )
    totals_df = df.groupBy("id").agg(
        exact_sum(col("amount")).alias("total"), F.count("*").alias("n")
    )
    rounded_rows = collect_sorted_tuples(
        totals_df,
        "id",
        round_to_cents("total"),
        rounded_mean(totals_df.total, totals_df.n),
    )
    results = {name: values for name, *values in rounded_rows}
    expected_finite = {
        "huge": [1.1e18, 5.5e17],
        "cancelling": [0.01, 0.0],
        "fine": [1.0, 1.0],
    }
    assert {name: results.pop(name) for name in expected_finite} == expected_finite
    assert all(math.isnan(value) for values in results.values() for value in values)
    assert math.isnan(totals_df.agg(round_to_cents(added("total"))).first()[0])


def test_product_is_rounded_only_once(spark):
    assert (
        spark.range(1)
        .select(
            round_to_cents(multiply_exact(to_decimal(lit(-0.5024998)), col("id") + 2))
        )
        .first()[0]
        == -1.0
    )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.03", 2, 0.02),
        ("-0.03", 2, -0.02),
        ("0", 5, 0.0),
        ("49999.99", 10_000_000, 0.0),
        ("10", 3, 3.33),
    ],
)
def test_mean_is_rounded_only_once(spark, total, count, mean):
    assert (
        spark.range(1).select(rounded_mean(lit(Decimal(total)), lit(count))).first()[0]
        == mean
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2025-01-01 00:00:00",
        "2025-01-01 23:59:59.999999",
    ]
    df = create_df(
        spark, "instant timestamp", [(at(timestamp),) for timestamp in timestamps]
    )
    assert collect_sorted_tuples(df.select(utc_date("instant"))) == [
        (date(1969, 12, 31),),
        (date(2025, 1, 1),),
        (date(2025, 1, 1),),
    ]


def test_linear_email_pattern_is_equivalent_to_reference_pattern(spark):
    # Use one character from each character class that the patterns distinguish.
    hosts = (
        "".join(chars)
        for length in range(8)
        for chars in product("a1.@", repeat=length)
    )
    addresses = [f"x@{host}" for host in hosts] + [
        "_x@a.bc",
        "x_.-@a.bc",
        "@a.bc",
        "x+y@a.bc",
        "x@a\nbc",
        "x@a.bc\n",
    ]
    valid_df = create_df(spark, "email string", zip(addresses)).filter(
        col("email").rlike(emails.LINEAR_VALIDATION_PATTERN)
    )
    reference_pattern = re.compile(emails.VALIDATION_PATTERN, re.DOTALL)
    assert collect_sorted_tuples(valid_df) == sorted(
        (address,) for address in addresses if reference_pattern.fullmatch(address)
    )


def test_email_validation_handles_long_addresses(spark):
    # Synthetic hosts that would trigger catastrophic backtracking in a naive pattern.
    addresses = [
        (1, "a@" + "relay" * 20_000 + "."),
        (2, "a@" + "r." * 50_000 + "example"),
        (3, None),
    ]
    email = col("email")
    result_df = create_df(spark, "id int, email string", addresses).select(
        "id",
        email.rlike(emails.LINEAR_VALIDATION_PATTERN),
        emails.is_well_formed(email),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, False, False),
        (2, True, True),
        (3, None, False),
    ]
