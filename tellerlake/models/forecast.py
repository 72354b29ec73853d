"""Forecast daily transaction counts for capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

from tellerlake.layers.books import open_layers
from tellerlake.layers.transactions import DIGITAL, PHYSICAL
from tellerlake.sources.scratch import materialize

CUTOFF = date(2026, 1, 31)


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = 28,
    half_life_weeks: float = 8.0,
) -> DataFrame:
    """Return forecast and actual daily transaction counts per channel type for the `horizon_days` after `cutoff`.

    Fits a linear trend to the weekly counts up to the cutoff and distributes the volume by each
    weekday's historical share. All history is used, with weights that halve every `half_life_weeks`,
    so very old outlier dates do not distort the fit.
    """
    transactions = open_layers(spark, data_dir).transactions()
    offset = datediff("txn_date", lit(cutoff)).alias("offset")
    daily_counts = materialize(transactions.groupBy("channel_type", offset).count())
    coefficients = _fit_weighted_least_squares(
        daily_counts.filter("offset <= 0"), half_life_weeks
    )

    date_spine = spark.range(1, horizon_days + 1).select(
        col("id").cast("int").alias("offset"),
        explode(lit([PHYSICAL, DIGITAL])).alias("channel_type"),
    )
    # Week 0 ends on the cutoff, so its midpoint is three days earlier.
    weeks_ago = -(col("offset") + 3) / 7
    weekly_forecast = col("level") + col("slope") * (weeks_ago - col("middle"))
    daily_forecast = greatest(
        weekly_forecast * get("weekday_shares", pmod("offset", 7)), lit(0.0)
    )
    return (
        date_spine.join(daily_counts, ["channel_type", "offset"], "left")
        .join(coefficients, "channel_type", "left")
        .select(
            "channel_type",
            date_add(lit(cutoff), "offset").alias("txn_date"),
            coalesce("count", lit(0)).alias("actual_count"),
            daily_forecast.alias("forecast_count"),
        )
    )


def _fit_weighted_least_squares(
    history: DataFrame, half_life_weeks: float
) -> DataFrame:
    """Fit weighted least squares in closed form. Weeks with no transactions are treated as missing, not zero."""
    # Zero-fill the other channel type for each day, so both are fitted on the same weeks.
    exploded = history.withColumn("fitted", explode(lit([PHYSICAL, DIGITAL])))
    count = when(col("fitted") == col("channel_type"), col("count")).otherwise(0)
    weekday_counts = (
        F.sum(when(pmod("offset", 7) == weekday, count).otherwise(0))
        for weekday in range(7)
    )
    weeks = exploded.groupBy(
        "fitted", floor(-col("offset") / 7).alias("weeks_ago")
    ).agg(F.sum(count).alias("total"), array(*weekday_counts).alias("weekdays"))
    # Measure age from the latest week with data, so the weights cannot all underflow to zero.
    weeks = weeks.withColumn(
        "age", col("weeks_ago") - F.min("weeks_ago").over(Window.partitionBy("fitted"))
    )
    age, total = col("age"), col("total")
    weight = F.pow(0.5, age / half_life_weeks)

    def weighted_avg(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = try_divide(
        weighted_avg(age * total) - weighted_avg(age) * weighted_avg(total),
        weighted_avg(age * age) - weighted_avg(age) ** 2,
    )
    return weeks.groupBy(col("fitted").alias("channel_type")).agg(
        weighted_avg(total).alias("level"),
        weighted_avg(col("weeks_ago")).alias("middle"),
        coalesce(slope, lit(0.0)).alias("slope"),
        array(
            *(
                try_divide(weighted_avg(col("weekdays")[day]), weighted_avg(total))
                for day in range(7)
            )
        ).alias("weekday_shares"),
    )
