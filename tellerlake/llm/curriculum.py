"""Mix sources by weights that change over the course of training, in built-in functions.

A source's schedule lists its weight at evenly spaced moments from the start of training (0) to its
end (1), with straight lines in between. The area under it decides how many words the source gives,
and the area up to a moment how many of them are due by then. A source's documents, shuffled by a
hash and repeated as needed, form a stream of words; inverting the cumulative demand turns a
document's offset in that stream into its training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    raise_error,
    regexp_count,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tellerlake.llm import corpus
from tellerlake.operators.ordered import with_running_total
from tellerlake.operators.partitioning import get_bucket_count
from tellerlake.sources.scratch import materialize

# Mean weights of 1, 2 and 3. Training starts near an even mix and leans ever more to the heavy sources.
DEFAULT_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
_ADDED_COLUMNS = ("size", "source_size", "target", "positions")


def assign_round_robin_schedules(
    docs: DataFrame, ramps: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """A `schedule` for each `source`: the `ramps` in turn, over the sources by code point with null last."""
    sources = materialize(
        docs.select("source", _source_key().alias("source_key")).distinct()
    )
    ranked = with_running_total(sources, [], ["source_key"], lit(1))
    choices = array(
        *(array(*(lit(float(weight)) for weight in ramp)) for ramp in ramps)
    )
    return ranked.select(
        "source",
        choices[(col("total_before") % len(ramps)).cast("int")].alias("schedule"),
    )


def assign_training_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Every row of `docs`, with its `size` in words, its source's `source_size` and `target`, and `positions`.

    `schedules` has one row per `source`, with a `schedule` of two or more weights, none negative. The
    sources share `budget_share` of all words by the areas under their schedules. No target exceeds
    `max_epochs` times its source's size; the excess goes to the others by weight. `positions` holds
    one moment from 0 to 1 for each time the mix takes the document. Documents are taken whole, however
    long, so a source misses its target by at most half of one. Only the `carried` columns are shuffled.

    A null source is a source of its own, and one without a schedule gives nothing. A null or empty
    text is never taken. Repeated rows count as separate documents, and ids may be null. The result
    depends on `seed` but not on partitioning. Columns named like the four added ones are replaced, and
    an empty table gives an empty result.
    """
    draw = xxhash64(lit(seed), "doc_id", "text")
    drawn = docs.drop(*_ADDED_COLUMNS).select(
        struct(*carried).alias("document"),
        _source_key().alias("source_key"),
        regexp_count(corpus.or_empty("text"), lit(corpus.WORD_PATTERN))
        .cast("long")
        .alias("size"),
        draw.alias("draw"),
        # The leading bits of the draw cut a source's order into lanes that separate tasks can add up.
        shiftright(draw, 64 - get_bucket_count(docs).bit_length()).alias("lane"),
    )
    lanes = materialize(
        drawn.groupBy("source_key", "lane").agg(F.sum("size").alias("lane_size"))
    )
    sources = lanes.groupBy("source_key").agg(F.sum("lane_size").alias("source_size"))
    lane_start = _exclusive_running_sum("lane_size", ["source_key"], "lane")
    plan = lanes.withColumn("lane_start", lane_start).join(
        _with_source_targets(sources, schedules, budget_share, max_epochs), "source_key"
    )

    offset = col("lane_start") + _exclusive_running_sum(
        "size", ["source_key", "lane"], "draw"
    )
    located = drawn.join(materialize(plan), ["source_key", "lane"]).withColumn(
        "middle", offset + col("size") / 2
    )
    epochs = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    due = F.filter(epochs, lambda middle: (middle < col("target")) & (col("size") > 0))
    positions = transform(
        due,
        lambda middle: schedule_inverse_cdf(col("schedule"), middle / col("target")),
    )
    return located.withColumn("positions", positions).select(
        "document.*", *_ADDED_COLUMNS
    )


def sort_for_training(placed: DataFrame) -> DataFrame:
    """One row per entry of `positions`, as `position`, range-partitioned and sorted by it. Ties go by id."""
    copies = placed.withColumn("position", explode_outer("positions")).drop("positions")
    return copies.filter(isnotnull("position")).orderBy("position", "doc_id", "source")


def schedule_inverse_cdf(schedule: Column, share: Column) -> Column:
    """The moment, from 0 to 1, at which the area under `schedule` reaches `share` (above 0) of the whole."""

    def invert(areas: Column) -> Column:
        wanted = share * element_at(areas, -1)

        def within(stretch: Column) -> Column:
            rest = wanted - areas[stretch]
            weight = schedule[stretch]
            slope = schedule[stretch + 1] - weight
            # The root of weight * x + slope * x^2 / 2 = rest, in the form that also holds for a flat stretch.
            root = (
                2
                * rest
                / (
                    weight
                    + sqrt(greatest(weight * weight + 2 * slope * rest, lit(0.0)))
                )
            )
            return (stretch + root) / (size(schedule) - 1)

        return corpus.let(size(F.filter(areas, lambda area: area < wanted)) - 1, within)

    return corpus.let(_cumulative_areas(schedule), invert)


def _cumulative_areas(schedule: Column) -> Column:
    """The area under the schedule up to each of its points, with the points one apart."""
    return aggregate(
        corpus.window_starts(schedule, 2),
        array(lit(0.0)),
        lambda areas, at: array_append(
            areas, areas[at] + (schedule[at] + schedule[at + 1]) / 2
        ),
    )


def _with_source_targets(
    sources: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `schedule` and `target`: the lesser of its limit and its weight times a common level."""
    schedule = col("schedule").cast("array<double>")
    usable = (size(schedule) >= 2) & forall(schedule, lambda weight: weight >= 0)
    checked = when(usable, schedule).otherwise(
        raise_error("a schedule needs two or more weights, none negative")
    )
    given = schedules.groupBy(_source_key().alias("source_key")).agg(
        F.max(checked).alias("schedule")
    )
    mean_weight = element_at(_cumulative_areas(col("schedule")), -1) / (
        size("schedule") - 1
    )
    weighted = materialize(
        sources.join(given, "source_key", "left").withColumns(
            {
                "weight": coalesce(mean_weight, lit(0.0)),
                "limit": max_epochs * col("source_size"),
            }
        )
    )
    budget = budget_share * (weighted.agg(F.sum("source_size")).first()[0] or 0)

    # Raising the level fills some sources, whose excess raises it again, until no further one is full.
    level, previous = 0.0, -1.0
    while level > previous * (1 + 1e-12):
        is_full = col("limit") <= level * col("weight")
        shares = weighted.agg(
            F.sum(when(is_full, col("limit"))), F.sum(when(~is_full, col("weight")))
        )
        taken, weight_left = shares.first()
        previous = level
        level = (budget - (taken or 0)) / weight_left if weight_left else level
    target = least(col("limit").cast("double"), level * col("weight"))
    return weighted.select(
        "source_key", "source_size", "schedule", target.alias("target")
    )


def _exclusive_running_sum(amount: str, keys: Sequence[str], order: str) -> Column:
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(so_far) - col(amount)


def _source_key() -> Column:
    """Never null, and ordered like the sources with null last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
