"""Shared classifier utilities for train/test splitting, fitting and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    when,
)

from tellerlake.sources.scratch import materialize

TRAIN = "train"
TEST = "test"

# Hold out one in every N customers. Splitting by id keeps the assignment deterministic across runs.
_HOLDOUT_MODULUS = 5


def split() -> Column:
    return when(col("customer_id") % _HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy `condition`."""
    return count_if(condition) / count("*")


def with_probabilities(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    classes: int,
) -> DataFrame:
    """Fit a logistic regression on the rows whose `split` is train, and score all rows.

    `label` ranges from 0 to `classes` - 1. Returns `passthrough_cols` and a `probabilities` array.
    If there are no training rows, the probabilities are uniform.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    examples = materialize(
        df.select(
            *passthrough_cols,
            feature_array.alias("values"),
            label.cast("double").alias("label"),
        )
    )
    train_df = examples.filter(col("split") == TRAIN).withColumn(
        "features", array_to_vector("values")
    )
    if train_df.isEmpty():
        return examples.select(
            *passthrough_cols,
            array_repeat(lit(1 / classes), classes).alias("probabilities"),
        )

    # Set the class count explicitly so that classes missing from the training data still appear in the output.
    train_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )
    model = LogisticRegression(
        family="multinomial", maxIter=50, regParam=1e-3, tol=1e-4
    ).fit(train_df)
    scored = examples.withColumn("margins", _margins(model, col("values")))
    return scored.select(
        *passthrough_cols,
        _softmax([col("margins")[i] for i in range(classes)]).alias("probabilities"),
    )


def _margins(model: LogisticRegressionModel, features: Column) -> Column:
    """Compute margins as column expressions. `model.transform` serializes the session into tasks, which can fail."""
    class_params = zip(
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
    )
    margins = (
        sum(features[i] * weight for i, weight in enumerate(weights)) + bias
        for weights, bias in class_params
    )
    return array(*margins)


def _softmax(margins: list[Column]) -> Column:
    # A model trained on a single class gives that class an infinite margin.
    max_margin = greatest(*margins)
    exp_margins = [
        when(margin == max_margin, 1.0).otherwise(exp(margin - max_margin))
        for margin in margins
    ]
    return array(*(exp_margin / sum(exp_margins) for exp_margin in exp_margins))
