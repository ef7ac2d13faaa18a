"""Generalised linear models on the ``inputs`` array and the ``label`` of a DataFrame.

They are fitted from sums over all rows, without sampling or random starts, so reruns agree.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from yearbook.functions.numeric import ColumnLike

RIDGE_PENALTY = 1e-3
PRIOR_WEIGHT = 1e-3
PREDICTION_DECIMALS = 6

Model = GeneralizedLinearRegressionModel


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Limit an input to its plausible range, so that a slipped digit cannot steer a fit. Null stays null."""
    return when(
        isnotnull(value), least(greatest(value, lit(float(low))), lit(float(high)))
    )


def fit(examples: DataFrame, width: int, family: str) -> Model:
    """Fit a ``gaussian`` or ``binomial`` model to examples with ``width`` inputs each.

    A faint prior, one neutral example for each of the labels 0 and 1, keeps the fit defined when there
    are no examples or all have the same label.
    """
    labels = examples.sparkSession.range(2, numPartitions=1)
    prior = labels.select(
        array_repeat(lit(0.0), width), col("id").cast("double"), lit(PRIOR_WEIGHT)
    )
    rows = examples.select(
        "inputs", col("label").cast("double"), lit(1.0).alias("weight")
    ).union(prior)
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, weightCol="weight"
    )
    return estimator.fit(rows.withColumn("features", array_to_vector(col("inputs"))))


def save_and_reload(model: Model, folder: str) -> Model:
    """Save the model in a new ``folder``, and return it as loaded from there."""
    model.save(folder)
    return Model.load(folder)


def prediction_expr(model: Model) -> Column:
    """The model as a plain expression over ``inputs``, which stays inside generated code."""
    terms = (
        f"({weight!r}d) * inputs[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    score = expr(" + ".join([f"({model.intercept!r}d)", *terms]))
    return logistic(score) if model.getFamily() == "binomial" else score


def logistic(score: Column) -> Column:
    """Log odds as a probability."""
    return 1 / (1 + exp(-score))
