"""Per-group linear models, fitted together by iteratively reweighted least squares (IRLS).

MLlib fits one model at a time. Here each iteration is a single aggregation over all examples, which
sums every group's normal equations on the map side; only those small systems are sent to Python.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, pandas_udf, struct, when

from fleetring.scale.joins import broadcast_if_small
from fleetring.scale.scratch import materialize


@dataclass(frozen=True)
class Loss:
    """A loss function, defined by expressions over an example's columns and its current ``score``.

    pull, weight: the negative gradient and second derivative of the loss with respect to the score.
    ridge: a fixed L2 penalty on the coefficients.
    prior_rows: a scale-invariant L2 penalty equivalent to this many average examples.
    max_step: the maximum L2 norm of the coefficient update in one iteration.
    """

    pull: Column
    weight: Column
    ridge: float = 1e-9
    prior_rows: float = 0.0
    max_step: float = math.inf


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def linear_score(features: Mapping[str, Column]) -> Column:
    """Return the dot product of the features and ``coefficients``, or null if there is no model."""
    return sum(
        (value * col(f"coefficients.{name}") for name, value in features.items()),
        lit(0.0),
    )


def fit_by_group(
    train_df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    loss: Loss,
    n_iterations: int,
) -> DataFrame:
    """Add fitted ``coefficients`` to ``groups_df``. The features and loss may reference its other columns."""
    feature_names = list(features)
    upper_indices = np.triu_indices(len(features))
    ridge = loss.ridge
    prior_rows = loss.prior_rows
    max_step = loss.max_step

    @pandas_udf(", ".join(f"{name} double" for name in feature_names))
    def update_coefficients(
        coefficients: pd.DataFrame,
        gram: pd.Series,
        neg_gradient: pd.Series,
        n_rows: pd.Series,
    ) -> pd.DataFrame:
        hessian = np.zeros((len(n_rows), len(feature_names), len(feature_names)))
        hessian[:, upper_indices[0], upper_indices[1]] = hessian[
            :, upper_indices[1], upper_indices[0]
        ] = np.stack(gram)
        penalty = (
            ridge
            + hessian.diagonal(axis1=1, axis2=2)
            * prior_rows
            / n_rows.to_numpy()[:, None]
        )
        rhs = np.stack(neg_gradient) - penalty * coefficients.to_numpy()
        step = np.linalg.solve(
            hessian + penalty[:, None] * np.eye(len(feature_names)), rhs[..., None]
        )[..., 0]
        step /= np.maximum(1, np.linalg.norm(step, axis=1, keepdims=True) / max_step)
        # Round to float32 so the result does not depend on summation order.
        return (coefficients + step).astype("float32").astype("float64")

    gram_sql = ", ".join(
        f"sum(_weight * _x{i} * _x{j})" for i, j in zip(*upper_indices)
    )
    neg_gradient_sql = ", ".join(
        f"sum(_pull * _x{i})" for i in range(len(feature_names))
    )
    feature_cols = {f"_x{i}": value for i, value in enumerate(features.values())}
    score = linear_score(dict(zip(feature_names, map(col, feature_cols))))
    updated_coefficients = update_coefficients(
        "coefficients",
        expr(f"array({gram_sql})"),
        expr(f"array({neg_gradient_sql})"),
        count("*"),
    )

    model_df = materialize(
        groups_df.withColumn(
            "coefficients", struct(*map(lit(0.0).alias, feature_names))
        )
    )
    for _ in range(n_iterations):
        model_df = materialize(
            train_df.join(broadcast_if_small(model_df), list(keys))
            .withColumns(feature_cols)
            .withColumn("score", score)
            .withColumns({"_weight": loss.weight, "_pull": loss.pull})
            .groupBy(*model_df.columns)
            .agg(updated_coefficients.alias("_improved"))
            .select(*groups_df.columns, col("_improved").alias("coefficients"))
        )
    return model_df
