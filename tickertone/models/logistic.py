"""Ridge-penalised logistic regression using Newton's method.

With few terms, a single aggregation computes the gradient and the full Hessian, and about six passes converge
to full precision. A quasi-Newton solver needs many times more passes on these nearly collinear features.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.aggregates import is_non_constant
from tickertone.functions.numeric import finite
from tickertone.operators.skew import join_skewed
from tickertone.schemas import FEATURES, require_columns
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import RollingCheckpoint, materialize, staged

_MAX_ITERATIONS = 100
# Both tolerances are relative to the objective, so they apply at any row count.
_SUMMATION_TOLERANCE = 1e-9
_CONVERGENCE_TOLERANCE = 1e-20
# Probabilities are clipped this far from 0 and 1 before conversion to log odds.
_PROBABILITY_MARGIN = 0.001


def fit_logistic(
    df: DataFrame, terms: Sequence[str], penalties: Sequence[float]
) -> tuple[np.ndarray, int]:
    """Fit a ridge-penalised logistic regression and return the coefficients and the row count.

    Minimises total log loss plus half the penalty-weighted sum of squared coefficients. The coefficients and
    ``penalties`` have one entry per term, followed by one for the intercept. A step that overshoots is halved.
    """
    aggregates = _newton_sums(terms)
    ridge = np.diag(np.array(penalties, float))
    coefficients = best_coefficients = np.zeros(len(penalties))
    best_objective = math.inf
    with staged(df.select("label", *terms)) as train_df:
        for _ in range(_MAX_ITERATIONS):
            totals = (
                _with_fitted_values(
                    train_df.withColumn("coefficients", F.lit(coefficients.tolist())),
                    terms,
                )
                .agg(*aggregates)
                .first()
            )
            objective = totals.loss + coefficients @ ridge @ coefficients / 2
            if objective > best_objective * (1 + _SUMMATION_TOLERANCE):
                coefficients = (coefficients + best_coefficients) / 2
                continue
            hessian, upper_indices = np.zeros_like(ridge), np.triu_indices_from(ridge)
            hessian[upper_indices] = hessian.T[upper_indices] = totals.curvature
            gradient = totals.gradient + ridge @ coefficients
            step = np.linalg.solve(hessian + ridge, gradient)
            best_coefficients, best_objective, coefficients = (
                coefficients,
                objective,
                coefficients - step,
            )
            if gradient @ step <= objective * _CONVERGENCE_TOLERANCE:
                return coefficients, totals.row_count
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def fit_linear_direction_weights(
    labelled_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit a linear model on standardised features, using only complete rows, and return its coefficients.

    The intercept is not penalised, so a solution exists only if both labels occur. Otherwise the result is empty.
    """
    require_columns(labelled_df, ["label", *features], "training rows")
    schema = {"term": "string", "coefficient": "double", "row_count": "bigint"}
    complete_df = labelled_df.select(
        "label", *[finite(name).alias(name) for name in features]
    ).dropna()
    moments = [
        F.array(F.avg(name), F.when(is_non_constant(name), F.stddev_pop(name)))
        for name in features
    ]
    has_both_labels, *stats = complete_df.agg(
        is_non_constant("label"), *moments
    ).first()
    if not has_both_labels:
        return create_local_dataframe(labelled_df.sparkSession, [], schema)

    standardised = {
        name: (F.col(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in zip(features, stats)
    }
    coefficients, row_count = fit_logistic(
        complete_df.withColumns(standardised), features, [1] * len(features) + [0]
    )
    term_rows = zip(
        [*features, "intercept"], coefficients.tolist(), itertools.repeat(row_count)
    )
    return create_local_dataframe(labelled_df.sparkSession, term_rows, schema)


def fit_platt_scaling(
    predictions_df: DataFrame, group_col: str = "model_name"
) -> DataFrame:
    """Fit a slope and intercept on each model's log odds to calibrate its probabilities (Platt, 1999).

    All models are optimised together with the solver state in a DataFrame, so this scales to any number of models.
    """
    probability = F.least(
        F.greatest("pred_prob", F.lit(_PROBABILITY_MARGIN)),
        F.lit(1 - _PROBABILITY_MARGIN),
    )
    log_odds_df = predictions_df.select(
        group_col, "label", F.log(probability / (1 - probability)).alias("log_odds")
    )

    def aggregate_newton_sums(df: DataFrame) -> DataFrame:
        return (
            _with_fitted_values(df, ["log_odds"])
            .groupBy(group_col)
            .agg(*_newton_sums(["log_odds"]))
        )

    with staged(log_odds_df) as train_df, RollingCheckpoint() as checkpoint:
        # Start from the identity transform so that the first pass measures the uncalibrated loss.
        identity, loss = F.lit([1.0, 0.0]), F.col("loss")
        initial_state = {
            "coefficients": identity,
            "best": identity,
            "best_objective": F.lit(math.inf),
        }
        initial_sums_df = aggregate_newton_sums(
            train_df.withColumn("coefficients", identity)
        )
        state_df = initial_sums_df.withColumns(
            {
                **initial_state,
                "rows": F.col("row_count"),
                "start_loss": loss,
                "best_loss": loss,
            }
        )
        state_df = checkpoint.pass_on(_apply_newton_step(state_df, group_col))
        for _ in range(_MAX_ITERATIONS):
            pending_df = state_df.filter(~F.col("converged"))
            if pending_df.isEmpty():
                coefficient_exprs = (
                    "coefficients[0] AS slope",
                    "coefficients[1] AS intercept",
                )
                loss_exprs = (
                    "start_loss / rows AS log_loss_before",
                    "best_loss / rows AS log_loss_after",
                )
                return materialize(
                    state_df.selectExpr(
                        group_col, "rows AS row_count", *coefficient_exprs, *loss_exprs
                    ),
                    "calibration",
                )
            sums_df = aggregate_newton_sums(
                join_skewed(
                    train_df, pending_df.select(group_col, "coefficients"), [group_col]
                )
            )
            updated_df = _apply_newton_step(
                join_skewed(pending_df, sums_df, [group_col]), group_col
            )
            state_df = checkpoint.pass_on(
                updated_df.unionByName(state_df.filter("converged"))
            )
    raise ArithmeticError(f"calibration did not converge in {_MAX_ITERATIONS} passes")


def _apply_newton_step(state_df: DataFrame, group_col: str) -> DataFrame:
    """Apply one ``fit_logistic`` step to each row, for two coefficients with penalty 1, using Cramer's rule."""
    current, best, loss_gradient, hessian = map(
        F.col, ("coefficients", "best", "gradient", "curvature")
    )
    objective = F.col("loss") + (current[0] ** 2 + current[1] ** 2) / 2
    gradient = loss_gradient[0] + current[0], loss_gradient[1] + current[1]
    a = hessian[0] + 1
    b = hessian[1]
    c = hessian[2] + 1
    step = (c * gradient[0] - b * gradient[1]) / (a * c - b * b), (
        a * gradient[1] - b * gradient[0]
    ) / (a * c - b * b)
    improved = objective <= F.col("best_objective") * (1 + _SUMMATION_TOLERANCE)
    next_coefficients = [
        F.when(improved, current[i] - step[i]).otherwise((current[i] + best[i]) / 2)
        for i in (0, 1)
    ]
    best_updates = {
        "best": current,
        "best_objective": objective,
        "best_loss": F.col("loss"),
    }
    return state_df.select(
        *[
            group_col,
            "rows",
            "start_loss",
            F.array(*next_coefficients).alias("coefficients"),
        ],
        *[
            F.when(improved, value).otherwise(F.col(name)).alias(name)
            for name, value in best_updates.items()
        ],
        (
            improved
            & (
                gradient[0] * step[0] + gradient[1] * step[1]
                <= objective * _CONVERGENCE_TOLERANCE
            )
        ).alias("converged"),
    )


def _with_fitted_values(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    margin = " + ".join(
        f"coefficients[{index}] * {term}" for index, term in enumerate([*terms, "1"])
    )
    return df.withColumn("margin", F.expr(margin)).withColumn(
        "fitted", F.expr("1 / (1 + exp(-margin))")
    )


def _newton_sums(terms: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the row count, log loss, gradient and upper triangle of the Hessian."""
    inputs = [*terms, "1"]
    gradient = ", ".join(f"sum((fitted - label) * {term})" for term in inputs)
    pairs = itertools.combinations_with_replacement(inputs, 2)
    hessian = ", ".join(f"sum(fitted * (1 - fitted) * {a} * {b})" for a, b in pairs)
    loss = "sum(greatest(margin, 0) - label * margin + log1p(exp(-abs(margin))))"
    aggregates = {
        "row_count": "count(*)",
        "loss": loss,
        "gradient": f"array({gradient})",
        "curvature": f"array({hessian})",
    }
    return [F.expr(expr).alias(name) for name, expr in aggregates.items()]
