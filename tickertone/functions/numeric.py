"""Arithmetic that is safe on missing values, zero denominators and large exponents."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.schemas import quoted

UP_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    if isinstance(value, str):
        return F.expr(
            f"IF(abs({quoted(value)}) < double('Infinity'), {quoted(value)}, NULL)"
        )
    return F.when(F.abs(value) < math.inf, value)


def total(terms: Sequence[Column]) -> Column:
    return reduce(operator.add, terms)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def up_label(
    probability: Column | str, threshold: Column | float = UP_THRESHOLD
) -> Column:
    """Return 1 if the probability of Up is at least the threshold, else 0."""
    return (as_column(probability) >= threshold).cast("int")


def log_loss(
    label: Column | str = "label", probability: Column | str = "pred_prob"
) -> Column:
    """Compute the per-row log loss, clipping the true-class probability to avoid log(0)."""
    probability = as_column(probability)
    true_class_prob = F.when(as_column(label) == 1, probability).otherwise(
        1.0 - probability
    )
    return -F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))


def softmax(logits: Mapping[str, Column]) -> dict[str, Column]:
    """Return class probabilities keyed by logit name. The maximum logit is subtracted to avoid overflow."""
    max_logit = F.greatest(*logits.values())
    exp_logits = {name: F.exp(logit - max_logit) for name, logit in logits.items()}
    exp_sum = total(list(exp_logits.values()))
    return {name: exp_logit / exp_sum for name, exp_logit in exp_logits.items()}


def argmax_name(values: Mapping[str, Column]) -> Column:
    """Return the name of the largest value. Ties resolve to the name listed first."""
    max_value = F.greatest(*values.values())
    return F.coalesce(
        *[F.when(value == max_value, name) for name, value in values.items()]
    )
