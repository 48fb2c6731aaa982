"""Aggregate expressions composed from Spark built-ins, so they support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numeric import as_column
from tickertone.schemas import quoted


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy the condition."""
    return F.avg(condition.cast("double"))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.expr(
        f"try_divide(sum({quoted(value_col)} * {quoted(weight_col)}), sum({quoted(weight_col)}))"
    )


def compound_growth(returns: Column | str) -> Column:
    """Compound the returns into a growth factor. A return of -1 gives exactly 0."""
    return F.product(1.0 + as_column(returns))


def first_non_null(value_col: str, order_col: str) -> Column:
    """Return the first non-null value, ordered by ``order_col``."""
    return F.min_by(value_col, F.when(F.isnotnull(value_col), F.col(order_col)))


def last_non_null(value_col: str, order_col: str) -> Column:
    """Return the last non-null value, ordered by ``order_col``."""
    return F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(order_col)))


def is_non_constant(value_col: Column | str) -> Column:
    """Return whether the values differ. Comparing min and max avoids the floating-point error of a variance check."""
    return F.min(value_col) < F.max(value_col)


def sample_std(value_col: Column | str) -> Column:
    """Return the sample standard deviation: null for a single value, exactly 0 for constant values."""
    return F.when(is_non_constant(value_col), F.stddev_samp(value_col)).when(
        F.count(value_col) > 1, 0.0
    )


def pearson_corr(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Neither column may contain nulls."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
