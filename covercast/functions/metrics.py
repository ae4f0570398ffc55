"""Aggregate expressions for forecast error and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from covercast.functions import ColumnOrName, as_column
from covercast.functions.numbers import finite_or_null, is_finite, log_target


def mse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the mean squared error over rows where both values are non-null."""
    error = as_column(predicted).cast("double") - as_column(actual)
    return F.avg(error * error)


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    return F.sqrt(mse(actual, predicted))


def rmsle(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the RMSE between ``ln(1 + actual)`` and ``ln(1 + predicted)``.

    Negative values fail the job, so clip forecasts first. Without this check, their logarithm
    could be null, silently excluding the worst forecasts from the score.
    """
    return rmse(_checked_log(as_column(actual)), _checked_log(as_column(predicted)))


def _checked_log(value: Column) -> Column:
    error = F.raise_error("RMSLE is undefined for negative values")
    return F.when(value < 0, error).otherwise(log_target(value))


def peak_gap(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute ``max(actual) - max(predicted)`` over rows where both values are non-null."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    both_present = actual.isNotNull() & predicted.isNotNull()
    return F.max(F.when(both_present, actual)) - F.max(F.when(both_present, predicted))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant.

    Constant columns are detected by comparing min and max, because rounding error can give them a
    tiny nonzero variance. The result is clamped to [-1, 1], also because of rounding. It is null
    if squaring the values overflows or underflows a double.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = finite_or_null(F.stddev_pop(x) * F.stddev_pop(y))
    r = F.try_divide(F.covar_pop(x, y), stddev_product)
    return F.when(
        both_vary & is_finite(r), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    )
