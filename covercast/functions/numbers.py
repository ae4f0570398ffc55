"""Column expressions for missing values, log transforms of counts, and numeric arrays."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from covercast.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(value), as_column(value))


def clip_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to 0, preserving nulls."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def log_target(count: ColumnOrName) -> Column:
    """Return ``ln(1 + count)``, which makes errors relative to restaurant size."""
    return F.log1p(count)


def inverse_log_target(value: ColumnOrName) -> Column:
    """Invert the :func:`log_target` transform."""
    return F.expm1(value)


def bin_index(value: ColumnOrName, width: float) -> Column:
    """Return the value's fixed-width bin index. Bin 0 starts at zero and bin -1 ends at zero."""
    return F.floor(as_column(value) / width)


def feature_array(columns: Iterable[ColumnOrName], dtype: str = "float") -> Column:
    """Combine columns into an array in the given order, using single precision by default."""
    return F.array(*[as_column(column).cast(dtype) for column in columns])
