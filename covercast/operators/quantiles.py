"""Exact quartiles of a whole column and approximate quartiles per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.functions import ColumnOrName, alias_columns
from covercast.operators.joins import fits_in_broadcast
from covercast.operators.ordering import ONE_TASK_ROWS, POSITION, add_row_index

_QUARTILE_PROBABILITIES = {"q1": 0.25, "q3": 0.75}


def exact_quartiles(
    df: DataFrame, value: str, superset: DataFrame | None = None
) -> DataFrame:
    """Return one row with linearly interpolated ``q1`` and ``q3``, null if there are no values.

    Count columns typically have low cardinality, so tasks only shuffle one counter per distinct
    value. Cardinality is checked first, and high-cardinality columns fall back to a distributed
    sort. If ``df`` is expensive to compute, pass a cheaper ``superset`` of its values for the check.
    """
    if fits_in_broadcast(df) or _is_low_cardinality(
        df if superset is None else superset, value
    ):
        quartiles = F.percentile(value, list(_QUARTILE_PROBABILITIES.values()))
        return df.agg(
            *[
                quartiles[i].alias(name)
                for i, name in enumerate(_QUARTILE_PROBABILITIES)
            ]
        )

    values_df = df.where(F.isnotnull(value)).select(
        value, F.xxhash64(*df.columns).alias("_tie")
    )
    ranked = add_row_index(values_df, values_df.columns)

    def interpolate(probability: float) -> Column:
        weight = 1 - F.abs(F.col(POSITION) - probability * (ranked.size - 1))
        return F.sum(F.when(weight > 0, weight * F.col(value)))

    return ranked.rows.agg(
        *alias_columns(
            {name: interpolate(p) for name, p in _QUARTILE_PROBABILITIES.items()}
        )
    )


def approx_quartiles(value: ColumnOrName, rank_error: float) -> Column:
    """Return an aggregate expression that estimates ``[q1, median, q3]`` with a quantile sketch.

    ``rank_error`` is the maximum rank error, as a fraction of the group's row count.
    """
    # The sketch uses a quarter of the error budget; the rest covers rank rounding.
    accuracy = round(4 / rank_error)
    return F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).cast("array<double>")


def _is_low_cardinality(df: DataFrame, value: str) -> bool:
    return df.agg(F.approx_count_distinct(value)).first()[0] <= ONE_TASK_ROWS
