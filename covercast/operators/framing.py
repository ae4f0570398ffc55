"""Convert time series to supervised learning samples. Offsets count rows, not time intervals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from covercast.functions.numbers import feature_array
from covercast.operators.ordering import POSITION, add_row_index

# Output column name -> (expression, row offset). Negative offsets are lags, positive are leads.
Shifts = Mapping[str, tuple[Column, int]]

_BLOCK_ROWS = 16_384


@dataclass(frozen=True)
class SeriesSpec:
    """Partition keys (``by``) and sort keys of a time series. The ordering must have no ties.

    With at most one row per entity and day, series length is bounded by the date range and a single
    window handles all shifts. Set ``unbounded`` if a series can grow with data volume, to split it
    across tasks. An empty ``by`` treats the whole table as one unbounded series.
    """

    by: Sequence[str]
    order_by: Sequence[str]
    unbounded: bool = False


def shift_columns(df: DataFrame, series: SeriesSpec, shifts: Shifts) -> DataFrame:
    """Add lag and lead columns. Offsets that fall outside a series yield null."""
    if series.by and not series.unbounded:
        return _apply_shifts(
            df, shifts, Window.partitionBy(*series.by).orderBy(*series.order_by)
        )
    indexed_df = add_row_index(df, [*series.by, *series.order_by]).rows
    return shift_by_position(indexed_df, shifts, series.by).drop(POSITION)


def shift_by_position(
    df: DataFrame, shifts: Shifts, by: Sequence[str] = (), block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Add lags and leads to series of any length, using the global row index in ``position``.

    Each block of positions is a separate window partition. Rows near a boundary are replicated to
    the adjacent block, and the copies are dropped once the shifts are computed.
    """
    offsets = [0, *(offset for _, offset in shifts.values())]

    def block_id(offset: int) -> Column:
        return F.expr(f"greatest({POSITION} + {offset}, 0) div {block_rows}")

    target_blocks = F.sequence(block_id(-max(offsets)), block_id(-min(offsets)))
    replicated = df.withColumn("_block", F.explode(target_blocks))
    shifted = _apply_shifts(
        replicated, shifts, Window.partitionBy("_block", *by).orderBy(POSITION)
    )
    return shifted.where(F.col("_block") == block_id(0)).drop("_block")


def supervised_frame(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    n_in: int = 1,
    n_out: int = 1,
    drop_nulls: bool = True,
) -> DataFrame:
    """Build samples with ``n_in`` lagged inputs and ``n_out`` outputs starting at the current row.

    Each of ``columns`` is replaced by one column per step, in time order, with suffixes such as
    ``_prev2``, ``_prev``, ``_now``, ``_next`` and ``_next2``. Incomplete samples are dropped by
    default, so a series without nulls loses ``n_in + n_out - 1`` rows.
    """
    shifts = {
        f"{name}_{_step_name(offset)}": (F.col(name), offset)
        for offset in range(-n_in, n_out)
        for name in columns
    }
    shifted = shift_columns(df, series, shifts).drop(*columns)
    return shifted.dropna(subset=list(shifts)) if drop_nulls else shifted


def add_previous_step(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Add lag-1 columns named ``prev_<column>`` and drop the first row of each series."""
    shifts = {f"prev_{name}": (F.col(name), -1) for name in columns}
    return _shift_with_full_history(df, series, shifts, depth=1)


def add_lag_steps(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    n_in: int,
    pad: bool = False,
) -> DataFrame:
    """Add ``n_in`` lags of each column, named by :func:`lag_column_names`.

    Rows with insufficient history are dropped. With ``pad``, only the first row of each series is
    dropped, and its values fill the missing lags of later rows.
    """
    if n_in < 1:
        raise ValueError(f"n_in must be at least 1, not {n_in}")
    lags = [f"_past_{lag}" for lag in range(n_in, 0, -1)]
    shifts = {name: (F.col("_step"), i - n_in) for i, name in enumerate(lags)}
    shifted = shift_columns(df.withColumn("_step", F.struct(*columns)), series, shifts)
    if pad:
        shifted = shifted.withColumns(
            {name: F.coalesce(*lags[i:]) for i, name in enumerate(lags)}
        )
    complete = shifted.where(F.isnotnull(lags[0]))
    flattened = complete.select(*df.columns, *(f"{name}.*" for name in lags))
    return flattened.toDF(*df.columns, *lag_column_names(columns, n_in))


def lag_column_names(columns: Sequence[str], n_in: int) -> list[str]:
    """Return names for ``n_in`` lags, oldest first: ``prev2_<column>``, ``prev_<column>``."""
    return [
        f"{_step_name(offset)}_{name}" for offset in range(-n_in, 0) for name in columns
    ]


def lookback_windows(
    df: DataFrame,
    series: SeriesSpec,
    value: Column,
    output_col: str,
    look_back: int = 1,
) -> DataFrame:
    """Add an array of the previous ``look_back`` values, oldest first. Drop rows with fewer."""
    if look_back < 1:
        raise ValueError(f"look_back must be at least 1, not {look_back}")
    shifts = {
        f"_past_{-offset}": (F.col("_value"), offset) for offset in range(-look_back, 0)
    }
    shifted = _shift_with_full_history(
        df.withColumn("_value", value), series, shifts, look_back
    )
    return shifted.select(*df.columns, F.array(*shifts).alias(output_col))


def sequence_tensor(
    df: DataFrame, series: SeriesSpec, features: Sequence[Column], timesteps: int = 1
) -> DataFrame:
    """Add lagged features as ``tensor`` (timesteps x features) and its flattened form, ``flat``."""
    tensor_df = lookback_windows(
        df, series, feature_array(features), "tensor", timesteps
    )
    return tensor_df.withColumn("flat", F.flatten("tensor"))


def _apply_shifts(df: DataFrame, shifts: Shifts, window: WindowSpec) -> DataFrame:
    def shift_expr(value: Column, offset: int) -> Column:
        if offset == 0:
            return value
        return (F.lag(value, -offset) if offset < 0 else F.lead(value, offset)).over(
            window
        )

    return df.withColumns({name: shift_expr(*shift) for name, shift in shifts.items()})


def _shift_with_full_history(
    df: DataFrame, series: SeriesSpec, shifts: Shifts, depth: int
) -> DataFrame:
    """Apply shifts and keep rows with at least ``depth`` preceding rows, even null-valued ones."""
    shifts_with_marker = {**shifts, "_has_past": (F.lit(True), -depth)}
    return (
        shift_columns(df, series, shifts_with_marker)
        .where("_has_past")
        .drop("_has_past")
    )


def _step_name(offset: int) -> str:
    direction = "now" if offset == 0 else "prev" if offset < 0 else "next"
    return direction if abs(offset) <= 1 else f"{direction}{abs(offset)}"
