"""Min-max scaling with per-column inverse transforms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxBounds:
    """The minimum and maximum of each fitted column."""

    ranges: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxBounds":
        """Compute all column bounds in one pass. Empty or all-null columns get ``(0, 0)``."""
        min_max_row = df.agg(
            *[F.array(F.min(name), F.max(name)) for name in columns]
        ).first()
        bounds = [(float(low or 0), float(high or 0)) for low, high in min_max_row]
        return cls(dict(zip(columns, bounds)))

    def scale(self, name: str, value: Column | None = None) -> Column:
        """Scale column ``name``, or ``value`` if given, mapping the fitted range to [0, 1].

        A constant column maps to 0.
        """
        low, high = self.ranges[name]
        return ((F.col(name) if value is None else value) - low) / (high - low or 1.0)

    def unscale(self, name: str, value: Column | None = None) -> Column:
        """Apply the inverse of :meth:`scale`."""
        low, high = self.ranges[name]
        return (F.col(name) if value is None else value) * (high - low) + low

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its scaled values."""
        return df.withColumns({name: self.scale(name) for name in self.ranges})

    def clipped(self, name: str) -> Column:
        """Clip a column to its fitted bounds, then apply :meth:`scale`."""
        (low, high), value = self.ranges[name], F.col(name)
        return self.scale(
            name, F.when(value < low, low).when(value > high, high).otherwise(value)
        )

    def inverse(self, df: DataFrame) -> DataFrame:
        """Restore the original scale of the fitted columns present in ``df``."""
        present_cols = [name for name in self.ranges if name in df.columns]
        return df.withColumns({name: self.unscale(name) for name in present_cols})
