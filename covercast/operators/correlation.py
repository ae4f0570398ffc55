"""Pearson correlations between columns, with pairwise deletion of missing values."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from covercast.functions.metrics import pearson
from covercast.functions.numbers import finite_or_null
from covercast.sources.scratch import create_small_df


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``col_a, col_b, pairs, r`` for every ordered pair of columns (default: all numeric).

    ``pairs`` counts the rows where both values are finite. ``r`` is null where either column is
    constant over those rows.

    Each row is exploded into the upper-triangle cells and fed directly into one narrow aggregation,
    so a task shuffles only one row per cell. An aggregation with a column per cell would be too
    wide for Spark's code generation.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    num_cols = len(columns)
    column_pairs = [
        (columns[a], columns[b], min(a, b) * num_cols + max(a, b))
        for a, b in product(range(num_cols), repeat=2)
    ]
    row_values = F.array(
        [finite_or_null(F.col(name).cast("double")) for name in columns]
    )
    upper_triangle = F.lit(sorted({cell_id for _, _, cell_id in column_pairs}))
    cells_df = df.select(row_values.alias("row")).withColumn(
        "cell", F.explode(upper_triangle)
    )
    x = F.get("row", F.expr(f"int(cell div {num_cols})"))
    y = F.get("row", F.col("cell") % num_cols)
    correlations_df = (
        cells_df.select("cell", x.alias("x"), y.alias("y"))
        .dropna()
        .groupBy("cell")
        .agg(F.count("*").alias("pairs"), pearson("x", "y").alias("r"))
    )
    pairs_df = create_small_df(
        df.sparkSession, column_pairs, "col_a string, col_b string, cell int"
    )
    return (
        pairs_df.join(F.broadcast(correlations_df), "cell", "left")
        .drop("cell")
        .fillna(0, ["pairs"])
    )
