"""Label encoding, where a label's code is its rank among the sorted distinct labels of its field.

The dictionary is a DataFrame rather than a driver-side map, so it scales from a dozen genres to
millions of store ids. Strings are ranked by code point and numbers by value. Nulls are not encoded.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.operators.joins import join_dimension
from covercast.operators.ordering import POSITION, add_row_index


def fit_dictionary(*sources: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Build a ``field, label, code, row_count`` dictionary from one or more DataFrames.

    Each source is a DataFrame and the columns to encode, which must all have the same type. All
    fields are ranked in a single sort.
    """
    unpivoted_dfs = [
        df.unpivot([], list(columns), "field", "label") for df, columns in sources
    ]
    labels_df = reduce(DataFrame.unionByName, unpivoted_dfs).where(
        F.col("label").isNotNull()
    )
    counts_df = labels_df.groupBy("field", "label").agg(F.count("*").alias("row_count"))
    ranked_df = add_row_index(counts_df, ["label"], within="field").rows
    return ranked_df.select(
        "field", "label", F.col(POSITION).alias("code"), "row_count"
    )


def get_field_codes(dictionary: DataFrame, field: str, output_col: str) -> DataFrame:
    """Return one field's lookup table, with labels in ``field`` and codes in ``output_col``."""
    entries_df = dictionary.where(F.col("field") == field)
    return entries_df.select(
        F.col("label").alias(field), F.col("code").alias(output_col)
    )


def require_known_code(field: str, code_col: str) -> Column:
    """Return ``code_col``, failing the job if a non-null label in ``field`` has no code."""
    message = F.concat(F.lit(f"unknown {field}: "), F.col(field).cast("string"))
    return F.when(F.isnotnull(field), F.coalesce(code_col, F.raise_error(message)))


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    output_cols: Mapping[str, str],
    strict: bool = False,
) -> DataFrame:
    """Add encoded columns. ``output_cols`` maps each input column to its output column name.

    A dictionary encodes a label identically in every DataFrame it is applied to. Unseen labels are
    encoded as null, or fail the job if ``strict`` is set.
    """
    for field, output_col in output_cols.items():
        joined_df = join_dimension(
            df, get_field_codes(dictionary, field, "_code"), field, "left"
        )
        joined_df = joined_df.withColumn(
            output_col, require_known_code(field, "_code") if strict else F.col("_code")
        )
        df = joined_df.select(*dict.fromkeys([*df.columns, output_col]))
    return df


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the labels in ``columns`` with integer codes. The columns may differ in type."""
    encoded_df = df
    for data_type in {df.schema[name].dataType for name in columns}:
        same_type_cols = [
            name for name in columns if df.schema[name].dataType == data_type
        ]
        encoded_df = apply_dictionary(
            encoded_df,
            fit_dictionary((df, same_type_cols)),
            dict(zip(same_type_cols, same_type_cols)),
        )
    return encoded_df
