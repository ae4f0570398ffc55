"""Read and write UTF-8 CSV files with a header row, preserving values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from covercast.functions.dates import DATE_FORMAT, TIMESTAMP_FORMAT
from covercast.functions.numbers import nan_to_null
from covercast.sources.schemas import require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    # Use Python's spellings. Java's "NaN" and "Infinity" are also accepted.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a new folder. Nulls become empty fields."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, inferring the types if no ``schema`` is given.

    Columns are matched by header name, in any order. A missing column raises immediately, and an
    unparseable value fails the job that reads it. Empty strings and NaN become null.

    A file that may contain multiline values must be read by a single task. Pass
    ``line_breaks=False`` to let Spark split large files that have none.
    """
    if schema is None:
        schema = infer_csv_schema(spark, path, line_breaks=line_breaks)
    header = _reader(spark, line_breaks).csv(path).columns
    require_columns(path, header, schema)
    types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    df = _reader(spark, line_breaks).csv(
        path, schema=file_schema, mode="FAILFAST", enforceSchema=False
    )
    double_cols = [field.name for field in schema if field.dataType == DoubleType()]
    return df.select(schema.names).withColumns(
        {name: nan_to_null(name) for name in double_cols}
    )


def infer_csv_schema(
    spark: SparkSession,
    path: str,
    dates: Sequence[str] = (),
    timestamps: Sequence[str] = (),
    line_breaks: bool = True,
) -> StructType:
    """Infer the schema in one pass, overriding the named columns as DATE or TIMESTAMP_NTZ."""
    inferred = _reader(spark, line_breaks).csv(path, inferSchema=True).schema
    overrides = StructType(
        [StructField(name, DateType()) for name in dates]
        + [StructField(name, TimestampNTZType()) for name in timestamps]
    )
    require_columns(path, inferred.names, overrides)
    return StructType(
        [overrides[f.name] if f.name in overrides.names else f for f in inferred]
    )


def _reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=line_breaks)
