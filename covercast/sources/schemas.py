"""Schema definitions and validation for the input tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class InputError(ValueError):
    """Raised when an input is missing or does not match its table definition."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BOOKING_FIELDS = {
    "visit_datetime": TimestampNTZType(),
    "reserve_datetime": TimestampNTZType(),
    "reserve_visitors": LongType(),
}
_COORDINATE_FIELDS = {"latitude": DoubleType(), "longitude": DoubleType()}
_VISIT_FIELDS = {
    "air_store_id": StringType(),
    "visit_date": DateType(),
    "visitors": LongType(),
}

FORECAST = _table(id=StringType(), visitors=DoubleType())

SCHEMAS = {
    "air_visit_data": _table(**_VISIT_FIELDS),
    "air_reserve": _table(air_store_id=StringType(), **_BOOKING_FIELDS),
    "hpg_reserve": _table(hpg_store_id=StringType(), **_BOOKING_FIELDS),
    "air_store_info": _table(
        air_store_id=StringType(),
        air_genre_name=StringType(),
        air_area_name=StringType(),
        **_COORDINATE_FIELDS,
    ),
    "hpg_store_info": _table(
        hpg_store_id=StringType(),
        hpg_genre_name=StringType(),
        hpg_area_name=StringType(),
        **_COORDINATE_FIELDS,
    ),
    "store_id_relation": _table(air_store_id=StringType(), hpg_store_id=StringType()),
    "date_info": _table(
        calendar_date=DateType(), day_of_week=StringType(), holiday_flg=IntegerType()
    ),
    "sample_submission": FORECAST,
    "forecast_run_a": FORECAST,
    "forecast_run_b": FORECAST,
    "visit_updates": _table(**_VISIT_FIELDS, received_at=TimestampNTZType()),
    "reserve_csv_lines": _table(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
}

# Input tables required to generate a forecast.
FORECAST_INPUTS = (
    "air_visit_data",
    "air_reserve",
    "hpg_reserve",
    "air_store_info",
    "hpg_store_info",
    "store_id_relation",
    "date_info",
    "sample_submission",
)

# (actual, expected) type pairs that the Parquet reader can convert losslessly.
_COMPATIBLE_TYPES = {
    (IntegerType(), LongType()),
    (IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (TimestampType(), TimestampNTZType()),
}


def get_schema(name: str) -> StructType:
    """Return a table's declared schema. Any ``forecast_run_<run>`` uses the forecast schema."""
    return FORECAST if name.startswith("forecast_run_") else SCHEMAS[name]


def require_columns(
    source: str, actual_columns: Sequence[str], expected_schema: StructType
) -> None:
    """Raise :class:`InputError`, naming the source and columns, if any columns are missing."""
    missing = [name for name in expected_schema.names if name not in actual_columns]
    if missing:
        raise InputError(
            f"{source} lacks the columns {missing}; it has {list(actual_columns)}"
        )


def require_schema(
    source: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Validate that every expected column is present with a compatible type, in any order."""
    require_columns(source, actual_schema.names, expected_schema)
    for field in expected_schema:
        actual_type = actual_schema[field.name].dataType
        if (
            actual_type != field.dataType
            and (actual_type, field.dataType) not in _COMPATIBLE_TYPES
        ):
            raise InputError(
                f"column {field.name} of {source} is {actual_type.simpleString()}, "
                f"but must be {field.dataType.simpleString()}"
            )
