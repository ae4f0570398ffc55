"""Parse raw booking export lines into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.conventions import RESERVED_AT, PARTY_SIZE, VISIT_AT
from covercast.functions import alias_columns
from covercast.functions.dates import parse_timestamp

LINE_KEY = ["file_name", "line_no"]
FIELDS = ["store_id", VISIT_AT, RESERVED_AT, PARTY_SIZE]

_HEADER_LINE = 1
_STORE_ID_PATTERN = r"\A(air|hpg)_[0-9a-f]{16}\z"
_PARTY_SIZE_PATTERN = r"\A[0-9]{0,9}\z"


def parse_booking_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct non-header line, adding a ``status`` and typed values if it is ``ok``.

    An invalid line's status is its first failed check: ``field_count``, ``store_id``, ``timestamp``
    or ``size``. Only a trailing carriage return and quotes enclosing a field are stripped.
    Empty timestamps and party sizes are allowed and become null.
    """
    data_lines = lines.where(F.col("line_no") != _HEADER_LINE).distinct()
    split_df = data_lines.withColumn(
        "fields", F.split(F.regexp_replace("line_text", r"\r\z", ""), ",")
    )
    fields_df = split_df.withColumns(
        {name: _unquote(F.get("fields", index)) for index, name in enumerate(FIELDS)}
    )
    parsed_df = fields_df.withColumns(
        {"due": parse_timestamp(VISIT_AT), "made": parse_timestamp(RESERVED_AT)}
    )

    status = (
        F.when(~F.array_size("fields").eqNullSafe(len(FIELDS)), "field_count")
        .when(~F.col("store_id").rlike(_STORE_ID_PATTERN), "store_id")
        .when(
            _is_unparseable(VISIT_AT, "due") | _is_unparseable(RESERVED_AT, "made"),
            "timestamp",
        )
        .when(~F.col(PARTY_SIZE).rlike(_PARTY_SIZE_PATTERN), "size")
        .otherwise("ok")
    )
    values = [
        F.col("store_id"),
        F.col("due"),
        F.col("made"),
        F.col(PARTY_SIZE).try_cast("bigint"),
    ]
    typed_cols = {
        name: F.when(F.col("status") == "ok", value)
        for name, value in zip(FIELDS, values)
    }
    return parsed_df.withColumn("status", status).select(
        *lines.columns, "status", *alias_columns(typed_cols)
    )


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def _is_unparseable(raw_col: str, parsed_col: str) -> Column:
    return (F.col(raw_col) != "") & F.col(parsed_col).isNull()
