"""The store-days for which a forecast is requested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, STORE_DATE_KEY
from covercast.functions import alias_columns
from covercast.functions.dates import calendar_features
from covercast.operators.calendars import join_calendar
from covercast.sources.catalog import Catalog
from covercast.sources.forecasts import decode_ids


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request ids into store and date, add calendar fields, and flag malformed ids."""
    catalog = Catalog(spark, data_dir)
    requests = decode_ids(catalog["sample_submission"]).select(
        "id",
        F.col(DATE).isNotNull().alias("well_formed"),
        *STORE_DATE_KEY,
        *alias_columns(calendar_features(DATE)),
    )
    return join_calendar(requests, catalog["date_info"], DATE, "left")
