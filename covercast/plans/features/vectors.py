"""Min-max scaling and feature vector assembly for observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import DATE, MISSING, STORE_ID, STORE_DATE_KEY, VISITORS
from covercast.functions.dates import calendar_features
from covercast.functions.numbers import feature_array, log_target, inverse_log_target
from covercast.operators.profiles import statistic_names, with_weekday_profile
from covercast.operators.scaling import MinMaxBounds
from covercast.sources.catalog import Catalog

_COORDINATES = ["latitude", "longitude"]
VECTOR_FEATURES = ["dow", "year", "month", *statistic_names(VISITORS), *_COORDINATES]


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale calendar features and log counts to [0, 1], and add the inverse-transformed counts.

    Each scaled column keeps its bounds in its metadata, so a stored result can be unscaled later.
    """
    catalog = Catalog(spark, data_dir)
    variables = calendar_features(DATE) | {"target": log_target(VISITORS)}
    scaler = MinMaxBounds.fit(
        catalog.valid_visits().withColumns(variables), list(variables)
    )
    scaled_columns = [
        scaler.scale(name).alias(f"scaled_{name}", metadata={"min": low, "max": high})
        for name, (low, high) in scaler.ranges.items()
    ]
    df = (
        catalog.observations()
        .withColumns(variables)
        .select(*STORE_DATE_KEY, *scaled_columns)
    )
    restored = inverse_log_target(scaler.unscale("target", F.col("scaled_target")))
    return df.withColumn("restored_visitors", restored)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation to a single-precision ``features`` vector and a ``label``.

    The feature names are stored, in order, in the metadata of the ``features`` column.
    """
    catalog = Catalog(spark, data_dir)
    locations = catalog["air_store_info"].select(STORE_ID, *_COORDINATES)
    history = (
        catalog.observations()
        .join(locations, STORE_ID, "left")
        .fillna(MISSING, _COORDINATES)
    )
    df = with_weekday_profile(history, STORE_ID, DATE, VISITORS).withColumns(
        calendar_features(DATE)
    )
    return df.select(
        *STORE_DATE_KEY,
        feature_array(VECTOR_FEATURES).alias(
            "features", metadata={"names": VECTOR_FEATURES}
        ),
        F.col(VISITORS).cast("float").alias("label"),
    )
