"""Competitor density around each store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.conventions import HPG_STORE_ID, STORE_ID
from covercast.operators.joins import join_dimension
from covercast.operators.proximity import count_nearby
from covercast.sources.catalog import Catalog
from covercast.sources.scratch import materialize


def store_density(
    spark: SparkSession, data_dir: str, reach_km: float = 5.0
) -> DataFrame:
    """Count other restaurants and same-genre air stores within ``reach_km`` of each air store.

    A restaurant listed in both systems is counted once, using its air coordinates.
    ``relative_density`` is the neighbour count divided by the mean over all air stores with valid
    coordinates. Stores without valid coordinates get nulls.
    """
    table_names = ["air_store_info", "hpg_store_info", "store_id_relation"]
    air, hpg, links = Catalog(spark, data_dir).tables(table_names)
    hpg_only = hpg.join(links.join(air, STORE_ID, "semi"), HPG_STORE_ID, "anti")
    geolocated = air.unionByName(hpg_only, allowMissingColumns=True).where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    groups = F.array_compact(
        F.array(F.lit("all"), F.concat(F.lit("genre "), "air_genre_name"))
    )
    points = geolocated.select(
        STORE_ID, F.explode(groups).alias("rivals"), "latitude", "longitude"
    )
    join_key = F.struct("rivals", "latitude", "longitude").alias("place")
    counts = count_nearby(points, "rivals", reach_km).select(join_key, "nearby")

    neighbour_count = F.col("nearby") - 1
    is_all_genres = F.col("place.rivals") == "all"
    per_store = (
        join_dimension(points.dropna().select(STORE_ID, join_key), counts, "place")
        .groupBy(STORE_ID)
        .agg(
            F.max(F.when(is_all_genres, neighbour_count)).alias("neighbours"),
            F.max(F.when(is_all_genres, 0).otherwise(neighbour_count)).alias(
                "genre_neighbours"
            ),
        )
    )
    per_store = materialize(per_store, "density")
    relative_density = F.try_divide(
        "neighbours", per_store.agg(F.avg("neighbours")).scalar()
    )
    return (
        air.select(STORE_ID)
        .join(per_store, STORE_ID, "left")
        .withColumn("relative_density", relative_density)
    )
