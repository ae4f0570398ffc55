"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covercast.sources.filesystem import Location

# Attribute that holds the scratch folder path on a DataFrame returned by :func:`materialize`.
_SCRATCH_FOLDER_ATTR = "_scratch_folder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then uses its warehouse folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under :func:`get_shared_folder` that is deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/covercast-{label}-{uuid.uuid4().hex}"
    Location(spark, folder).make_temporary_folder()
    return folder


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Later reads benefit from column pruning, and losing an executor causes no recomputation.
    ``options``, such as ``partitionBy``, are passed to the Parquet writer.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.parquet(f"{folder}/rows", **options)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    vars(materialized_df)[_SCRATCH_FOLDER_ATTR] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of :func:`materialize` results, which must not be read again.

    Other DataFrames are ignored, so only folders created by this run can be deleted.
    """
    for df in dfs:
        if folder := vars(df).pop(_SCRATCH_FOLDER_ATTR, None):
            Location(df.sparkSession, folder).remove_temporary_folder()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python workers are needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
