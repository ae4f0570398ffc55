"""Readers for the corpus tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``pages`` from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag the 20% of documents whose labels are held out for testing. Null IDs return false."""
    return (F.crc32(F.col(id_col).cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def read_positive_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of documents labelled as high quality in the training set."""
    return read_training_labels(spark, data_dir).where("quality = 1").select("doc_id")
