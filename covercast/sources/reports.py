"""Data quality reports that list the input rows a job's owner should review."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from covercast.sources.csv_files import write_csv
from covercast.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def write_report(df: DataFrame, path: str, description: str) -> None:
    """Write a CSV report to a new folder and log a warning with the row count if it is nonzero."""
    observation = Observation()
    write_csv(df.observe(observation, F.count("*").alias("rows")), path)
    if row_count := observation.get["rows"]:
        logger.warning("%s: %d, listed in %s", description, row_count, path)


def publish_report(df: DataFrame, folder: str, description: str) -> None:
    """Write the report as a new version of ``folder``."""
    with VersionedFolder(df.sparkSession, folder).new_version() as version:
        write_report(df, version.path, description)
