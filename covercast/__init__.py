"""Forecast daily restaurant visitors from raw visit and reservation tables with Apache Spark."""

import sys

from pyspark import cloudpickle

from covercast.session import build_session
from covercast.sources.catalog import Catalog, InputFolder, load_catalog
from covercast.sources.schemas import InputError

__all__ = ["Catalog", "InputError", "InputFolder", "build_session", "load_catalog"]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
