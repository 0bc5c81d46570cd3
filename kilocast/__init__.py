"""Electricity demand ingestion, features and forecasting for many series at once, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
