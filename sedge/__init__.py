"""Sedge: flood-risk features per grid cell, built with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that batch helpers are serialized with their tasks. Executors then need
# numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
