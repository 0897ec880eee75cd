"""mealgrid: nutrition and food-log analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own column functions, so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation. Jobs that read a folder of tables
and write results live in :mod:`mealgrid.jobs`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (pandas UDFs, mapInPandas, applyInPandas)
# are shipped by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
