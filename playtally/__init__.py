"""Game telemetry analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` holds column expressions, ``operators`` and
``models`` provide DataFrame transformations, ``plans`` and ``streaming`` compose them into jobs,
and ``queries`` exposes each result as a single call on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
