"""Quality grading of customer conversations on Apache Spark.

``sources`` reads and writes tables, ``functions`` builds row-level expressions, ``models`` integrates
language and speech models, ``operators`` and ``learning`` transform DataFrames, ``plans`` and
``streaming`` are the jobs that write tables, and ``queries`` runs any of them on a data folder.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
