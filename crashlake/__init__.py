"""Road-accident lakehouse on Spark: yearly files to star schema, severity models and service monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value to ship task code with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
