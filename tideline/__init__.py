"""Marine protection and coastal pollution analytics on Spark."""

import sys

from pyspark import cloudpickle

# Pickle worker functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
