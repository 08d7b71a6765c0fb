"""Crop production and rainfall analytics for Brazil on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so the package only needs to be
# installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
