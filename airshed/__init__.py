"""Air-quality analytics on Apache Spark: from raw feeds to features, models and 72-hour forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
