"""Build weights, dictionaries, model bundles and reports from topic-model sampler states on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need numpy, pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
