"""Test suite for lakeworks."""

import sys

from pyspark import cloudpickle

# Pickle by value so workers can load test-defined models and transforms from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
