"""Task-fMRI processing on Spark: compute events, quality metrics and model maps from trial logs and images."""

import sys

from pyspark import cloudpickle

# Pickle array kernels by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
