"""Property graphs, embeddings, inferred edges, chat memory and caches as PySpark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
