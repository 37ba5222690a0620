"""sylva: train random-forest classifiers on tables and score tables and streams with them.

Everything is a Spark DataFrame job: read and type the raw exports, assemble and
index features, split rows reproducibly, train and evaluate forests with Spark ML,
keep forests as plain node tables, decode JSON prediction requests, route them to
model versions and score them in batch or as a stream.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (grouped-map and batch-model functions)
# is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
