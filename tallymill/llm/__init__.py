"""Operators that prepare text corpora for training language models.

The rest of the library does not import this package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Serialize the helpers with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
