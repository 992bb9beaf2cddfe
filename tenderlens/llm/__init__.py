"""LLM training data preparation: filtering, deduplication, redaction, encoding and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value into task closures so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
