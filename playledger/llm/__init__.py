"""Text preparation for language model training: cleaning, deduplication, tokenization and search."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
