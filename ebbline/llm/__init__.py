"""Text corpus preparation for LLMs: extraction, filtering, deduplication, mixing, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed. As a result, task code may depend
# only on this subpackage and installed libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
