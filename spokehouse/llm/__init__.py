"""Text corpus preparation for LLM training: filtering, deduplication, privacy, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
