"""Text corpus preparation for language model training: filtering, deduplication, scoring, sharding and packing.

Operators take a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
they treat null text as empty, handle a null id like any other id, never truncate text, and return empty output for
empty input. Added columns overwrite existing columns of the same name. Other columns are passed through or ignored.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
