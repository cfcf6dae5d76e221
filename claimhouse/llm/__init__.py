"""Text corpus preparation for language model training: filtering, deduplication, scans, archives and mixing.

The warehouse does not depend on this package. `queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
