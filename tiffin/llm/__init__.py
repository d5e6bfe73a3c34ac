"""Operators that prepare a text corpus for language-model training.

Document operators read the columns `doc_id` and `text` and ignore all others, regardless of
name. IDs may be null or duplicated. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
