"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its executor-side functions are pickled by value and shipped
with the tasks, so executors need numpy and pyarrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
