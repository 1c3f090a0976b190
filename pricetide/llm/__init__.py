"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its Arrow functions are pickled by value,
so executors need NumPy, PyArrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
