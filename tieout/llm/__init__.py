"""Operators that prepare a text corpus for language model training. See ``README.md`` in this directory for a list.

Functions in this package are pickled by value, so it does not need to be installed on executors. Code that runs
inside a task must therefore not depend on the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
