"""Text corpus preprocessing for language-model training.

Nothing else in the library imports this package. See ``README.md`` in this directory for an
overview of the operators. Operators that add columns preserve all input columns, except that an
output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
