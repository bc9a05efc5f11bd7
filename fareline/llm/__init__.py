"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface (it takes a
DataFrame and returns one); ``jobs`` applies them to the ``documents`` and
``pages`` tables and reduces their outputs to counts and digests.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
