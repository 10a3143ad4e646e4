"""Operators that prepare a text corpus for training language models.

Unless noted otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``. Other columns
may have any name: they are ignored, or passed through by the functions that filter documents.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
