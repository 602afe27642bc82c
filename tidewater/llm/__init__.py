"""Operators that prepare text corpora for training language models.

Their task code travels with the tasks, so executors need PySpark, PyArrow, NumPy and, for token ids, tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
