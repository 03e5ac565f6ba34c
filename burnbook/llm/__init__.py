"""Operators that prepare text corpora for training: cleaning, deduplication, scans and packing.

Each module holds one operator with its own general interface; ``queries`` applies them to the
landed tables. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no installation.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
