"""Preparing text corpora for training language models: scoring, filtering, deduplication, search and packing.

Each operator takes DataFrames and names its columns by argument; ``queries`` applies
them to a folder of tables. The functions that run inside tasks travel to the executors
by value, so a cluster needs this package only where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
