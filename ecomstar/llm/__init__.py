"""Preparing text corpora for language-model training: filtering, de-duplication, mixing,
scoring, search and tokenisation.

Each operator is a function from DataFrames to DataFrames in a module of its own;
``ecomstar.llm.jobs`` applies them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package travel to the executors by value, so executors need numpy and
# pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
