"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, tokenize and pack."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
