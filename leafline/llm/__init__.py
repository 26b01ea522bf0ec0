"""Prepare a text corpus for training language models: filter, deduplicate, mask, mix and tokenize it."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
