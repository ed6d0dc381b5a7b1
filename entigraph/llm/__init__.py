"""Preparation of text corpora for training: language, duplicates, quality, privacy, mixing and tokens."""

import sys

from pyspark import cloudpickle

# Code that runs in tasks travels with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
