"""Preparing text for language-model training: cleaning, screening, de-duplicating, mixing, packing.

Every operator takes a DataFrame and returns a DataFrame; ``queries`` applies
them to the tables of a folder.  A null text counts as an empty one unless an
operator says otherwise, and rows that repeat are treated one by one.
"""

import sys

from pyspark import cloudpickle

# Functions travel with their tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
