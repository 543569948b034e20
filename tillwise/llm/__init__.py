"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with a ``text`` column; those that compare documents also
require an integer ``doc_id``. Other columns pass through unchanged, unless overwritten by an
output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
