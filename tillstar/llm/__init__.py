"""Prepare web pages and documents as training data for language models.

Each operator accepts any DataFrame that has its required columns. Operators that add columns
overwrite existing columns of the same name and pass the rest through. Empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
