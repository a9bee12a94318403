"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import notespan

# Pickle task functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(notespan)
