"""Operators that turn a web crawl into training data for language models.

Documents are rows with `doc_id` and `text` columns. Null text is treated as empty, and null is a
valid ID. Rows with the same ID and text are duplicates of one document, and each receives that
document's result. Other columns are never read, so their names cannot collide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
