"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and return all input rows with
output columns added. Unless documented otherwise:

- Null text is treated as an empty string, and long texts are never truncated.
- Duplicate rows are preserved and get the same result. Empty input produces empty output.
- Other columns pass through regardless of name, except that output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries installed but not carepace itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
