"""Operators that turn a raw web corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as empty, invalid UTF-8 is decoded as U+FFFD, and text is never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input produces an empty result.
- A null ``doc_id`` is passed through like any other value. Rows that share an id are distinguished by ``text_hash``.
- Row-wise operators preserve the other columns, overwriting any with the same name as an output column.
  Operators that shuffle drop the text and all other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
