"""Operators that prepare a text corpus for language model training. See ``README.md`` in this package.

Each operator reads the ``doc_id`` and ``text`` columns and ignores all others, regardless of name.
It returns one row per input row, preserving duplicates and null ``doc_id`` values. Null text is
treated as an empty string, text is never truncated, and empty input produces an empty result.
Functions that filter or rewrite documents preserve their input columns.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
