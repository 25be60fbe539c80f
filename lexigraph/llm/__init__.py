"""Operators that turn a crawl into training data for language models.

Each operator selects only the columns it needs, so extra columns cannot collide with its own.
Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
