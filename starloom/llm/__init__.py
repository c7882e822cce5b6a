"""Text corpus preprocessing for language model training.

Operators take DataFrames with a ``text`` column (``html`` for pages). Those that add columns keep
all others and replace any of the same name. ``queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
