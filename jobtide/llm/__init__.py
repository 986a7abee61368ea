"""Text corpus preparation for language model training.

Every operator takes DataFrames and the names of its input columns. Output columns overwrite
existing columns of the same name, and unrelated input columns never affect the operator.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so it ships with tasks and executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
