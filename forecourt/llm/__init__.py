"""Operators that prepare text, pages and vectors for training language models.

Every operator takes and returns Spark DataFrames and reads only the columns
it names, so tables may carry any others. Functions that run inside Spark
tasks are shipped by value: workers need numpy and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
