"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the stored tables.  Nothing else in the library imports this
package.

Python steps run inside Spark tasks.  The package is pickled by value, so
executors need numpy, pandas and Arrow but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
