"""Operators that prepare a text corpus for training a language model.

All operators follow these conventions:

* Texts are never truncated, regardless of length. A null text is treated as empty.
* Each row is a document, so duplicate rows give duplicate results. Empty input gives empty output.
* A `with_...` operator adds columns. They replace input columns of the same name, and all other
  columns pass through unchanged.

Task code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
