"""Operators that prepare a corpus for language model training.

Unless documented otherwise, operators expect `docs` to have an integer `doc_id` column and a
`text` column, and follow these conventions:

* Null text is treated as an empty string.
* Each ID maps to one text. Duplicate rows count as one document, and each gets the same result.
* Other columns pass through unchanged, unless an output column of the same name overwrites them.
* Empty input produces empty output.

The rest of the library does not import this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
