"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and handles edge cases the same way:

* Null text is treated as empty, and text of any length is processed without truncation.
* Rows with a null ``doc_id`` are kept. When selecting the smallest ID, nulls sort last.
* Duplicate rows and rows with the same ID each get their own result.
* Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
