"""Text corpus preparation for language model training: filtering, deduplication, scoring, packing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They all handle edge cases the
same way:

* Null text is treated as empty, and text of any length is processed without truncation.
* Each row is a document. Ids may be null or non-unique, and duplicate rows are treated as ordinary duplicates.
* Empty input produces empty output.
* Additional columns may have any name. An operator's output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
