"""Text preparation for language-model training: filtering, deduplication, mixing, packing and archiving.

The operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``), and ``jobs`` runs each of them on the tables in a directory. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
