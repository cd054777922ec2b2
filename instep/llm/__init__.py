"""Operators that turn synced text tables into training data for language models.

They take a DataFrame of documents with an integer ``doc_id``, a ``text`` and, for source-aware operators, a ``source``.
Additional columns are allowed. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
