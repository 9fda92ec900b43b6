"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise, operators return
one row per input row, including duplicates and null ids, and treat null text as empty. Other
columns pass through, except that the operator's own output columns replace any of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
