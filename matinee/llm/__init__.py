"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Documents are rows with a ``doc_id`` and a ``text``; vectors are rows with a ``vec_id`` and an
``embedding``. Texts of any length are processed without truncation, and empty input gives an empty result.
Operators accept extra columns; those that return their input columns overwrite any with the same name
as a column they add. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
