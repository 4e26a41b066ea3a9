"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column, or the columns they document.
Unless its docstring says otherwise, an operator returns one row per input row, including duplicates,
with its output columns added. These replace input columns of the same name; all other columns pass
through. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
