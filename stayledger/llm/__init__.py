"""Prepare text corpora for language model training.

Every operator in this package follows these rules unless its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, so duplicates are preserved. Null ids are regular ids.
- Empty input produces an empty result with the usual schema.
- Other input columns are passed through, unless overwritten by an output column of the same name.
  The `drop_` filters add no columns, so they leave all input columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
