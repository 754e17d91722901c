"""Text corpus preparation for language-model training: extraction, filtering, deduplication and tokenization.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. They
all follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
