"""Text corpus preprocessing for language model training.

All document operators follow these rules:

- Null text is treated as an empty string.
- Rows with a null `doc_id` cannot be referenced and are ignored.
- Rows are deduplicated by `doc_id`, keeping the row with the lexicographically greatest text.
- Operators read only the columns they need, so extra columns cannot cause name collisions.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
