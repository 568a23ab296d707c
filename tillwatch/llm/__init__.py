"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- Rows with the same id and text are treated as one document, even if the id is null. Each row receives its result.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
