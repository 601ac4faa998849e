"""Operators that turn a raw text corpus into training data for language models.

All operators read the `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty. Input text is never truncated, regardless of length.
- Documents are ordered by `doc_id`, nulls last. Rows with the same id but different text are
  distinct documents, with a hash of the text as the tiebreaker.
- Rows with the same id and text are duplicates of one document; each gets the same result.
- Other columns pass through unchanged unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
