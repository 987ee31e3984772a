"""LLM training data preparation: filter, deduplicate, mix, shard and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and long texts are never truncated.
- Every row is a document, even if its ``doc_id`` is null or duplicated, or the entire row is.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Reports omit them; operators that
  return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
