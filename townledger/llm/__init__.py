"""Text preprocessing for language model training: cleaning, scoring, tokenizing and packing.

Every operator takes a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. These
rules apply to all operators; see each operator's docstring for its specific behaviour:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Rows with a null id are dropped, since no result could reference them.
- Rows with duplicate ids each produce a result row. Deduplication filters evaluate them
  individually, while the language filter keeps or drops all rows of an id together.
- Texts are never truncated, regardless of length.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
