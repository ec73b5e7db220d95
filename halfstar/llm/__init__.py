"""Operators that turn a text corpus into training data for language models.

All operators accept any DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these rules:

- Null text is treated as empty, and texts are never truncated.
- A document's key is the combination of its id and text. A null id is therefore valid and sorts last when breaking
  ties. Rows with the same id and text are treated as one document and get the same result.
- Other columns are ignored, regardless of name. Operators that filter or rewrite documents pass them through.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
