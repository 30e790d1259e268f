"""Corpus preprocessing for language model training: scoring, deduplication, decontamination and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators follow these rules:

- Text is never truncated. Null text is treated as an empty string.
- Except for filters, each input row produces one output row, so empty input produces empty output.
- Rows with the same id and text are treated as one document and get the same result.
- Where order matters, documents are sorted by id, nulls last. A hash of the text breaks ties.
- Other columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
