"""Operators that prepare a text corpus for training language models.

- Scoring: ``toxicity``, ``quality`` and ``language_model``.
- Deduplication: ``line_chunks``, ``repeated_strings``, ``simhash`` and ``embedding_duplicates``.
- Search: ``nearest_neighbours``.
- Dataset assembly: ``mixing`` and ``packing``.

``queries`` applies each operator to a directory of tables. Nothing else in authlens imports this
subpackage, and only it requires pyarrow, pandas, xxhash and tokenizers on the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
