"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archives.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and append
their output columns. An input column with the same name as an output column is replaced; all other
columns pass through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
