"""Text corpus preparation for LLM training: scoring, deduplication, decontamination, search and data mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. See this package's
README for what each operator does and how it scales.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
