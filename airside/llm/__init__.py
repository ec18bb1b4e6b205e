"""Operators that prepare text, conversations and embeddings for training language models.

Document DataFrames have ``doc_id`` and ``text`` columns; vector DataFrames have ``vec_id`` and ``embedding``.
Words are delimited by ASCII whitespace, and null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
