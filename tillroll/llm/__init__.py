"""Text corpus preprocessing for language model training.

Document filtering: ``language_id``, ``url_filter``, ``decontamination``.
Deduplication: ``near_dedup``, ``simhash``, ``suffix_dedup``, ``passage_dedup``.
Formats: ``warc``, ``chat``, ``bpe``.
Shared utilities: ``batches``, ``words``, ``corpus``, ``spans``, ``shards``, ``screening``,
``chaining``.

A *documents* DataFrame has an integer ``doc_id`` column, a ``text`` column and optionally others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
