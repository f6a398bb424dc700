"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame with a ``text`` column; cross-document operators also require an integer
``doc_id``. Null text is treated as empty. Nothing else in the library imports this package.
"""
