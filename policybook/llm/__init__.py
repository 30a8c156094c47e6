"""Text corpus preparation for language model training: filter, deduplicate, mask and pack.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; ``queries`` applies
each to a directory of tables. Nothing outside this package depends on it.
"""
