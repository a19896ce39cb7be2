"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column. Those that match rows to each other
or to labels also require an integer ``doc_id``. Nothing else in the library depends on this package.
"""
