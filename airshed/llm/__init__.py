"""Text corpus preparation for language-model training: filtering, deduplication, packing, sharding and archiving.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. They read no other columns
unless documented, and additional columns may have any name. Nothing outside this package depends on it.
"""
