"""Corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. Embedding
operators take one with ``vec_id`` and ``embedding``. Nothing else in the library depends on this package.
"""
