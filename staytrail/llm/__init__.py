"""Text corpus preparation for language model training: scoring, cleaning, deduplication, mixing and packaging.

Operators take a DataFrame with a ``text`` column and, where a row identifier is needed, an integer ``doc_id``. Those
that add columns overwrite existing columns of the same name and pass all others through. Nothing else in the library
imports this package.
"""
